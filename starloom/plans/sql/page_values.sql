-- Distinct page names.
SELECT DISTINCT page FROM listen_log WHERE page IS NOT NULL ORDER BY page
