-- Number of the user's downgrade submissions at or after each event.
SELECT e.userId AS user_id, e.ts, e.sessionId AS session_id, e.itemInSession AS item_in_session, e.page, e.level,
       CAST((SELECT count(*) FROM listen_log d
             WHERE d.userId = e.userId AND d.page = 'Submit Downgrade' AND d.ts >= e.ts) AS BIGINT) AS phase
FROM listen_log e WHERE e.userId IS NOT NULL AND e.userId <> ''
