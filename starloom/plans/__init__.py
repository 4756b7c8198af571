"""Table builders and jobs.

``play_star``   songs, artists, users, time and songplays in four load styles
``chart_star``  enrichment, chart dimensions and facts, daily and backfill loads
``lookups``     flat play file, query-shaped tables and point lookups
``analytics``   listening analytics over the activity log and the charts
``reports``     data-quality and input-health reports
``tickets``     typed bulk load and fit report of delimited ticket files
``jobs``        end-to-end play-star jobs that write their tables
"""
