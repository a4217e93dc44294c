-- Visits of every user, with pauses of up to 30 minutes (DuckDB reference).
, gaps AS (
    SELECT *, ts - lag(ts) OVER w AS pause FROM good WINDOW w AS (PARTITION BY user_id ORDER BY ts, file, line_no)
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY ts, file, line_no ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks,
       count(DISTINCT website) AS websites,
       first(website ORDER BY ts, file, line_no) AS entry_site,
       last(website ORDER BY ts, file, line_no) AS exit_site,
       CAST(sum(time_spent) AS BIGINT) AS time_spent
FROM numbered GROUP BY user_id, visit
