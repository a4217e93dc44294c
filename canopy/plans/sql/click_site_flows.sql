-- Moves between websites within visits, with pauses of up to 30 minutes (DuckDB reference).
, steps AS (
    SELECT user_id, website AS from_site, time_spent, ts, lead(website) OVER w AS to_site, lead(ts) OVER w AS next_ts
    FROM good WINDOW w AS (PARTITION BY user_id ORDER BY ts, file, line_no, website, time_spent)
),
clicked AS (SELECT website, count(*) AS clicks FROM good GROUP BY website)
SELECT from_site, to_site, count(*) AS moves, count(DISTINCT user_id) AS users, count(*) / any_value(clicks) AS share,
       avg(time_spent) AS avg_time_spent
FROM steps JOIN clicked ON from_site = website
WHERE next_ts - ts <= INTERVAL 30 MINUTE
GROUP BY from_site, to_site
