-- The five US reports per 10-second window as one table (DuckDB reference).
, stats AS (
    SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start,
           to_timestamp(epoch_us(ts) // 10000000 * 10 + 10) AS window_end,
           website, CAST(count(*) AS BIGINT) AS clicks,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           avg(time_spent) AS avg_time_spent
    FROM good WHERE user_country = 'US'
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, website) = 1 AS most_clicked,
       row_number() OVER (PARTITION BY window_start ORDER BY clicks ASC, website) = 1 AS least_clicked
FROM stats
