-- Mean time spent per US click, per website per 10-second window (DuckDB reference).
, stats AS (
    SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start,
           to_timestamp(epoch_us(ts) // 10000000 * 10 + 10) AS window_end,
           website, CAST(count(*) AS BIGINT) AS clicks,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           avg(time_spent) AS avg_time_spent
    FROM good WHERE user_country = 'US'
    GROUP BY ALL
)
SELECT window_start, window_end, website, avg_time_spent FROM stats
