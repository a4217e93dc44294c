-- US clicks per website per 10-second window (DuckDB reference).
SELECT to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start,
       to_timestamp(epoch_us(ts) // 10000000 * 10 + 10) AS window_end,
       website, CAST(count(*) AS BIGINT) AS clicks
FROM good WHERE user_country = 'US'
GROUP BY ALL
