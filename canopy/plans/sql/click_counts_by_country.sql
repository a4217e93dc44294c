-- Hourly clicks per country code and website over all good lines (DuckDB reference).
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start,
       to_timestamp(epoch_us(ts) // 3600000000 * 3600 + 3600) AS window_end,
       user_country, website, CAST(count(*) AS BIGINT) AS clicks
FROM good GROUP BY ALL
