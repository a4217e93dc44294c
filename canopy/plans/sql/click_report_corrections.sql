-- Corrections of earlier windows by each hourly load of log files (DuckDB reference).
, loads AS (
    SELECT try_strptime(regexp_extract(file, '(\d{8}-\d{2})\.log$', 1), '%Y%m%d-%H') AT TIME ZONE 'UTC' AS load_hour,
           to_timestamp(epoch_us(ts) // 10000000 * 10) AS window_start, website, count(*) AS added
    FROM good WHERE user_country = 'US' GROUP BY ALL
),
counted AS (
    SELECT *, sum(added) OVER (PARTITION BY window_start, website ORDER BY load_hour NULLS FIRST) AS new_clicks FROM loads
)
SELECT load_hour, window_start, website, CAST(new_clicks - added AS BIGINT) AS old_clicks, CAST(new_clicks AS BIGINT) AS new_clicks
FROM counted WHERE window_start + INTERVAL 10 SECOND <= load_hour
