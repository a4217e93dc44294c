-- Per log file: lines, good, bad, late rows and largest lateness (DuckDB reference).
, hours AS (
    SELECT file, line_no, ts, p,
           strptime(regexp_extract(file, '([0-9]{8}-[0-9]{2})\.log$', 1) || ' +00', '%Y%m%d-%H %z') AS hour,
           (len(p) >= 6 AND regexp_full_match(p[6], '[+-]?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL) AS ok
    FROM parts
)
SELECT file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS good,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS bad,
       CAST(count(*) FILTER (WHERE ts < hour) AS BIGINT) AS late,
       CAST(max((epoch_us(hour) - epoch_us(ts)) // 1000000) FILTER (WHERE ts < hour) AS BIGINT) AS max_late_seconds
FROM hours GROUP BY file
