-- Click lines that are not good, with the first failing rule (DuckDB reference).
SELECT file, line_no, ts, value,
       CASE WHEN len(p) < 6 THEN 'few_fields' ELSE 'bad_time_spent' END AS reason
FROM parts
WHERE NOT (len(p) >= 6 AND regexp_full_match(p[6], '[+-]?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL)
