-- Good US click lines (DuckDB), shared by the click reference queries.
-- A line is good when it has six or more comma fields and the sixth is a
-- plain integer inside the signed 32-bit range.
WITH parts AS (
    SELECT file, line_no, ts, value, string_split(value, ',') AS p FROM click_lines
),
good AS (
    SELECT file, line_no, ts, p[1] AS user_id, p[2] AS network_name, p[3] AS user_ip,
           p[4] AS user_country, p[5] AS website, TRY_CAST(p[6] AS INTEGER) AS time_spent
    FROM parts
    WHERE len(p) >= 6 AND regexp_full_match(p[6], '[+-]?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL
)
