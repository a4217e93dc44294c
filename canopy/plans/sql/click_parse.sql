-- Good click lines as typed rows (DuckDB reference).
SELECT file, line_no, ts, user_id, network_name, user_ip, user_country, website, time_spent FROM good
