"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements live in ``sql/`` beside this module, one file per query,
named after the query.  Click queries share the ``us_clicks.sql`` prefix,
which defines the good click lines; the tests run each statement in DuckDB
over the same Parquet tables and compare it with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

#: Query name -> file holding the shared prefix its statement extends.
_PREFIX = {
    "click_report": "us_clicks.sql",
    "click_parse": "us_clicks.sql",
    "click_quarantine": "us_clicks.sql",
    "click_us_reports": "us_clicks.sql",
    "click_counts_by_country": "us_clicks.sql",
    "click_file_stats": "us_clicks.sql",
    "click_top_site": "us_clicks.sql",
    "click_bottom_site": "us_clicks.sql",
    "click_distinct_users": "us_clicks.sql",
    "click_avg_time": "us_clicks.sql",
    "click_sessions": "us_clicks.sql",
    "click_site_flows": "us_clicks.sql",
    "click_report_corrections": "us_clicks.sql",
}


def _read(name: str) -> str:
    lines = (_SQL_DIR / name).read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--"))


def statement(query: str) -> str:
    """Full DuckDB statement for ``query``."""
    body = _read(f"{query}.sql")
    prefix = _PREFIX.get(query)
    return f"{_read(prefix)}\n{body}" if prefix else body


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.name not in set(_PREFIX.values()))
