"""Click parsing, quarantine and window reports."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import duckdb
import pytest

from canopy.operators import clicks as C
from canopy.plans import clicks as CQ
from canopy.plans import reference_sql
from canopy.sources import click_log
from tests import brute_force as B

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up click lines with the times they were logged (seconds after the epoch).
WORKED = [
    (1, "u1,netA,10.0.0.1,US,a.example,10"),
    (3, "u2,netA,10.0.0.2,US,a.example,20"),
    (4, "u1,netA,10.0.0.1,US,a.example,60"),
    (5, "u3,netB,10.0.0.3,NZ,a.example,99"),
    (9, "u2,netA,10.0.0.2,US,b.example,5"),
    (9, "u4,netB,10.0.0.4,us,b.example,7"),
    (10, "u1,netA,10.0.0.1,US,a.example,8"),
    (12, "u2,netA,10.0.0.2,US,b.example,4,extra"),
    (13, ""),
    (14, "u5,netA,10.0.0.5,US,c.example"),
    (15, "u5,netA,10.0.0.5,US,c.example,5.0"),
    (16, "u5,netA,10.0.0.5,US,c.example,2147483648"),
    (17, "u5,netA,10.0.0.5,US,c.example, 5"),
    (18, "u5,netA,10.0.0.5,US,c.example,5\r"),
]


def _lines(spark, rows, file="web00-19700101-00.log"):
    data = [(file, i + 1, EPOCH + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(rows)]
    return spark.createDataFrame(data, click_log.CLICK_LINE_SCHEMA)


def _secs(t):
    return int((t - EPOCH.replace(tzinfo=None)).total_seconds()) if t.tzinfo is None else int((t - EPOCH).total_seconds())


def test_worked_example(spark):
    classified = C.classify(_lines(spark, WORKED))
    reasons = [r.reason for r in classified.orderBy("line_no").collect()]
    assert reasons[:8] == [None] * 8
    assert reasons[8:] == ["few_fields", "few_fields"] + ["bad_time_spent"] * 4
    us = C.for_country(C.parsed(classified))
    assert us.count() == 6
    stats = {(_secs(r.window_start), r.website): (r.clicks, r.users, r.avg_time_spent, r.most_clicked, r.least_clicked)
             for r in C.mark_extremes(C.site_stats(us)).collect()}
    assert stats == {
        (0, "a.example"): (3, 2, 30.0, True, False),
        (0, "b.example"): (1, 1, 5.0, False, True),
        (10, "a.example"): (1, 1, 8.0, True, True),
        (10, "b.example"): (1, 1, 4.0, False, False),
    }
    top = {_secs(r.window_start): r.website for r in C.top_site(C.window_counts(us)).collect()}
    bottom = {_secs(r.window_start): r.website for r in C.bottom_site(C.window_counts(us)).collect()}
    assert top == {0: "a.example", 10: "a.example"} and bottom == {0: "b.example", 10: "a.example"}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW click_lines AS SELECT * FROM '{folder}/click_lines.parquet'")
    return con


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for x in r:
            if isinstance(x, float):
                x = round(x, 9)
            elif isinstance(x, dt.datetime):
                x = x.replace(tzinfo=None) if x.tzinfo is None else x.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(x)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("query", reference_sql.available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_reference_sql(spark, request, which, query):
    folder = request.getfixturevalue(which)
    expected = _duck(folder).execute(reference_sql.statement(query)).fetchall()
    got = [tuple(r) for r in getattr(CQ, query)(spark, folder).collect()]
    assert _norm(got) == _norm(expected)


def test_single_reports_agree_with_combined(spark, small):
    combined = {(r.window_start, r.website): r for r in CQ.click_us_reports(spark, small).collect()}
    top = {(r.window_start, r.website) for r in CQ.click_top_site(spark, small).collect()}
    bottom = {(r.window_start, r.website) for r in CQ.click_bottom_site(spark, small).collect()}
    assert top == {k for k, r in combined.items() if r.most_clicked}
    assert bottom == {k for k, r in combined.items() if r.least_clicked}
    users = {(r.window_start, r.website): r.users for r in CQ.click_distinct_users(spark, small).collect()}
    assert users == {k: r.users for k, r in combined.items()}
    avg = {(r.window_start, r.website): r.avg_time_spent for r in CQ.click_avg_time(spark, small).collect()}
    assert avg == {k: r.avg_time_spent for k, r in combined.items()}


def test_approximate_users_within_bound(spark, small):
    rows = spark.read.parquet(f"{small}/click_lines.parquet").collect()
    exact = defaultdict(set)
    for r in rows:
        f, _ = B.click_fields(r.value)
        if f and f[3] == "US":
            exact[(r.ts.astimezone(dt.timezone.utc).date(), f[4])].add(f[0])
    got = {(r.day, r.website): r.users_approx for r in CQ.click_distinct_users_approx(spark, small).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        assert abs(got[k] - len(users)) <= 0.1 * len(users)


def test_report_job_outputs(spark, tmp_path):
    loc = CQ.run_click_report(spark, _lines(spark, WORKED), str(tmp_path))
    us = sorted(r.value for r in spark.read.text(loc["us_clicks"]).collect())
    assert "(u2,netA,10.0.0.2,US,b.example,4)" in us and len(us) == 6
    windows = sorted(r.value for r in spark.read.text(loc["windows"]).collect())
    assert windows == ["(a.example,1)", "(a.example,3)", "(b.example,1)", "(b.example,1)"]
    assert spark.read.parquet(loc["quarantine"]).count() == 6
    CQ.run_click_report(spark, _lines(spark, WORKED[:3]), str(tmp_path))
    assert spark.read.text(loc["windows"]).collect()[0].value == "(a.example,3)"


def test_us_report_outputs(spark, tmp_path):
    loc = CQ.run_us_reports(spark, _lines(spark, WORKED), str(tmp_path))
    assert set(loc) == {"clicks", "top_site", "bottom_site", "distinct_users", "avg_time"}
    assert spark.read.parquet(loc["top_site"]).count() == 2


def test_text_log_reader(spark, tmp_path):
    # Made-up raw log files with a header, a carriage return and no final newline.
    (tmp_path / "web01-20261102-05.log").write_text("user_id,net\nu1,n,ip,US,a.example,3\r\nu2,n,ip,US,b.example,4")
    (tmp_path / "web02-20261102-05.log").write_text("u3,n,ip,US,a.example,1\n")
    lines = click_log.read_text_logs(spark, str(tmp_path))
    got = sorted((r.file, r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("web01-20261102-05.log", 1, "user_id,net"),
        ("web01-20261102-05.log", 2, "u1,n,ip,US,a.example,3\r"),
        ("web01-20261102-05.log", 3, "u2,n,ip,US,b.example,4"),
        ("web02-20261102-05.log", 1, "u3,n,ip,US,a.example,1"),
    ]
    reasons = {r.line_no: r.reason for r in C.classify(lines).where("file like 'web01%'").collect()}
    assert reasons == {1: "few_fields", 2: "bad_time_spent", 3: None}


def test_crawler_share_and_repeats(spark, small):
    rows = spark.read.parquet(f"{small}/click_lines.parquet").collect()
    files = defaultdict(list)
    for r in rows:
        files[r.file].append((r.line_no, r.value))
    expected = {}
    for f, lines in files.items():
        lines.sort()
        expected[f] = (len(lines), sum(1 for a, b in zip(lines, lines[1:]) if a[1] == b[1]))
    got = {r.file: (r.lines, r.repeated) for r in CQ.click_repeated_lines(spark, small).collect()}
    assert got == expected
    share = CQ.click_crawler_share(spark, small).collect()
    good = [B.click_fields(r.value)[0] for r in rows]
    good = [g for g in good if g]
    assert sum(r.clicks for r in share) == len(good)
    assert sum(r.crawler_clicks for r in share) == sum(1 for g in good if g[0].startswith("ucrawl"))


def test_text_log_stream(spark, tmp_path):
    # Made-up raw log file read as a stream.
    src = tmp_path / "logs"
    src.mkdir()
    (src / "web03-20261102-07.log").write_text("u1,n,ip,US,a.example,3\nbad line\n")
    out = tmp_path / "out"
    stream = click_log.read_text_log_stream(spark, str(src))
    q = stream.writeStream.option("checkpointLocation", str(out / "_chk")).foreachBatch(
        lambda batch, _: click_log.number_lines(batch).write.mode("append").parquet(str(out / "rows"))
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    q.stop()
    got = sorted((r.file, r.line_no, r.value) for r in spark.read.parquet(str(out / "rows")).collect())
    assert got == [("web03-20261102-07.log", 1, "u1,n,ip,US,a.example,3"), ("web03-20261102-07.log", 2, "bad line")]


def test_sessions_cross_hours_and_split_after_the_gap(spark):
    # Made-up clicks: a visit over the full hour, a pause of exactly 30 minutes, and one a second longer.
    rows = [(3500, "u1,n,ip,US,a.example,1"), (3700, "u1,n,ip,NZ,b.example,2"), (5500, "u1,n,ip,US,a.example,-1"),
            (7301, "u1,n,ip,US,c.example,5"), (7301, "u1,n,ip,US,d.example,5"), (3600, "u2,n,ip,US,a.example,7"), (3601, "bad")]
    got = sorted(
        (r.user_id, _secs(r.session_start), _secs(r.session_end), r.clicks, r.websites, r.entry_site, r.exit_site, r.time_spent)
        for r in C.sessions(C.parsed(C.classify(_lines(spark, rows)))).collect()
    )
    assert got == [
        ("u1", 3500, 5500, 3, 2, "a.example", "a.example", 2),
        ("u1", 7301, 7301, 2, 2, "c.example", "d.example", 10),
        ("u2", 3600, 3600, 1, 1, "a.example", "a.example", 7),
    ]


def test_report_from_a_folder_of_raw_logs(spark, tmp_path):
    # Made-up log files.
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "web01-19700101-00.log").write_text("u1,n,ip,US,a.example,3\nbad line\n")
    (tmp_path / "logs" / "web02-19700101-00.log").write_text("u2,n,ip,NZ,a.example,3\nu3,n,ip,US,b.example,4\n")
    found = CQ.report_on_folder(spark, str(tmp_path / "logs"), str(tmp_path / "out"), raw=True)
    assert sorted(r.value for r in spark.read.text(found["us_clicks"]).collect()) == [
        "(u1,n,ip,US,a.example,3)", "(u3,n,ip,US,b.example,4)"
    ]
    assert spark.read.parquet(found["quarantine"]).count() == 1


def test_long_logs_are_numbered_across_splits(spark, tmp_path):
    # Made-up log files that are cut into splits of 500 bytes.
    files = {f"web{k:02d}-20261102-00.log": [f"line {i} " + "x" * (i * 7 % 90) + "\r" * (i % 2) for i in range(n)] for k, n in enumerate((400, 0, 1, 90))}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n" * (len(lines) % 2))
    sizes = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name) for name in sizes]
    try:
        spark.conf.set(sizes[0], "500")
        spark.conf.set(sizes[1], "10")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = click_log.read_text_logs(spark, str(tmp_path)).collect()
    finally:
        for name, value in zip(sizes, before):
            spark.conf.set(name, value)
    assert sorted((r.file, r.line_no, r.value) for r in found) == sorted((f, i + 1, v) for f, lines in files.items() for i, v in enumerate(lines))
