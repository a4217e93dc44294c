"""Click-log queries and the batch click report job.

Every public query takes ``(spark, tables)``, where ``tables`` is a folder
holding ``click_lines.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import click_line as CL
from canopy.operators import clicks as C
from canopy.sources import click_log
from canopy.sources.topics import table_path


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    session.prepare(spark)
    return C.classify(click_log.read_click_table(spark, table_path(tables, click_log.CLICK_TABLE)))


def _us(spark: SparkSession, tables: str) -> DataFrame:
    return C.for_country(C.parsed(_classified(spark, tables)))


def click_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Good click lines as typed rows (file, line_no, ts and the six fields)."""
    return C.parsed(_classified(spark, tables))


def click_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that cannot be parsed, with reason few_fields or bad_time_spent."""
    return C.quarantined(_classified(spark, tables))


def click_report(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per website in 10-second windows, over US clicks only."""
    return C.window_counts(_us(spark, tables))


def click_top_site(spark: SparkSession, tables: str) -> DataFrame:
    """Most-clicked website among US clicks in each 10-second window."""
    return C.top_site(C.window_counts(_us(spark, tables)))


def click_bottom_site(spark: SparkSession, tables: str) -> DataFrame:
    """Least-clicked website among US clicks in each 10-second window."""
    return C.bottom_site(C.window_counts(_us(spark, tables)))


def click_distinct_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct US users per website per 10-second window."""
    stats = C.site_stats(_us(spark, tables))
    return stats.select("window_start", "window_end", "website", "users")


def click_avg_time(spark: SparkSession, tables: str) -> DataFrame:
    """Mean time spent per US click, per website per 10-second window."""
    stats = C.site_stats(_us(spark, tables))
    return stats.select("window_start", "window_end", "website", "avg_time_spent")


def click_us_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The five US reports per 10-second window as one table."""
    return C.mark_extremes(C.site_stats(_us(spark, tables)))


def click_counts_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly clicks per country code (exactly as written) and website."""
    clicks = C.parsed(_classified(spark, tables))
    return C.window_counts(clicks, "1 hour", "user_country").select(
        "window_start", "window_end", "user_country", "website", "clicks"
    )


def click_distinct_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct US users per UTC day and website (within a few percent)."""
    return C.approx_users_per_day(_us(spark, tables))


def click_file_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per log file: line counts, parse failures and lateness."""
    return C.file_stats(_classified(spark, tables))


def click_crawler_share(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly clicks per website over good lines, with the share from crawler users."""
    return C.crawler_share(C.parsed(_classified(spark, tables)))


def click_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per log file: lines, and lines repeating the line just before them."""
    session.prepare(spark)
    return C.repeated_lines(click_log.read_click_table(spark, table_path(tables, click_log.CLICK_TABLE)))


def click_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of every user, over good clicks of all countries: length, websites, entry, exit and time spent."""
    return C.sessions(C.parsed(_classified(spark, tables)))


def click_site_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Where visitors go next from each website, how often, and how long they stayed before."""
    return C.site_flows(C.parsed(_classified(spark, tables)))


def click_report_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of earlier windows of the US click report that each hourly load of log files corrects."""
    return C.corrections(_us(spark, tables))


def report_on_folder(spark: SparkSession, source: str, output: str, raw: bool = False) -> dict:
    """Batch click report from one location to another.

    ``source`` holds stored click lines, or with ``raw`` the text log files
    themselves.  Outputs are those of :func:`run_click_report`.
    """
    read = click_log.read_text_logs if raw else click_log.read_click_table
    return run_click_report(spark, read(spark, source), output)


def run_click_report(spark: SparkSession, lines: DataFrame, output: str) -> dict:
    """Batch click report over click lines; writes every output, replacing earlier ones.

    ``output/us_clicks``   every US click as ``(user_id,...,time_spent)``
    ``output/windows``     every window count as ``(website,clicks)``
    ``output/quarantine``  lines that are not good, with a reason (Parquet)
    ``output/counts``      the window counts as a table (Parquet)
    Returns the output locations.
    """
    session.prepare(spark)
    out = output.rstrip("/")
    loc = {k: f"{out}/{k}" for k in ("us_clicks", "windows", "quarantine", "counts")}
    classified = C.classify(lines)
    C.quarantined(classified).write.mode("overwrite").parquet(loc["quarantine"])
    us = C.for_country(C.parsed(classified))
    fields = [F.col(c) for c in CL.CLICK_FIELDS]
    click_log.write_text_lines(us.select(CL.tuple_line(*fields).alias("line")), loc["us_clicks"])
    counts = C.window_counts(us)
    counts.write.mode("overwrite").parquet(loc["counts"])
    saved = spark.read.parquet(loc["counts"])
    click_log.write_text_lines(
        saved.select(CL.tuple_line(F.col("website"), F.col("clicks")).alias("line")), loc["windows"]
    )
    return loc


def run_us_reports(spark: SparkSession, lines: DataFrame, output: str) -> dict:
    """Write each of the five US window reports to its own folder (Parquet), replacing earlier output."""
    session.prepare(spark)
    out = output.rstrip("/")
    stats = C.mark_extremes(C.site_stats(C.for_country(C.parsed(C.classify(lines)))))
    stats.write.mode("overwrite").parquet(f"{out}/all")
    saved = spark.read.parquet(f"{out}/all")
    keys = ["window_start", "window_end", "website"]
    reports = {
        "clicks": saved.select(*keys, "clicks"),
        "top_site": saved.where("most_clicked").select(*keys, "clicks"),
        "bottom_site": saved.where("least_clicked").select(*keys, "clicks"),
        "distinct_users": saved.select(*keys, "users"),
        "avg_time": saved.select(*keys, "avg_time_spent"),
    }
    loc = {}
    for name, df in reports.items():
        loc[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(loc[name])
    return loc
