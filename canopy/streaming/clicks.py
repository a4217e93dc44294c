"""Streaming click reports over a folder of click-line files.

No line is dropped as late, so any window may still change.  Its counts
therefore lie in tables, not in memory: every micro-batch adds the counts of
its own lines, and readers see their sums (see :mod:`canopy.streaming.store`).
Side outputs (US clicks as tuple lines, quarantined lines) come from a second
query over the same source with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy import session
from canopy.functions import click_line as CL
from canopy.operators import clicks as C
from canopy.sources.click_log import number_lines
from canopy.streaming import batches
from canopy.streaming.store import Store, Table

WINDOW_KEYS = ["window_start", "window_end", "website"]
_WINDOW = "window_start TIMESTAMP, window_end TIMESTAMP"
_SITE = f"{_WINDOW}, website STRING"
COUNT_TABLES = {"windows": Table(f"{_SITE}, clicks BIGINT", tuple(WINDOW_KEYS), sums=True)}
REPORT_TABLES = {
    "users": Table(f"{_SITE}, user_id STRING, hour BIGINT, clicks BIGINT, time_spent BIGINT", (*WINDOW_KEYS, "user_id", "hour"), "hour", sums=True),
    "clicks": Table(f"{_SITE}, clicks BIGINT", tuple(WINDOW_KEYS)),
    "distinct_users": Table(f"{_SITE}, users BIGINT", tuple(WINDOW_KEYS)),
    "avg_time": Table(f"{_SITE}, avg_time_spent DOUBLE", tuple(WINDOW_KEYS)),
    "top_site": Table(f"{_SITE}, clicks BIGINT", ("window_start", "window_end")),
    "bottom_site": Table(f"{_SITE}, clicks BIGINT", ("window_start", "window_end")),
}


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    def numbered(batch: DataFrame, batch_id: int) -> None:
        sink(batch if "line_no" in batch.columns else number_lines(batch), batch_id)

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(numbered)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.queryName(name).start()


def start_side_outputs(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append US clicks as tuple lines and quarantined lines, per micro-batch."""
    out = output.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = C.classify(batch).persist()
        us = C.for_country(C.parsed(classified))
        fields = [F.col(c) for c in CL.CLICK_FIELDS]
        batches.write_batch(us.select(CL.tuple_line(*fields).alias("value")), f"{out}/us_clicks", batch_id, "text")
        batches.write_batch(C.quarantined(classified), f"{out}/quarantine", batch_id)
        classified.unpersist()

    return _start(lines, sink, f"{checkpoint.rstrip('/')}/side", available_now, "click-side-outputs")


def _counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Clicks and time spent per US window and website (and any extra ``keys``) of one micro-batch."""
    us = C.windowed(C.for_country(C.parsed(C.classify(lines))))
    return us.groupBy(*WINDOW_KEYS, *keys).agg(F.count(F.lit(1)).alias("clicks"), F.sum("time_spent").alias("time_spent"))


def start_window_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep window counts current: each micro-batch adds its own counts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        update = Store(batch.sparkSession, output, COUNT_TABLES).begin(batch_id)
        update.write("windows", _counts(batch))
        update.commit()

    return _start(lines, sink, f"{checkpoint.rstrip('/')}/windows", available_now, "click-windows")


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """The window table as it stands: one row per window and website."""
    return Store(spark, output, COUNT_TABLES).last().current("windows")


def start_us_reports(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the five US reports current while the stream runs, each in its own table; read them with :func:`us_report`.

    Clicks are counted per window, website and user, so distinct users are
    exact without gathering the users of a window.  Each micro-batch adds its
    counts, and writes the reports of the windows that it changed, from the
    stored counts of their hours.
    """
    stores: list[Store] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = session.prepare(batch.sparkSession)
        if not stores:
            stores.append(Store(spark, output, REPORT_TABLES))
        update = stores[0].begin(batch_id)
        hour = F.floor(F.unix_micros("window_start") / F.lit(3_600_000_000)).cast("bigint")
        new = update.write("users", _counts(batch, "user_id").withColumn("hour", hour))
        windows = new.select("window_start").distinct()
        # The few hours go to all tasks, so the users of an hour needn't come together in one.
        rows = update.current("users", F.broadcast(new.select("hour").distinct())).join(windows, "window_start", "left_semi")
        stats = session.cut_lineage(rows.groupBy(*WINDOW_KEYS).agg(
            F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), (F.sum("time_spent") / F.sum("clicks")).alias("avg_time_spent")
        ), "window-stats")
        for name in ("clicks", "distinct_users", "avg_time"):
            update.write(name, stats)
        update.write("top_site", C.top_site(stats))
        update.write("bottom_site", C.bottom_site(stats))
        update.commit()

    return _start(lines, sink, f"{checkpoint.rstrip('/')}/users", available_now, "click-us-reports")


def us_report(spark: SparkSession, output: str, name: str = "all") -> DataFrame:
    """One of the US reports as it stands: clicks, top_site, bottom_site, distinct_users, avg_time, or all in one table."""
    now = Store(spark, output, REPORT_TABLES).last()
    if name != "all":
        return now.current(name)
    sites = now.current("clicks").join(now.current("distinct_users"), WINDOW_KEYS).join(now.current("avg_time"), WINDOW_KEYS)
    for report, flag in (("top_site", "most_clicked"), ("bottom_site", "least_clicked")):
        sites = sites.join(now.current(report).select("window_start", F.col("website").alias(f"_{flag}")), "window_start")
        sites = sites.withColumn(flag, F.col("website") == F.col(f"_{flag}"))
    return sites.select(*WINDOW_KEYS, "clicks", "users", "avg_time_spent", "most_clicked", "least_clicked")


def run_click_report_stream(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Process every available click file, then return the current window counts."""
    session.prepare(spark)
    for q in (start_side_outputs(lines, output, checkpoint), start_window_counts(lines, output, checkpoint)):
        q.awaitTermination()
    return current_windows(spark, output).select(*WINDOW_KEYS, "clicks")


def run_us_reports_stream(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Process every available click file, then return the US reports in one table."""
    session.prepare(spark)
    start_us_reports(lines, output, checkpoint).awaitTermination()
    return us_report(spark, output)


def start_late_window_counts(
    lines: DataFrame, output: str, checkpoint: str, lateness: str = "10 minutes", available_now: bool = True
) -> StreamingQuery:
    """Count US clicks per window and website, without those that come too late.

    Before a micro-batch the watermark is the largest ``ts`` of all earlier
    lines, good or bad, minus ``lateness``.  A click counts if its window
    ends after that.  Each micro-batch writes its own part of two tables, from
    its lines and the parts of the micro-batch before it, so a replay
    replaces them: ``marks`` (largest ``ts`` so far, clicks dropped) and
    ``windows`` (counts so far of the windows that were open).  A window is
    marked ``closed`` once, when the watermark has passed it, and then leaves
    the state.
    """
    out = output.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = 0
        if batch_id:
            newest = spark.read.parquet(batches.batch_path(f"{out}/marks", batch_id - 1)).first()["newest"]
        batch = batch.persist()

        def watermark(micros: int) -> Column:
            return F.timestamp_micros(F.lit(micros)) - F.expr(f"INTERVAL {lateness}")

        window = F.window("ts", C.WINDOW)
        us = C.for_country(C.parsed(C.classify(batch))).select(
            window["start"].alias("window_start"), window["end"].alias("window_end"), "website"
        )
        counts = us.groupBy(*WINDOW_KEYS).agg(F.count("*").alias("clicks")).withColumn("late", F.col("window_end") <= watermark(newest))
        late = counts.where("late").agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("dropped_late_clicks"))
        seen = F.coalesce(F.unix_micros(F.max("ts")), F.lit(0))
        marks = batch.agg(F.greatest(seen, F.lit(newest)).cast("bigint").alias("newest")).crossJoin(late)  # one row each
        batches.write_batch(marks, f"{out}/marks", batch_id)
        newest = spark.read.parquet(batches.batch_path(f"{out}/marks", batch_id)).first()["newest"]
        open_ = counts.where("NOT late").drop("late")
        if batch_id:
            before = spark.read.parquet(batches.batch_path(f"{out}/windows", batch_id - 1))
            open_ = open_.unionByName(before.where("NOT closed").drop("closed"))
        total = open_.groupBy(*WINDOW_KEYS).agg(F.sum("clicks").alias("clicks"))
        batches.write_batch(total.withColumn("closed", F.col("window_end") <= watermark(newest)), f"{out}/windows", batch_id)
        batch.unpersist()

    return _start(lines, sink, f"{checkpoint.rstrip('/')}/late-windows", available_now, "click-late-windows")


def run_late_window_counts(
    spark: SparkSession, lines: DataFrame, output: str, checkpoint: str, lateness: str = "10 minutes"
) -> tuple[DataFrame, int]:
    """Process every available click file; return all window counts, open windows included, and the clicks dropped so far."""
    session.prepare(spark)
    start_late_window_counts(lines, output, checkpoint, lateness).awaitTermination()
    out = output.rstrip("/")
    marks = batches.read_batches(spark, f"{out}/marks").agg(F.sum("dropped_late_clicks").alias("n"), F.max("batch_id").alias("last")).first()
    windows = batches.read_batches(spark, f"{out}/windows").where(F.col("closed") | (F.col("batch_id") == F.lit(marks["last"])))
    return windows.select(*WINDOW_KEYS, "clicks"), int(marks["n"] or 0)
