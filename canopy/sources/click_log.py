"""Click logs: stored click-line tables, raw text log files, and text outputs.

A stored click line has ``file`` (log file name), ``line_no`` (from 1), ``ts``
(time the click was logged) and ``value`` (the raw line).  Raw text logs are
read in splits of any size; every line keeps its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import cut_lineage

#: Schema of a stored click-line table.
CLICK_LINE_SCHEMA = "file STRING, line_no INT, ts TIMESTAMP, value STRING"
CLICK_TABLE = "click_lines"


def read_click_table(spark: SparkSession, path: str) -> DataFrame:
    """Read stored click lines (Parquet) over all cores when small."""
    return spark.read.schema(CLICK_LINE_SCHEMA).parquet(path)


def read_click_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of stored click-line files as a stream, oldest file first."""
    reader = spark.readStream.schema(CLICK_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _placed_lines(reader, path: str, ts: Column | None) -> DataFrame:
    """Lines of text files with their file and the split that they were read in."""
    lines = reader.option("lineSep", "\n").text(path)
    return lines.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"), (ts if ts is not None else F.current_timestamp()).alias("ts"), "value",
    )


def number_lines(placed: DataFrame) -> DataFrame:
    """Click lines with their line numbers, from those of :func:`read_text_log_stream`.

    A file may be read in many splits by many tasks.  Each split counts its
    lines, and the sums of the counts before it give its first line number.
    Lines are written once, so that both steps see them in the same places.
    """
    placed = cut_lineage(placed.withColumn("place", F.monotonically_increasing_id()), "log-lines")
    splits = placed.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = "coalesce(sum(n) OVER (PARTITION BY path ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    starts = splits.selectExpr("path", "split", f"{before} - first + 1 AS shift")
    return placed.join(starts, ["path", "split"]).select("file", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "ts", "value")


def read_text_logs(spark: SparkSession, path: str, ts: Column | None = None) -> DataFrame:
    """Read raw text log files as click lines with file name and line number.

    Lines end at ``\\n`` only and are numbered from 1.  ``ts`` defaults to the
    read time, the clock the click report used when logs carry no timestamp of
    their own.
    """
    return number_lines(_placed_lines(spark.read, path, ts))


def read_text_log_stream(spark: SparkSession, path: str, ts: Column | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text log files as a stream of lines with their splits.

    A file is read within one micro-batch, where :func:`number_lines` gives
    its lines their numbers; the streaming click reports do that.  ``ts`` defaults
    to the time the micro-batch reads the file.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _placed_lines(reader, path, ts)


def write_text_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row of ``column``."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
