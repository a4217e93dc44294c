"""Replay-safe micro-batch tables.

A streaming job writes the rows of micro-batch ``N`` into ``<table>/batch_id=N``
and nothing else, overwriting that one folder.  A replayed batch (same id,
same input after a restart) rewrites the same folder, so output is never lost
or doubled.  The current content of an upsert table is the row with the
largest ``batch_id`` per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(
    df: DataFrame, table: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None
) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(batch_path(table, batch_id))


def read_batches(
    spark: SparkSession, table: str, schema: str | None = None, before: int | None = None,
    partitions: str = "batch_id BIGINT",
) -> DataFrame:
    """All written batches (with ``batch_id``), optionally only those before a batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {partitions}")
    df = reader.option("basePath", table).parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether any batch was written to ``table``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def current(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Latest row per key by ``order`` (a hash aggregate, partial before shuffle)."""
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_r")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
