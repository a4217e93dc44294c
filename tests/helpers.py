"""Small helpers to build topic rows in tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from canopy.sources.topics import TOPIC_SCHEMA

EPOCH = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def body(value) -> bytes | None:
    """Message body bytes: dicts become compact JSON, str is encoded, bytes pass."""
    if value is None or isinstance(value, (bytes, bytearray)):
        return value
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value).encode("utf-8")


def topic(spark: SparkSession, rows) -> DataFrame:
    """Topic frame from (seq, value) pairs; ts is seq seconds after EPOCH."""
    data = [(seq, EPOCH + dt.timedelta(seconds=seq), body(v)) for seq, v in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def write_topics(spark: SparkSession, folder: str, nodes, products) -> str:
    """Store node and product rows as topic tables inside ``folder``."""
    topic(spark, nodes).write.parquet(f"{folder}/node_messages.parquet")
    topic(spark, products).write.parquet(f"{folder}/product_messages.parquet")
    return folder


def read_rows(spark: SparkSession, path: str):
    return [(r.seq, r.ts, r.value) for r in spark.read.parquet(path).collect()]
