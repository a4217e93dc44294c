"""Message topics: the catalogue node topic and the product topic.

A topic is read with a fixed envelope schema: ``seq`` (arrival position, one
order across both topics), ``ts`` (broker time) and ``value`` (the message
body as bytes, null for a tombstone).  Stored topics are Parquet; a live
topic is read from Kafka with the same envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Envelope of every topic message.
TOPIC_SCHEMA = "seq BIGINT, ts TIMESTAMP, value BINARY"

NODE_TOPIC = "node_messages"
PRODUCT_TOPIC = "product_messages"


def table_path(folder: str, name: str) -> str:
    """Location of a stored table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored topic (Parquet) with its envelope schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of stored topic files as a stream, oldest file first."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


#: Place of a broker record in one arrival order over all topics and partitions.
POSITION = "STRUCT<ms: BIGINT, topic: INT, partition: INT, offset: BIGINT>"


def read_records(records: DataFrame, rank: int) -> DataFrame:
    """Broker records as topic messages, in the envelope schema with ``seq`` as a :data:`POSITION`.

    ``records`` has ``timestamp``, ``partition``, ``offset`` and ``value``, as
    the Kafka connector gives them.  A broker orders records only within a
    partition, so the order is by time, then topic (``rank``), partition and
    offset.  Structs compare field by field, so every offset has room.
    """
    position = F.struct(
        F.unix_millis("timestamp").alias("ms"), F.lit(rank).alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
    )
    return records.select(position.cast(POSITION.lower()).alias("seq"), F.col("timestamp").alias("ts"), "value")


def read_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, rank: int = 0, streaming: bool = True
) -> DataFrame:
    """Read a Kafka topic with :func:`read_records`.

    ``rank`` places the topic among others whose records come in the same
    millisecond: 0 for nodes and 1 for products lets products find their
    parents.  Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    records = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return read_records(records, rank)


def write_json_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one JSON document per line (compact UTF-8), replacing earlier output."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_kafka_topic(df: DataFrame, bootstrap_servers: str, topic: str, column: str = "value") -> None:
    """Publish ``column`` as message values without a key (at-least-once)."""
    (
        df.select(F.col(column).cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
