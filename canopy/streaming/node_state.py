"""Streaming keyed state: the latest node per id, with a lifetime that each write resets.

Every micro-batch passes its valid node messages through unchanged, and stores
the latest one of each id if it is newer than the stored one.  Each stored
message is also entered in a calendar, under the hour in which its lifetime
ends.  As time goes on, only the entries that fall due are read, and an id has
expired if its latest message has.  Time is the largest ``ts`` of all messages,
valid or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy import session
from canopy.operators import messages
from canopy.operators.latest import latest_per_key
from canopy.streaming.store import Store, Table

_NODE = "id STRING, seq BIGINT, ts TIMESTAMP, parent_id STRING, doc STRING"
TABLES = {
    "messages": Table(_NODE),
    "latest": Table(_NODE, ("id",), "id"),
    "calendar": Table("hour BIGINT, id STRING", ("hour", "id"), "hour"),
    "expired": Table(_NODE),
    "clock": Table("micros BIGINT"),
}
COLUMNS = ["id", "seq", "ts", "parent_id", "doc"]
HOUR = 3_600_000_000


def start_node_state(
    topic: DataFrame, output: str, checkpoint: str, lifetime: str = "24 hours", available_now: bool = True
) -> StreamingQuery:
    """Keep the tables ``messages``, ``latest`` and ``expired`` current in ``output``."""
    stores: list[Store] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not stores:
            stores.append(Store(spark, output, TABLES))
        update = stores[0].begin(batch_id)
        passed = update.write("messages", messages.node_rows(messages.classify_nodes(batch)))
        stored = update.current("latest", passed.select("id")).selectExpr("id", "seq AS old_seq")
        newer = latest_per_key(passed.select(*COLUMNS), "id").join(stored, "id", "left").where("old_seq IS NULL OR seq > old_seq")
        new = update.write("latest", newer)
        end = f"unix_micros(ts + INTERVAL {lifetime})"
        update.write("calendar", new.selectExpr(f"{end} DIV {HOUR} AS hour", "id"))
        before = update.current("clock").agg(F.max("micros")).first()[0] or 0
        now = max(before, batch.agg(F.max(F.unix_micros("ts"))).first()[0] or 0)
        update.write("clock", spark.range(1).select(F.lit(now).alias("micros")))
        due = update.rows("calendar").where(F.col("hour").between(before // HOUR, now // HOUR)).select("id")
        update.write("expired", update.current("latest", due).where(f"{end} > {before}L AND {end} <= {now}L"))
        update.commit()

    writer = topic.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.queryName("node-state").start()


def alive_nodes(spark: SparkSession, output: str, lifetime: str = "24 hours") -> DataFrame:
    """Ids whose latest message is younger than ``lifetime`` at the newest message."""
    state = Store(spark, output, TABLES).last()
    newest = state.current("clock").agg(F.max("micros")).scalar()
    return state.current("latest").where(F.unix_micros(F.expr(f"ts + INTERVAL {lifetime}")) > newest).select(*COLUMNS)


def run_node_state(spark: SparkSession, topic: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Process all available node messages and return the ids still alive at the end."""
    session.prepare(spark)
    start_node_state(topic, output, checkpoint).awaitTermination()
    return alive_nodes(spark, output)
