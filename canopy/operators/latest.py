"""Latest version per key, with an optional lifetime, and change audits.

``latest_per_key`` is a hash aggregate (``max_by``), not a window: partial
aggregation runs before the shuffle, so a key that is re-sent millions of
times costs one row per map task, not one task holding every version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (unique per key)."""
    others = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_latest")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def latest_before_and_now(df: DataFrame, key: str, since: Column, order: str = "seq", ts: str = "ts") -> DataFrame:
    """One row per ``key`` with its latest row as ``now``, and the latest with ``ts`` up to ``since`` as ``before``.

    Both are structs of the other columns, found in one pass; ``before`` is
    null for a key that came later.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    early = df.withColumn("_early", F.when(F.col(ts) <= since, F.col(order)))
    return early.groupBy(key).agg(F.max_by(row, F.col(order)).alias("now"), F.max_by(row, F.col("_early")).alias("before"))


def latest_alive(
    df: DataFrame,
    key: str,
    as_of: Column | _dt.datetime | None = None,
    lifetime: str = "24 hours",
    order: str = "seq",
    ts: str = "ts",
) -> DataFrame:
    """Latest row per key among rows with ``ts <= as_of``, kept only while alive.

    Each write resets the lifetime, so a key is shown when its latest write
    is younger than ``lifetime`` at ``as_of``; an older write never keeps it
    alive.  ``as_of`` defaults to the largest ``ts`` in ``df`` (computed as a
    scalar subquery, so nothing is collected).
    """
    if as_of is None:
        as_of = df.agg(F.max(ts)).scalar()
    elif not isinstance(as_of, Column):
        as_of = F.lit(as_of)
    scoped = df.withColumn("_as_of", as_of)
    scoped = scoped.where(F.col(ts) <= F.col("_as_of"))
    latest = latest_per_key(scoped, key, order)
    alive = F.col(ts) > F.col("_as_of") - F.expr(f"INTERVAL {lifetime}")
    return latest.where(alive).drop("_as_of")


def value_changes(df: DataFrame, key: str, value: str, order: str = "seq", buckets: int = 64) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key.

    Null counts as a value.  Adds ``old_<value>``; the first row of a key
    gives nothing.

    A key's rows are split into ``buckets`` ranges of ``order`` so that a
    very hot key is spread over many tasks: the previous value is taken
    within each (key, range) partition, and the first row of a range takes
    the last value of the key's nearest earlier non-empty range, from a
    table of at most ``buckets`` rows per key.
    """
    lo = df.agg(F.min(order)).scalar()
    hi = df.agg(F.max(order)).scalar()
    span = (hi - lo + F.lit(1)).cast("double")
    bucket = F.least(F.floor((F.col(order) - lo) / span * buckets), F.lit(buckets - 1)).cast("int")
    rows = df.withColumn("_b", bucket)
    w = Window.partitionBy(key, "_b").orderBy(order)
    rows = rows.select("*", F.lag(F.col(value)).over(w).alias("_prev"), (F.row_number().over(w) == 1).alias("_first"))
    tails = rows.groupBy(key, "_b").agg(F.max_by(F.col(value), F.col(order)).alias("_tail"))
    tw = Window.partitionBy(key).orderBy("_b")
    carried = tails.select(
        key, "_b", F.lag("_tail").over(tw).alias("_carried"), (F.row_number().over(tw) == 1).alias("_key_first")
    )
    joined = rows.join(carried, [key, "_b"])
    old = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    opening = F.col("_first") & F.col("_key_first")
    return (
        joined.withColumn(f"old_{value}", old)
        .where(~opening & ~F.col(value).eqNullSafe(F.col(f"old_{value}")))
        .drop("_b", "_prev", "_first", "_carried", "_key_first")
    )
