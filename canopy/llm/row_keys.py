"""A key for each row of a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import cut_lineage

def unused(names: list[str], *wanted: str) -> list[str]:
    """The ``wanted`` names, with underscores before those that ``names`` has already, in any case."""
    taken = {name.lower() for name in names}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def with_row_keys(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is different in each row.

    That is ``key`` itself where it will do.  Otherwise the rows are numbered in
    the order of ``key``, those without one last, and written once with their
    numbers in a new column, so that every later use sees the same ones.  Equal
    tables get equal numbers, however they are partitioned.
    """
    if docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, key
    row, content, read, at, part, start = unused(docs.columns, "_row", "_content", "_read", "_at", "_part", "_start")
    # Equal rows are told apart by where they were read, so that many of them don't meet in one task.
    order = [F.col(key).asc_nulls_last(), F.col(content), F.col(read)]
    placed = cut_lineage(
        docs.withColumns({content: F.xxhash64(*docs.columns), read: F.monotonically_increasing_id()})
        .repartitionByRange(*order).sortWithinPartitions(*order).drop(content, read)
        .withColumn(at, F.monotonically_increasing_id()),
        "numbered",
    )
    number = F.shiftright(at, 33)
    sizes = sorted(placed.groupBy(number.alias("part")).count().collect())
    starts, total = [], 0
    for task, count in sizes:
        starts.append((task, total))
        total += count
    starts = docs.sparkSession.createDataFrame(starts, f"{part} bigint, {start} bigint")
    numbered = placed.withColumn(part, number).join(F.broadcast(starts), part)
    return numbered.withColumn(row, F.col(start) + F.col(at).bitwiseAND(F.lit((1 << 33) - 1))).drop(part, start, at), row
