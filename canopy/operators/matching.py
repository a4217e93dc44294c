"""Find the rows that a join will keep, before it moves any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter that is sent to all tasks: 8 MB, however many rows there are.
FILTER_BITS = 1 << 26


def among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be in ``wanted``: all that are, and some others whose hash agrees.

    Joining rows with the few keys that are wanted would shuffle all of them.
    Here a bitmap of the wanted hashes, whose size is fixed, goes to the rows
    instead, so that the join that follows moves little more than it keeps.
    """
    part = 1 << 15  # bits in one value of bitmap_construct_agg
    at = f"pmod(xxhash64({key}), {FILTER_BITS})"
    maps = wanted.selectExpr(f"{at} AS at").groupBy(F.expr(f"at DIV {part}").alias("_part")).agg(
        F.expr(f"bitmap_construct_agg(at % {part})").alias("_map")
    )
    byte = f"CAST(conv(hex(substring(_map, CAST({at} % {part} DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    found = F.expr(f"_part = {at} DIV {part} AND getbit({byte}, CAST({at} % 8 AS INT)) = 1")
    return rows.join(F.broadcast(maps), found, "left_semi")
