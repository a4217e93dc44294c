"""Column expressions for raw click lines.

A line is split at every comma (empty fields kept).  It is good when it has
six or more fields and the sixth is an optional sign and ASCII digits within
the signed 32-bit range; further fields are ignored.  Nothing is trimmed,
unquoted or case-folded, so ``" 5"``, ``"5.0"`` and ``"5\\r"`` are bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field names, in line order.
CLICK_FIELDS = ("user_id", "network_name", "user_ip", "user_country", "website", "time_spent")

_INTEGER = "^[+-]?[0-9]+\\z"


def parts(value: Column) -> Column:
    """All comma-separated fields, empty ones kept."""
    return F.split(value, ",", -1)


def time_spent(parts_col: Column) -> Column:
    """The sixth field as INT; null unless it is a plain in-range integer."""
    raw = F.get(parts_col, 5)
    return F.when(raw.rlike(_INTEGER), raw.try_cast("int"))


def bad_reason(parts_col: Column, time_spent_col: Column) -> Column:
    """``few_fields``, ``bad_time_spent`` or null for a good line."""
    return F.when(F.size(parts_col) < 6, F.lit("few_fields")).when(
        time_spent_col.isNull(), F.lit("bad_time_spent")
    )


def tuple_line(*cols: Column) -> Column:
    """``(a,b,...)`` text of the given columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))
