"""Column expressions that decode JSON message bodies and edit documents.

Every expression here is a built-in Spark SQL function, so decoding stays
inside whole-stage code generation.  A body is parsed once into a VARIANT;
field reads and validity checks work on that value.

Strict parsing.  ``try_parse_json`` stops after the first JSON value and
ignores anything after it, so ``{"a":1} x`` would pass.  The body is parsed
inside an array followed by a fixed sentinel string instead: the text holds
exactly one JSON value only if the parsed array has two elements and the
second one is the sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: JSON text appended after the body, inside the wrapping array.
SENTINEL_JSON = '"\\u001fend-of-message"'
#: The sentinel's decoded value.
SENTINEL_VALUE = "\u001fend-of-message"

#: Types a document id may have: a string or any JSON number.
_ID_TYPES = "^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

#: From the end of one number to the next: what lies between, whole strings
#: included, and the number.  All repeats are possessive, so long messages
#: need no backtracking.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def wrapped_parse(text: Column) -> Column:
    """VARIANT array ``[body, sentinel]``; null when the array is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + SENTINEL_JSON + "]")))


def is_single_value(wrapped: Column) -> Column:
    """True when the wrapped parse shows the body was exactly one JSON value."""
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    return F.coalesce((second == F.lit(SENTINEL_VALUE)) & third.isNull(), F.lit(False))


def document(wrapped: Column) -> Column:
    """The body as a VARIANT, taken from the wrapped parse."""
    return F.try_variant_get(wrapped, "$[0]", "variant")


def starts_object(text: Column) -> Column:
    """True when the first non-blank character is ``{`` (an object, once valid)."""
    return text.rlike("^[ \\t\\r\\n]*\\{")


def field(doc: Column, name: str) -> Column:
    """A top-level field as VARIANT: SQL NULL if absent, a variant null if JSON null."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def variant_type(value: Column) -> Column:
    """Type name of a scalar or container VARIANT (``STRING``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(value)


def is_id_value(value: Column) -> Column:
    """True for a present string or number; false for null, booleans and containers."""
    return F.coalesce(variant_type(value).rlike(_ID_TYPES), F.lit(False))


def as_text(value: Column) -> Column:
    """Text of a scalar VARIANT: strings as they are, numbers in plain form (``10.0`` gives ``10``)."""
    return F.try_variant_get(value, "$", "string")


def with_quoted_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters."""
    return F.regexp_replace(text, _NUMBER, '$1"$2"')


def respelled(value: Column) -> Column:
    """True for a number that a VARIANT may spell in another way than the message, such as ``10.0``."""
    kind = variant_type(value)
    return F.coalesce(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | ((kind == "BIGINT") & (as_text(value) == "0")), F.lit(False))


def field_as_written(doc: Column, text: Column, name: str) -> Column:
    """Text of a top-level scalar field, numbers exactly as ``text`` spells them.

    ``text`` is the message that ``doc`` was parsed from.  It is parsed again
    only if the field holds a number that isn't a plain integer.
    """
    value = field(doc, name)
    exact = field(document(wrapped_parse(with_quoted_numbers(text))), name)
    return F.when(respelled(value), as_text(exact)).otherwise(as_text(value))


def list_as_written(doc: Column, text: Column, name: str) -> Column:
    """Elements of a top-level array as in :func:`text_list`, numbers as ``text`` spells them."""
    value = field(doc, name)
    exact = field(document(wrapped_parse(with_quoted_numbers(text))), name)
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.when(F.exists(items, respelled), text_list(exact)).otherwise(text_list(value))


def number(value: Column) -> Column:
    """A JSON number as DOUBLE; null for anything else."""
    is_number = variant_type(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def whole_number(value: Column) -> Column:
    """A JSON number written without fraction or exponent as BIGINT; null for anything else."""
    return F.when(variant_type(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def string(value: Column) -> Column:
    """A JSON string; null for anything else."""
    return F.when(variant_type(value) == "STRING", as_text(value))


def text_list(value: Column) -> Column:
    """Elements of a VARIANT array as text; JSON null elements become ``"null"``.

    Null when the value is not an array.
    """
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.transform(items, lambda e: F.coalesce(as_text(e), F.lit("null")))


def is_object_value(value: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(variant_type(value).startswith("OBJECT"), F.lit(False))


def to_json_text(doc: Column) -> Column:
    """Compact JSON text of a VARIANT document."""
    return F.to_json(doc)


def json_without_key(doc: Column, key: str) -> Column:
    """Compact JSON text of an object document with ``key`` removed.

    Documents without the key are printed directly; only the rare ones that
    hold it go through a map to drop it.
    """
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    dropped = F.to_json(F.map_filter(as_map, lambda k, v: k != F.lit(key)))
    return F.when(field(doc, key).isNull(), F.to_json(doc)).otherwise(dropped)


def open_object_for_key(object_json: Column, key: str) -> Column:
    """Turn ``{...}`` into ``{...,"key":`` so that a value and ``}`` can follow."""
    without_brace = F.substring(object_json, F.lit(1), F.length(object_json) - 1)
    sep = F.when(object_json == F.lit("{}"), F.lit("")).otherwise(F.lit(","))
    return F.concat(without_brace, sep, F.lit(f'"{key}":'))


def with_plain_numbers(text: Column) -> Column:
    """JSON text of a VARIANT with equal numbers spelled alike, for comparisons.

    A VARIANT prints ``1e3`` as ``1000.0`` but ``1000`` as it is; both become
    ``1000`` here.  Numbers with an exponent that 38 digits can't hold stay as
    they are.
    """
    number = F.lit(_NUMBER)
    between, numbers = F.regexp_extract_all(text, number, F.lit(1)), F.regexp_extract_all(text, number, F.lit(2))
    plain = F.array_join(F.zip_with(between, numbers, lambda a, n: F.concat(a, _plain_number(n))), "")
    has_double = text.rlike(r"[0-9]E-?[0-9]|[0-9]\.0(?![0-9])")
    return F.when(has_double, F.concat(plain, F.regexp_replace(text, _NUMBER, ""))).otherwise(text)


def _plain_number(number: Column) -> Column:
    value = number.try_cast("double")
    kinds = [number.try_cast(kind) for kind in ("decimal(38,18)", "decimal(38,0)")]
    exact = F.coalesce(*(F.when(kind.cast("double") == value, F.regexp_replace(kind.cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")) for kind in kinds))
    return F.when(number.rlike(r"E|\.0$"), F.coalesce(exact, number)).otherwise(number)


def encode_message(*cols: Column) -> Column:
    """Message body bytes: the columns as one compact UTF-8 JSON object, nulls kept."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
