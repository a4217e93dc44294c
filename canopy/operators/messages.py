"""Decode topic messages into nodes, products and product edges.

Each message is classified exactly once: either it is valid and decodes into a
typed row, or it is quarantined with the first reason that applies.  The two
outputs partition the topic by ``seq``.

Node message rules: the body is UTF-8 text holding exactly one JSON object
whose ``id`` is a string or a number (with duplicate keys the last one wins).
``id`` and ``parentId`` become text: strings as they are, numbers as their JSON
text; a missing or null ``parentId`` marks a root.

Product message rules: as for nodes, plus a ``parentIds`` key that is not an
object.  An array ``parentIds`` lists parent ids (null elements read as
``"null"``); null, a string, a number or a boolean lists none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import json_doc as J

NODE_REASONS = ("null", "not_utf8", "bad_json", "not_object", "bad_id")
PRODUCT_REASONS = NODE_REASONS + ("no_parent_ids", "bad_parent_ids")


def _parsed(topic: DataFrame) -> DataFrame:
    """Add ``_text`` and the wrapped VARIANT parse ``_wrapped``.

    The parse is exploded from an array of one, which filters and projections
    don't cross, so each body is parsed once however often the result is used.
    """
    text = F.col("value").cast("string")
    return topic.select("seq", "ts", "value", text.alias("_text")).select(
        "*", F.explode_outer(F.array(J.wrapped_parse(F.col("_text")))).alias("_wrapped")
    )


def _common_reason(text: Column, wrapped: Column, doc: Column) -> Column:
    return (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~J.is_single_value(wrapped), F.lit("bad_json"))
        .when(~J.starts_object(text), F.lit("not_object"))
        .when(~J.is_id_value(J.field(doc, "id")), F.lit("bad_id"))
    )


def classify_nodes(topic: DataFrame) -> DataFrame:
    """Every node message with ``reason`` (null when valid) and decoded fields.

    Columns: seq, ts, value, reason, id, parent_id, doc (VARIANT).
    """
    p = _parsed(topic)
    doc = J.document(F.col("_wrapped"))
    p = p.withColumn("doc", doc)
    reason = _common_reason(F.col("_text"), F.col("_wrapped"), F.col("doc"))
    return p.select(
        "seq",
        "ts",
        "value",
        reason.alias("reason"),
        J.field_as_written(F.col("doc"), F.col("_text"), "id").alias("id"),
        J.field_as_written(F.col("doc"), F.col("_text"), "parentId").alias("parent_id"),
        "doc",
    )


def classify_products(topic: DataFrame) -> DataFrame:
    """Every product message with ``reason`` (null when valid) and decoded fields.

    Columns: seq, ts, value, reason, id, parent_ids (array, null when
    ``parentIds`` is not an array), doc (VARIANT).
    """
    p = _parsed(topic).withColumn("doc", J.document(F.col("_wrapped")))
    p = p.withColumn("_pids", J.field(F.col("doc"), "parentIds"))
    reason = (
        _common_reason(F.col("_text"), F.col("_wrapped"), F.col("doc"))
        .when(F.col("_pids").isNull(), F.lit("no_parent_ids"))
        .when(J.is_object_value(F.col("_pids")), F.lit("bad_parent_ids"))
    )
    return p.select(
        "seq",
        "ts",
        "value",
        reason.alias("reason"),
        J.field_as_written(F.col("doc"), F.col("_text"), "id").alias("id"),
        J.list_as_written(F.col("doc"), F.col("_text"), "parentIds").alias("parent_ids"),
        "doc",
    )


def valid(classified: DataFrame) -> DataFrame:
    """Valid messages only, without the raw body and reason."""
    return classified.where(F.col("reason").isNull()).drop("value", "reason")


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid messages: seq, ts, value (unchanged) and reason."""
    return classified.where(F.col("reason").isNotNull()).select("seq", "ts", "value", "reason")


def node_rows(classified_nodes: DataFrame) -> DataFrame:
    """Decoded nodes as published: seq, ts, id, parent_id, doc (JSON text)."""
    return valid(classified_nodes).select(
        "seq", "ts", "id", "parent_id", J.to_json_text(F.col("doc")).alias("doc")
    )


def product_rows(classified_products: DataFrame) -> DataFrame:
    """Decoded products as published: seq, ts, id, parent_ids, doc (JSON text)."""
    return valid(classified_products).select(
        "seq", "ts", "id", "parent_ids", J.to_json_text(F.col("doc")).alias("doc")
    )


def explode_edges(products: DataFrame, *keep: str) -> DataFrame:
    """One edge per element of ``parent_ids``, in order, ``pos`` from 0.

    Repeated ids give repeated edges; a product without a list gives none.
    Columns: seq, pos, product_id, parent_id, parent_ids and any ``keep`` columns.
    """
    return products.select(
        "seq",
        F.col("id").alias("product_id"),
        "parent_ids",
        *keep,
        F.posexplode("parent_ids").alias("pos", "parent_id"),
    ).select("seq", F.col("pos").cast("int").alias("pos"), "product_id", "parent_id", "parent_ids", *keep)
