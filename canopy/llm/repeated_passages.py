"""Passages of many words that occur more than once in a corpus, found with a sparse suffix array.

Sorting the suffixes of all texts brings repeated passages next to each other,
but takes a row for every word.  Here a suffix is kept only where its first
:data:`PREFIX` words have the smallest hash within a stretch of as many words
as a passage allows.  The choice depends on content alone, so every copy of a
passage keeps the same suffixes.

1. The kept suffixes are sorted, and equal neighbours give the places where a
   passage may repeat.
2. From each such place the match is extended to the left and right: all
   windows of the least passage length around it are sorted in the same way,
   and those with an equal neighbour are repeated.
3. Overlapping repeated windows form one span.

The sort deals rows out by range, with document and position as tie-breakers,
so a passage that a third of all documents share is spread over many tasks.

The earliest occurrence, by key and position, is the original and is left
alone.  Words are compared exactly; white space between them doesn't count.
Null texts and texts with fewer words than a passage have no spans, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.row_keys import unused, with_row_keys
from canopy.llm.word_arrays import Texts, slices
from canopy.session import cut_lineage, prepare

#: Words at the start of a suffix that are compared first.
PREFIX = 16


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` values in a row; one result for each full stretch."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


def _kept_suffixes(texts: Texts, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the suffixes to keep."""
    words = len(texts.starts)
    if words < least:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    span = least - PREFIX + 1
    gram = texts.window_hashes(np.arange(words - PREFIX + 1), PREFIX)
    smallest = _sliding(gram, span, np.minimum)
    left = np.repeat(texts.first[1:], texts.counts)[: len(smallest)] - np.arange(len(smallest))
    smallest[left < least] = 0  # the passage would run into the next text
    covering = _sliding(np.concatenate((np.zeros(span - 1, np.uint64), smallest, np.zeros(span - 1, np.uint64))), span, np.maximum)
    at = np.flatnonzero((covering == gram) & (gram > 0))
    return at, gram[at]


def _suffixes(docs: DataFrame, least: int) -> DataFrame:
    """``(hash, id, pos)`` of the kept suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part["text"])
            at, gram = _kept_suffixes(texts, least)
            text = np.searchsorted(texts.first, at, side="right") - 1
            ids = part["id"].to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(ids), pa.array((at - texts.first[text]).astype(np.int32))],
                names=["hash", "id", "pos"],
            )

    return docs.mapInArrow(run, "hash bigint, id bigint, pos int")


def _windows(docs: DataFrame, least: int) -> DataFrame:
    """``(hash, id, pos)`` of all windows of ``least`` words that hold one of the text's ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = Texts(part["text"])
            places = part["places"]
            text = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy(zero_copy_only=False))
            at = places.flatten().to_numpy() + texts.first[text]
            edge = np.zeros(len(texts.starts) + 1, dtype=np.int64)
            np.add.at(edge, np.maximum(at + PREFIX - least, texts.first[text]), 1)
            np.add.at(edge, np.minimum(at, texts.first[text + 1] - least) + 1, -1)
            start = np.flatnonzero(np.cumsum(edge) > 0)
            text = np.searchsorted(texts.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(texts.window_hashes(start, least).view(np.int64)),
                    pa.array(part["id"].to_numpy()[text]),
                    pa.array((start - texts.first[text]).astype(np.int32)),
                ],
                names=["hash", "id", "pos"],
            )

    return docs.mapInArrow(run, "hash bigint, id bigint, pos int")


def _equal_neighbours(rows: DataFrame, with_first: bool) -> tuple[DataFrame, DataFrame]:
    """Sort ``(hash, id, pos)`` and return the rows with an equal neighbour as ``(id, pos, first_id, open)``.

    ``first_id`` belongs to the first row of the same hash, which itself is
    returned only if ``with_first``.  A run of equal hashes that reaches the
    edge of a partition may go on in the next one.  For its rows ``open`` is
    the hash, and the second result, ``(open, true_first)``, names the first
    of all.  It has two rows for each partition at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        key, ids, pos = (table[c].to_numpy() for c in ("hash", "id", "pos"))
        # Equal rows are one place, read from a row that the table repeats; they are always in one partition.
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]) | (pos[1:] != pos[:-1])))
        key, ids, pos = key[new], ids[new], pos[new]
        start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.append(start, len(key)))
        first = np.repeat(start, size)
        leads = first == np.arange(len(key))
        edge = (first == start[0]) | (first == start[-1])
        settled = np.repeat(size > 1, size) if with_first else ~leads
        out = np.flatnonzero(settled | (edge & leads))
        yield from pa.table(
            {"id": ids[out], "pos": pos[out], "first_id": ids[first[out]], "open": pa.array(key[out], mask=~edge[out]),
             "leads": (edge & leads)[out], "settled": settled[out]}
        ).to_batches(1 << 16)

    order = ["hash", "id", "pos"]
    near = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(run, "id bigint, pos int, first_id bigint, open bigint, leads boolean, settled boolean"),
        "neighbours",
    )
    leads = near.where("leads")
    runs = leads.groupBy("open").agg(F.min(F.struct("id", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    late = leads.where("NOT settled").join(runs, "open")
    if not with_first:
        late = late.where("id <> first.id OR pos <> first.pos")
    columns = ["id", "pos", "first_id", "open"]
    return near.where("settled").select(columns).union(late.select(columns)), runs.selectExpr("open", "first.id AS true_first")


def repeated_spans(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of at least ``least`` words that occurred before.

    Returns ``key``, ``start_word`` (from 0), ``n_words`` and
    ``first_<key>``, where the span's first window occurs first.  Rows that
    share key and text are one document; rows without a key are left out.
    """
    if least < PREFIX:
        raise ValueError(f"a passage has at least {PREFIX} words")
    prepare(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    places = _equal_neighbours(cut_lineage(_suffixes(texts, least), "suffixes"), True)[0]
    places = places.groupBy("id").agg(F.collect_list("pos").alias("places"))
    windows, firsts = _equal_neighbours(_windows(texts.join(places, "id"), least), False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if not x.num_rows:
                continue
            n = x["found"].value_lengths().to_numpy(zero_copy_only=False)
            found = x["found"].flatten()
            pos, first = (found.field(f).to_numpy() for f in ("pos", "first_id"))
            unsettled = found.field("open")
            row = np.repeat(np.arange(len(n)), n)
            start = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (pos[1:] > pos[:-1] + least))))
            end = np.append(start[1:], len(pos)) - 1
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(v) for v in (x["id"].to_numpy()[row[start]], pos[start].astype(np.int64),
                                         (pos[end] - pos[start] + least).astype(np.int64), first[start])),
                 unsettled.take(pa.array(start))],
                names=["id", "start_word", "n_words", "first_id", "open"],
            )

    spans = windows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "first_id", "open"))).alias("found"))
    merged = spans.mapInArrow(merge, "id bigint, start_word bigint, n_words bigint, first_id bigint, open bigint")
    return merged.join(firsts, "open", "left").selectExpr(
        f"id AS `{key}`", "start_word", "n_words", f"coalesce(true_first, first_id) AS `first_{key}`"
    )


def without_repeats(docs: DataFrame, least: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated spans cut out of the text; the original of each passage stays.

    A cut reaches from the first word of the span to the next word that
    stays, or the end of the text.  Other texts are unchanged, nulls included.
    Rows without a key, or with the same one, are documents of their own.
    """

    names, schema = docs.columns, docs.schema
    docs, key = with_row_keys(docs, key)
    own, found = unused(docs.columns, "_id", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts, column = Texts(part[text]), part[text].to_pylist()
            for i, spans in enumerate(part[found].to_pylist()):
                if not spans:
                    continue
                at, kept, raw = 0, [], column[i].encode()
                word = np.append(texts.starts[texts.first[i] : texts.first[i + 1]] - texts.offsets[i], len(raw))
                for span in sorted(spans, key=lambda s: s["start_word"]):
                    kept.append(raw[at : word[span["start_word"]]])
                    at = word[span["start_word"] + span["n_words"]]
                column[i] = b"".join([*kept, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, part.schema.field(n).type) if n == text else part[n] for n in names], names=names
            )

    spans = repeated_spans(docs, least, key, text).groupBy(F.col(key).alias(own)).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias(found)
    )
    return docs.join(spans, docs[key] == spans[own], "left").drop(own).mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of 50 words and more in the ``documents`` table of ``folder`` that an earlier place holds as well."""
    return repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
