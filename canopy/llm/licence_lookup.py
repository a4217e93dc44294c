"""Find known licences by digests of whole texts in a canonical form.

The canonical form has lower-case letters and digits only, one spelling of
words that are written in several ways, and no copyright lines.  Where a licence
goes on in such a line, only the copyright statement is left out.  Texts that
differ only in such details have equal digests, so a hash join finds them among
any number of known licences.

A document is looked up as a whole, and so is each of its lines, because a
notice often stands on a line of its own.  Null and empty texts, and texts that
hold nothing but a copyright line, match nothing.  An empty table gives an
empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.licence_texts import KNOWN
from canopy.session import prepare

COPYRIGHT = r"^[^\p{L}\p{N}]*(?:copyright\b|\(c\)|©).*(?:\d{4}|\(c\)|©|all rights reserved)"
#: How licences and notices begin, which may follow a copyright statement in its line.
OPENING = (r"(?:permission is hereby granted|permission to use, copy|redistribution and use in|everyone is permitted to copy"
           r"|(?:(?:this|the) \w+ is )?(?:licen[cs]ed|released|distributed) under )")
#: The first copyright statement of a line, up to where a licence goes on, however many owners it names.
STATEMENT = (r"^((?:(?!(?:copyright\b|\(c\)|©).{0,40}?(?:\d{4}|\(c\)|©)).)*+)"
             rf"(?:copyright\b|\(c\)|©).*?(?={OPENING})")

#: Spellings in lower-case texts without spaces and signs, and the one that stands for all.
SPELLINGS = [("licence", "license"), ("organis", "organiz"), ("authoris", "authoriz"),
             ("copyrightowner", "copyrightholder"), ("version", "v")]


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that isn't a copyright line."""

    def form(line: Column) -> Column:
        out = F.regexp_replace(F.replace(line, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}]+", "")
        for old, new in SPELLINGS:
            out = F.replace(out, F.lit(old), F.lit(new))
        return out

    def marked(line: Column) -> Column:
        return line.contains("copyright") | line.contains("(c)") | line.contains("©")

    def bare(line: Column) -> Column:
        return F.when(marked(line), F.regexp_replace(line, STATEMENT, "$1")).otherwise(line)

    def owned(line: Column) -> Column:
        return F.when(marked(line), line.rlike(COPYRIGHT)).otherwise(False)

    return F.transform(F.filter(F.transform(F.split(F.lower(text), "\n"), bare), lambda line: ~owned(line)), form)


def _digest(form: Column) -> Column:
    return F.when(form != "", F.sha2(form, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library, as ``licence`` and ``text``."""
    names, texts = zip(*KNOWN, strict=True)
    return spark.createDataFrame(pa.table({"licence": names, "text": texts}))


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``licence``, and ``whole``: whether the whole text is the licence, or else ``n_lines`` of it are."""
    whole = _digest(F.array_join(canonical_lines(F.col("text")), ""))
    digests = known.select("licence", whole.alias("digest")).where("digest IS NOT NULL").distinct()
    prepare(docs.sparkSession)
    # The lines are bound to a name in a one-element array, so that they are made only once.
    found = F.transform(F.array(canonical_lines(F.col(text))), lambda lines: F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _digest(F.array_join(lines, "")).alias("digest"))),
        F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest"))),
    ))
    matched = docs.select(F.col(key).alias("id"), F.explode(F.flatten(found)).alias("f")).select("id", "f.*").join(digests, "digest")
    return matched.groupBy(F.col("id").alias(key), "licence").agg(
        F.max("whole").alias("whole"), F.sum((~F.col("whole")).cast("long")).alias("n_lines")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in the ``documents`` table of ``folder``."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), known_licences(spark))
