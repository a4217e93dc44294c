"""Prepare a corpus for training: filter, remove copies and repeats, mix sources and pack sequences.

Each stage takes the session, the documents that the stage before it left and
the folder of the input tables, and returns a table that is written as Parquet
before the next stage reads it.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import minhash_dedup, quality_rules, repeated_passages, sequence_packing, source_mix
from canopy.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that mostly do."""
    return quality_rules.passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return minhash_dedup.without_copies(docs, words=5, percent=80)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more that an earlier document or place holds."""
    cut = repeated_passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix; some come repeatedly, in part or not at all."""
    mixed = source_mix.mix(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences of 1,024 ids.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    return sequence_packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("source_mix", mixed_sources),
    ("sequence_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
