import os
import random

import pytest

import corpus_pipeline
from canopy.llm import repeated_passages
from canopy.session import cut_lineage
from tests.llm.texts import SCHEMA, prose


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_take_effect_and_keep_the_columns(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
        counts.append(docs.count())
        if name != "sequence_packing":
            assert docs.dtypes == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()


def test_an_empty_table_runs_through(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, ""), name)
    assert docs.isEmpty()


def test_repeated_rows_leave_one_text(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 80), "en", "s", 1) for i in range(6)]
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)
    assert repeated_passages.repeated_spans(docs).isEmpty()
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.distinct_passages):
        assert sorted(r.text for r in stage(spark, docs, "").collect() if r.text) == sorted(r[1] for r in rows)


def test_documents_without_an_id_or_with_the_same_one_stay(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 80), "en", "s", 1) for i in (None, None, None, 1, 2, 2)]
    docs = spark.createDataFrame([*rows, (None, rows[3][1], "en", "s", 1)], SCHEMA).repartition(3)
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.distinct_passages, corpus_pipeline.mixed_sources):
        docs = cut_lineage(stage(spark, docs, ""))
        assert sorted((str(r.doc_id), r.text) for r in docs.collect() if r.text) == sorted((str(r[0]), r[1]) for r in rows)
        docs = docs.where("text <> ''")


def test_columns_with_the_names_of_helpers_pass_through(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 80), "en", "s", 1) for i in (None, 1, 2, 2, 3)]
    names = ["_id", "_row", "_runs", "_spans", "_text", "_key", "_at", "_part", "host", "id", "n", "size", "runs"]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"concat('{n}', doc_id) AS {n}" for n in names))
    columns, want = docs.dtypes, sorted(map(str, docs.drop("n_chars").collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, ""), name)
        assert docs.dtypes == columns and sorted(map(str, docs.drop("n_chars").collect())) == want, name
    assert corpus_pipeline.packed_sequences(spark, docs, "").count() == len(rows)
