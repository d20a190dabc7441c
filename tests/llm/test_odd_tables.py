"""Rows without any value, and extra columns named like those the operators make."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from partwise.llm import (archive, decontaminate, dialogues, language_model, licenses, mixing, neighbours, simhash,
                          suffix_dedup, toxicity)

CLASHING = ["document", "document_key", "id", "row", "size", "slice", "shuffled", "words", "word", "print", "order_id",
            "text_key", "starts", "component_id", "leaking", "toxic", "severity", "label", "score", "vector", "digest", "payload",
            "part", "speaker", "said", "mix_finish"]


def widened(df: DataFrame) -> DataFrame:
    """The table with clashing columns, a row of nulls alone, and a repeated row."""
    spark = df.sparkSession
    odd = spark.createDataFrame([(None,) * len(df.columns)], df.schema)
    rows = df.unionByName(odd).unionByName(df.limit(1))
    return rows.select("*", *[F.lit("extra").alias(c) for c in CLASHING if c not in df.columns])


@pytest.fixture(scope="module")
def docs(spark, corpus) -> DataFrame:
    return widened(spark.createDataFrame(corpus[:70], "doc_id long, text string, source string")).cache()


@pytest.mark.parametrize("apply", [
    licenses.find_licenses,
    simhash.near_duplicates,
    suffix_dedup.remove_repeated_passages,
    mixing.fair_queue,
    lambda docs: language_model.score_texts(docs, language_model.train(docs)),
    lambda docs: toxicity.grade_documents(docs, toxicity.train_severity(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), "score"))),
], ids=["licences", "near duplicates", "passages", "mix", "likelihood", "severity"])
def test_every_document_gets_one_row(docs, apply):
    assert len(apply(docs).collect()) == 72


def test_leaks_of_a_document_without_values(spark, docs):
    text = docs.where("length(text) > 200").first().text
    items = widened(spark.createDataFrame([(1, text[:150])], "item_id long, text string"))
    assert {r.item_id for r in decontaminate.find_leaks(docs, items).collect()} == {1}


def test_pages_vectors_and_turns(spark, tmp_path):
    pages = widened(spark.createDataFrame([(1, "http://a", "x"), (2, "http://b", "x")], "page_id long, url string, html string"))
    archive.write_archive(pages, str(tmp_path / "w"))
    assert archive.read_archive(spark, str(tmp_path / "w")).count() == 4
    vectors = widened(spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<float>"))
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).count() == 4
    # Chat turns made up for the test.
    turns = widened(spark.createDataFrame([(1, 0, "ann", "Hi"), (1, 1, "bob", "Yes")], "conv_id long, turn int, role string, text string"))
    assert dialogues.perspectives(turns).count() == 3


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_extra_columns(spark, stage):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = widened(spark.read.parquet(f"{root}/documents.parquet"))
    kept = stage(spark, docs, root)
    assert set(kept.columns) == set(docs.columns) and len(kept.columns) == len(docs.columns)
    assert kept.where("severity = 'extra'").count() == kept.count() > 0
