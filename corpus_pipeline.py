"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and mix.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` below the folder and applies the
stages in order.  Each stage's result is written to the shared folder before the next reads it,
so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.decontaminate import find_leaks
from partwise.llm.mixing import mixed_documents
from partwise.llm.simhash import near_duplicates
from partwise.llm.storage import stored
from partwise.llm.suffix_dedup import remove_repeated_passages
from partwise.llm.toxicity import grade_documents, train_severity

#: Chance of being toxic at which a document goes.
TOXIC_CHANCE = 0.5
#: Names a text in joins; ids don't, as they can be absent or stand for several texts.
KEY = "document_key"


def text_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"]).alias(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a severity model, fitted on the labelled ones, doesn't take for toxic.

    Null and empty texts stay, repeated rows share their fate, and without labels or documents nothing goes.
    """
    model = train_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return grade_documents(docs, model).where(F.col("toxic_chance") < TOXIC_CHANCE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Null ids count as the largest.  Documents that share an id but are not alike both stay; rows that repeat an
    id and its text are one document.  Null and blank texts are alike.
    """
    groups = near_duplicates(docs.select("doc_id", text_key(docs), "text"))
    order = F.struct(F.col("document.doc_id").isNull().alias("unknown"), F.col("document.doc_id").alias("first_id"),
                     F.col(f"document.{KEY}").alias("first_key"))
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.first_id", "first.first_key")
    keyed = docs.select(F.struct(*docs.columns).alias("document"), docs["doc_id"].alias("own_id"), text_key(docs))
    is_first = F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col(KEY) == F.col("first_key"))
    return keyed.join(first, is_first, "left_semi").dropDuplicates(["own_id", KEY]).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without what an earlier text holds too; documents of which nothing is left go.

    Null ids count as the largest, null and empty texts stay as they are, and a repeated row is cut like the first.
    """
    cut = remove_repeated_passages(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("kept_text") != ""))
    length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("kept_text"), "n_chars": length.cast("long")}
    return left.select(*[(changed[c] if c in changed else F.col(f"document.{c}")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item stands.

    A document is judged by its text alone, so rows that share an id don't share their fate.  Null and empty texts
    stay, and null or blank items remove nothing.
    """
    leaks = find_leaks(docs.select(text_key(docs), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"),
                       id_column=KEY).select(F.col("doc_id").alias("leaking")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("document"), text_key(docs))
    return keyed.join(leaks, F.col(KEY) == F.col("leaking"), "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix in reading order: documents repeated or left out to meet the source weights.

    Null sources are a source of their own, null texts have no words, and repeated rows queue one by one.
    """
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
