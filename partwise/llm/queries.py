"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm import (archive, decontaminate, dialogues, embedding_dedup, filter_audit, language_model,
                          licenses, mixing, neighbours, simhash, source_divergence, suffix_dedup, toxicity)
from partwise.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many bytes repeat an earlier 100-byte string, and a digest of the rest."""
    found = suffix_dedup.remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words the weighted mix takes, with its source's size and target."""
    queue = mixing.fair_queue(table(spark, root, "documents"), carry=["doc_id", "source"])
    return queue.select("document.doc_id", "size", "source_size", "target",
                        (F.size("finish_times") * F.col("size")).alias("taken"), "document.source", "finish_times")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, then rebuild each record from the archive."""
    path = run_dir(spark, "warc")
    archive.write_archive(table(spark, root, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id among all it is linked to."""
    return simhash.near_duplicates(table(spark, root, "documents").select("doc_id", "text")).select(
        "document.doc_id", "fingerprint", "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the licence phrases and notices in its text."""
    return licenses.find_licenses(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of document and benchmark item where the item stands in the document."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it counts as toxic."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_severity(docs, table(spark, root, "labels"))
    graded = toxicity.grade_documents(docs, model)
    return graded.select("document.doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("toxic"))


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once per participant, with that speaker as the assistant."""
    return dialogues.perspectives(table(spark, root, "conversations"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that a seventh of them was held out from."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).withColumn("held_out", held_out)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per language, what each of five quality filters removes at every place of all 120 orders."""
    counts = filter_audit.failure_counts(table(spark, root, "documents"), table(spark, root, "labels"))
    return filter_audit.audit_filters(counts, "ABCDE")


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Per language and source, how far its words differ from each other source's, and its ten most telling terms."""
    return source_divergence.source_divergence(table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, how many others of its label are nearly the same, and the first of its group."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))
