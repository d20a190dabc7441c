"""Incremental versions of the ingest and report jobs, on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, and every write is
either a file sink (exactly-once through the checkpoint) or a
``foreachBatch`` write keyed by the batch id (a replayed batch overwrites
its own folder), so a stop and restart neither loses nor repeats rows.
Sources are folders where new Parquet files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators import drawings
from partwise.operators.entities import BID_KEYS
from partwise.operators.reports import monthly_bid_success
from partwise.functions.columns import calendar_parts, to_int_or
from partwise.sources.versioned import VersionedTable

POSTMETA_SCHEMA = "meta_id bigint, post_id bigint, meta_key string, meta_value string"
POSTS_SCHEMA = ("ID bigint, post_author bigint, post_type string, post_title string, post_status string, "
                "post_date timestamp_ntz, post_date_gmt string, post_modified_gmt string")
PO_LINES_SCHEMA = "line_id bigint, memo string, rate double, quantity bigint, currency string"
DRAWING_FILES_SCHEMA = "path string, body string, modified_at timestamp_ntz"
REQUESTS_SCHEMA = "request_id bigint, kind string, body string, requested_at timestamp_ntz"

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_BUCKETS = 64


def _read(spark: SparkSession, source_dir: str, schema: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key, ""):
        spark.conf.set(key, STATE_STORE)


# -- purchase-order lines ------------------------------------------------------------

def po_dedup_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files: int | None = None):
    """Keep one row per ``line_id`` as lines arrive (repeated lines are exact copies).

    The seen keys live in the RocksDB state store, partitioned by key across
    the cluster and checkpointed; the Parquet file sink is exactly-once.
    """
    _use_rocksdb(spark)
    lines = _read(spark, source_dir, PO_LINES_SCHEMA, max_files)
    writer = (lines.dropDuplicates(["line_id"]).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _run(writer, available_now)


# -- attribute upsert ------------------------------------------------------------------

def attribute_table(spark: SparkSession, table_dir: str, buckets: int = DEFAULT_BUCKETS) -> VersionedTable:
    """The stored table of current attribute values, one row per (post, key)."""
    return VersionedTable(spark, table_dir, "post_id bigint, meta_key string, meta_id bigint, meta_value string",
                          ["post_id", "meta_key"], buckets)


def attribute_upsert_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            available_now: bool = True, max_files: int | None = None, buckets: int = DEFAULT_BUCKETS):
    """Upsert the current value of every (post, key) as attribute rows arrive, in any order.

    The highest ``meta_id`` wins.  Each micro-batch becomes one change of the
    stored table (see ``attribute_table``); a batch that is repeated after a stop
    changes nothing more.
    """
    meta = _read(spark, source_dir, POSTMETA_SCHEMA, max_files).where(
        F.col("meta_key").isNotNull() & (F.col("meta_key") != ""))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        attribute_table(spark, table_dir, buckets).upsert(batch, "meta_id")

    writer = meta.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def current_attributes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current value per (post, key)."""
    return attribute_table(spark, table_dir).read()


def compact_attributes(spark: SparkSession, table_dir: str, output: str) -> str:
    """Write the current value per (post, key) as a plain table at ``output``, for readers that know only Parquet."""
    current_attributes(spark, table_dir).write.mode("errorifexists").parquet(output)
    return output


# -- drawing files ---------------------------------------------------------------------

def _bucket(c: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


def _touched_buckets(batch_log: DataFrame) -> list[int]:
    """The bucket numbers a logged batch wrote; at most the bucket count, so safe to collect."""
    return sorted(r["bucket"] for r in batch_log.select("bucket").distinct().collect())


def _latest_versions(spark: SparkSession, versions_dir: str, key: str) -> DataFrame:
    """Per key, the batch id of its newest recomputation."""
    return spark.read.parquet(versions_dir).groupBy(key).agg(F.max("batch_id").alias("batch_id"))


def drawing_ingest_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          buckets: int = DEFAULT_BUCKETS, available_now: bool = True,
                          max_files: int | None = None):
    """Keep the flat drawing table current as files arrive, late files included.

    Arriving files are logged by result-directory bucket.  Each batch
    recomputes only the result directories it touched, from all their
    logged files (a re-delivered path keeps its newest copy), reading just
    the touched buckets of the log, and writes those rows as its own slice
    together with a version row per touched directory.  Readers take each
    directory's rows from its newest version, so a drawing whose files
    arrive over several batches still yields each row once.  A replayed
    batch overwrites its own slice, so restarts are exactly-once.
    """
    files = _read(spark, source_dir, DRAWING_FILES_SCHEMA, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        this_log = f"{table_dir}/files/batch_id={batch_id}"
        keyed = drawings.parse_paths(batch).select(
            "path", "body", "modified_at", "result_dir_full_path",
            _bucket("result_dir_full_path", buckets).alias("bucket"))
        keyed.write.mode("overwrite").partitionBy("bucket").parquet(this_log)
        logged_now = spark.read.parquet(this_log)
        touched = _touched_buckets(logged_now)
        if not touched:
            return
        dirs = logged_now.select("result_dir_full_path").distinct()
        history = (spark.read.parquet(f"{table_dir}/files").where(F.col("bucket").isin(touched))
                   .join(dirs, "result_dir_full_path", "left_semi"))
        newest = history.groupBy("path").agg(
            F.max_by("body", F.struct("batch_id", "modified_at")).alias("body"))
        flat = drawings.flatten_drawings(newest)
        flat.write.mode("overwrite").parquet(f"{table_dir}/flat/batch_id={batch_id}")
        dirs.write.mode("overwrite").parquet(f"{table_dir}/versions/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def flat_drawing_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each result directory's rows from its newest recomputation."""
    latest = _latest_versions(spark, f"{table_dir}/versions", "result_dir_full_path")
    flat = spark.read.parquet(f"{table_dir}/flat")
    return flat.join(latest, ["result_dir_full_path", "batch_id"]).select(
        *[c for c, _ in drawings.FLAT_COLUMNS])


# -- monthly bid success -------------------------------------------------------------

def bid_success_stream(spark: SparkSession, posts_dir: str, meta_dir: str, table_dir: str,
                       checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True,
                       max_files: int | None = None):
    """Keep a bid fact table current as posts and attribute rows arrive, in any order.

    Both streams are logged by post-id bucket.  Each batch recomputes the
    facts of the posts it touched (latest attribute per key, newest post
    row, bid posts only) from the touched buckets of the logs, and writes
    them as its own slice with a version row per touched post, so a post
    that stops being a bid drops out.  ``monthly_bid_success_table``
    aggregates each post's newest facts, so late bids land in their month.
    """
    posts = _read(spark, posts_dir, POSTS_SCHEMA, max_files).select(
        F.lit("post").alias("kind"), F.col("ID").alias("post_id"), "post_type", "post_status",
        "post_date", F.lit(None).cast("bigint").alias("meta_id"),
        F.lit(None).cast("string").alias("meta_key"), F.lit(None).cast("string").alias("meta_value"))
    meta = _read(spark, meta_dir, POSTMETA_SCHEMA, max_files).select(
        F.lit("meta").alias("kind"), "post_id", F.lit(None).cast("string").alias("post_type"),
        F.lit(None).cast("string").alias("post_status"), F.lit(None).cast("timestamp_ntz").alias("post_date"),
        "meta_id", "meta_key", "meta_value")
    events = posts.unionByName(meta)

    def apply(batch: DataFrame, batch_id: int) -> None:
        this_log = f"{table_dir}/log/batch_id={batch_id}"
        keyed = batch.withColumn("bucket", _bucket("post_id", buckets))
        keyed.write.mode("overwrite").partitionBy("kind", "bucket").parquet(this_log)
        logged_now = spark.read.parquet(this_log)
        touched = _touched_buckets(logged_now)
        if not touched:
            return
        ids = logged_now.select("post_id").distinct()
        log = (spark.read.parquet(f"{table_dir}/log").where(F.col("bucket").isin(touched))
               .join(ids, "post_id", "left_semi"))
        newest_post = log.where(F.col("kind") == "post").groupBy("post_id").agg(
            F.max_by(F.struct("post_type", "post_status", "post_date"), "batch_id").alias("p"))
        bid_posts = newest_post.where(F.col("p.post_type") == "bid")
        attrs = log.where((F.col("kind") == "meta") & F.col("meta_key").isNotNull() & (F.col("meta_key") != "")
                          & ~F.col("meta_key").startswith("_"))
        wide = attrs.groupBy("post_id").agg(*[
            F.max_by("meta_value", F.when(F.col("meta_key") == k, F.col("meta_id"))).alias(k) for k in BID_KEYS])
        facts = wide.join(bid_posts, "post_id").select(
            "post_id", to_int_or("manufacturer", None, "bigint").alias("manufacturer"),
            F.when(F.col("bid_parts_0_won") == "1", 1).otherwise(0).alias("is_chosen"),
            F.col("p.post_date").alias("post_date"),
        ).withColumns(calendar_parts("post_date", "post_date"))
        facts.write.mode("overwrite").parquet(f"{table_dir}/bids/batch_id={batch_id}")
        ids.write.mode("overwrite").parquet(f"{table_dir}/versions/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def bid_fact_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each post's bid facts from its newest recomputation."""
    latest = _latest_versions(spark, f"{table_dir}/versions", "post_id")
    return spark.read.parquet(f"{table_dir}/bids").join(latest, ["post_id", "batch_id"]).drop("batch_id")


def monthly_bid_success_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return monthly_bid_success(bid_fact_table(spark, table_dir))


# -- request scoring -----------------------------------------------------------------

def score_requests_stream(spark: SparkSession, model, source_dir: str, output_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files: int | None = None):
    """Score each arriving request by its kind; other kinds and unparsable bodies get null."""
    from partwise.ml.price_model import (
        score_feature_requests, score_measure_requests, score_title_block_requests,
    )
    requests = _read(spark, source_dir, REQUESTS_SCHEMA, max_files)
    kind = F.col("kind")
    parts = [
        score_measure_requests(model, requests.where(kind == "measures"))
        .select("request_id", F.lit("measures").alias("kind"), "prediction"),
        score_title_block_requests(model, requests.where(kind == "title_block"))
        .select("request_id", F.lit("title_block").alias("kind"), "prediction"),
        score_feature_requests(model, requests.where(kind == "features"))
        .select("request_id", F.lit("features").alias("kind"), "prediction"),
        requests.where(kind.isNull() | ~kind.isin("measures", "title_block", "features"))
        .select("request_id", "kind", F.lit(None).cast("double").alias("prediction")),
    ]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    writer = (scored.writeStream.format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now)
