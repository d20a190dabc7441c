"""Jobs that copy, publish, query and score stored tables, on a few rows made up for the test."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from partwise.functions.columns import log_log_volume
from partwise.ml import features
from partwise.ml.network import NetworkSettings, init_weights
from partwise.ml.price_model import PriceModel, score_title_block_requests
from partwise.plans import model_jobs, sources_jobs
from partwise.streaming import incremental


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    posts = [(1, "part", "publish", "2021-03-04 05:06:07", "0000-00-00 00:00:00"), (2, "part", "draft", "soon", None),
             (2, "part", "draft", "soon", None), (3, None, "draft", " 2021-03-04 00:00:00 ", "2020-02-30 00:00:00")]
    spark.createDataFrame(posts, "ID bigint, post_type string, post_status string, post_date_gmt string, post_modified_gmt string") \
        .write.parquet(f"{root}/wp_posts.parquet")
    spark.createDataFrame([(1, "Mill"), (2, "mill"), (3, None), (4, None), (5, "Mill")], "post_id bigint, machining_process string") \
        .write.parquet(f"{root}/wp_parts.parquet")
    return root


def test_snapshot_copies_all_but_skipped_tables(spark, folder, tmp_path):
    # A skipped table is never opened, so it need not exist.
    counts = sources_jobs.snapshot_source_tables(spark, folder, str(tmp_path), ("wp_posts", "wp_parts", "absent"), ("absent",))
    assert sorted(map(tuple, counts.collect())) == [("wp_parts", 5), ("wp_posts", 4)]
    copy = spark.read.parquet(f"{tmp_path}/wp_posts.parquet")
    assert sorted(map(tuple, copy.select("ID", "post_date_gmt", "post_modified_gmt").collect()), key=repr) == [
        (1, datetime(2021, 3, 4, 5, 6, 7), None), (2, None, None), (2, None, None), (3, datetime(2021, 3, 4), None)]


def test_distinct_keys_of_a_day(spark, folder):
    every = sources_jobs.distinct_keys(spark, folder, "wp_parts", ("machining_process",)).collect()
    assert sorted((r[0] for r in every), key=repr) == ["Mill", "mill", None]
    day = sources_jobs.distinct_keys(spark, folder, "wp_posts", ("ID", "post_type"), "post_modified_gmt", "2021-03-04")
    assert day.count() == 0
    day = sources_jobs.distinct_keys(spark, folder, "wp_posts", ("ID", "post_type"), "post_date_gmt", "2021-03-04")
    assert sorted(map(tuple, day.collect())) == [(1, "part"), (3, None)]


def test_log_of_log_volume(spark):
    df = spark.createDataFrame([(math.e ** math.e,), (1.0,), (0.5,), (0.0,), (-3.0,), (None,)], "v double")
    first, *others = [r[0] for r in df.select(log_log_volume("v")).collect()]
    assert math.isclose(first, 1.0) and others == [None, None, -999999, -999999, None]


def material_model(spark) -> PriceModel:
    """A model with made-up weights whose only feature is the level-1 material."""
    name = "first_material_category_level_1_set"
    vocab = [(name, v, f"{name}_{v}", i) for i, v in enumerate(("[Metal]", "[Plastic]"))]
    return PriceModel("toy", [name], features.vocabulary_frame(spark, vocab), init_weights(2, [4], seed=5), NetworkSettings(layer_widths=[4]), 100.0, 10.0)


TITLE_BLOCKS = {
    1: '{"name": "a", "title_block": {"material": {"material_category": ["Metal", "Steel"]}}}',
    2: '{"name": "b", "title_block": {"material": {"material_category": []}}}',
    3: '{"name": "c"}',
    4: '{"name": ',
}


def test_title_blocks_are_scored_by_material(spark):
    model = material_model(spark)
    requests = spark.createDataFrame(list(TITLE_BLOCKS.items()), "request_id bigint, body string")
    got = {r.request_id: tuple(r)[1:] for r in score_title_block_requests(model, requests).collect()}
    known = spark.createDataFrame([("[Metal]",), (None,)], "first_material_category_level_1_set string")
    metal, nothing = (r.prediction for r in model.transform(known).collect())
    assert metal != nothing
    assert got == {1: (1, "[Metal]", metal), 2: (0, None, nothing), 3: (0, None, nothing), 4: (0, None, None)}


def test_streamed_requests_are_scored_once_each(spark, tmp_path):
    model = material_model(spark)
    rows = [(i, "title_block", body) for i, body in TITLE_BLOCKS.items()] + [(5, "other", "{}"), (6, None, None)]
    schema = "request_id bigint, kind string, body string"
    source, out, progress = (f"{tmp_path}/{name}" for name in ("source", "out", "progress"))
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, schema).write.parquet(f"{source}/part-{part[0][0]}")
        incremental.score_requests_stream(spark, model, f"{source}/*", out, progress)
    got = {r.request_id: r.prediction for r in spark.read.parquet(out).collect()}
    alone = score_title_block_requests(model, spark.createDataFrame(rows, schema).where("kind = 'title_block'"))
    assert got == {r.request_id: r.prediction for r in alone.collect()} | {5: None, 6: None}
    assert spark.read.parquet(out).count() == 6


def test_model_job_writes_what_it_reports(spark, smallest, tmp_path):
    summary = model_jobs.price_model_job(spark, smallest, str(tmp_path)).first()
    train, test, rows = (spark.read.parquet(f"{tmp_path}/{name}") for name in (
        "part_price_training_table_80", "part_price_training_table_20", "evaluation"))
    labels = model_jobs.select_label_features(spark, smallest)
    assert labels.columns == ["post_id", "part_price_label", *features.DEFAULT_FEATURES]
    assert sorted(map(tuple, train.unionByName(test).select(labels.columns).collect()), key=repr) == \
        sorted(map(tuple, labels.collect()), key=repr)
    assert test.count() == math.ceil(0.2 * labels.count()) == rows.count() == summary["rows"]
    error = rows.select(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))).first()[0]
    assert math.isclose(error, summary["mean_squared_error"])
