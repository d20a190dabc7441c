"""Project prices, manufacturer recommendations and feature sets.  Hand-written rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from partwise.ml.recommend import mark_recent, recommend_manufacturers
from partwise.operators import estimates
from partwise.plans import model_jobs

QUOTES = "post_id_quote bigint, posted timestamp_ntz, req_milling int, req_turning int, competing_manufacturers array<bigint>"


def test_project_prices(spark):
    projects = spark.createDataFrame([(1, "10,10,11,x"), (2, "12,13"), (3, None), (4, "14")], "post_id bigint, parts string")
    raw = spark.createDataFrame([(10, "2"), (11, "3.9"), (12, "5"), (14, None)], "post_id bigint, quantity string")
    parts = spark.createDataFrame([(10, 1.5, 1, 9.0), (11, -1.0, 1, 4.0), (12, float("inf"), 0, 4.0), (14, -1.0, 1, -2.0)],
                                  "post_id bigint, unit_price double, found_werk int, prediction double")
    breakdown = estimates.price_breakdown(projects, raw, parts)
    assert sorted(map(tuple, breakdown.select("project_id", "part_id", "quantity", "source").collect())) == [
        (1, 10, 2, "known"), (1, 10, 2, "known"), (1, 11, 3, "predicted"), (2, 12, 5, "unpriced"), (2, 13, 0, "unpriced"),
        (4, 14, 0, "predicted")]
    assert sorted(map(tuple, estimates.project_estimates(projects, breakdown).collect())) == [
        (1, 3, 2, 1, 0, 6.0, 18.0), (2, 2, 0, 0, 2, 0.0, 0.0), (3, 0, 0, 0, 0, 0.0, 0.0), (4, 1, 0, 1, 0, 0.0, 0.0)]


def test_last_fifth_of_quotes_is_recent(spark):
    day = datetime(2020, 1, 1)
    rows = [(i, day if i < 9 else None, 0, 0, []) for i in range(11)]
    marked = mark_recent(spark.createDataFrame(rows, QUOTES))
    assert sorted(r.post_id_quote for r in marked.where("recent").collect()) == [6, 7, 8]
    assert mark_recent(spark.createDataFrame([], QUOTES)).count() == 0


def test_capable_frequent_bidders_come_first(spark):
    day = datetime(2020, 1, 1)
    earlier = [(i, day + timedelta(i), i % 2, 0, [1, 2] if i % 4 < 2 else [1]) for i in range(40)]
    recent = [(100 + i, day + timedelta(100 + i), i % 2, 0, [3]) for i in range(10)]
    makers = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 1, 0), (4, 1, 0)], "post_id_manuf bigint, cnc_milling int, cnc_turning int")
    rows = recommend_manufacturers(mark_recent(spark.createDataFrame(earlier + recent, QUOTES)), makers, 3).collect()
    best = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        best.setdefault(r.post_id_quote, []).append(r.post_id_manuf)
        assert 0 <= r.score <= 1
    assert best == {100 + i: [2, 3, 4] if i % 2 else [1, 2, 3] for i in range(10)}


def test_feature_sets_share_their_test_parts(spark, smallest, tmp_path):
    rows = model_jobs.compare_feature_sets(spark, smallest, str(tmp_path))
    per_set = rows.groupBy("feature_set").agg(F.sort_array(F.collect_list("post_id")).alias("parts")).collect()
    assert len(per_set) == 8 and len({tuple(r.parts) for r in per_set}) == 1
    assert spark.read.parquet(f"{tmp_path}/errors").where("mean_squared_error > 0").count() == 8
