"""Searches by index return what searches of all tables return, and read only their part of it."""

from __future__ import annotations

from collections import Counter

import pytest

from partwise.operators import quality, search_index
from partwise.plans import sources_jobs


@pytest.fixture(scope="module")
def tables(spark):
    quotes = spark.createDataFrame(
        [(5, "7", 9, [7, None], []), (6, None, 7, None, [7]), (7, "x", 1, [1], [2]), (8, "8", 8, [], []), (-3, "7", 8, [7, 7], [])],
        "post_id bigint, agency string, project bigint, bids array<bigint>, chosen_bids array<bigint>")
    parts = spark.createDataFrame([(7, "STD-BUSHING-12"), (9, None), (10, "bush"), (11, "BUSH ING"), (12, "ünïcödé 🔩 bolt"), (13, "aaaa"),
                                   (14, "STD-BUSHING-12"), (15, "BUSHUSHING"), (16, "")], "post_id bigint, name string")
    return {"quotes": quotes, "parts": parts}


@pytest.mark.parametrize("text", ["BUSHING", "BUSH", "aaa", "aaaaa", "7", "", "é 🔩", "cödé 🔩 b", "[7, null]", "nowhere"])
def test_texts(spark, tables, tmp_path_factory, text):
    path = str(tmp_path_factory.getbasetemp() / "texts")
    if not (tmp_path_factory.getbasetemp() / "texts").exists():
        search_index.index_texts(tables, path)
    assert Counter(search_index.find_text(spark, path, text).collect()) == Counter(quality.search_text(tables, text).collect())


def test_ids(spark, tables, tmp_path):
    search_index.index_ids(tables, str(tmp_path))
    for value in (7, 8, 1, -3, 99):
        assert Counter(search_index.find_id(spark, str(tmp_path), value).collect()) == Counter(quality.search_id(tables, value).collect())
    plan = search_index.find_id(spark, str(tmp_path), 7)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "PushedFilters: [IsNotNull(id), EqualTo(id,7)" in plan


def test_jobs_equal_full_searches(spark, smallest):
    for fast, full in ((sources_jobs.indexed_text_search, sources_jobs.search_text), (sources_jobs.indexed_id_search, sources_jobs.search_id)):
        found = Counter(fast(spark, smallest).collect())
        assert found == Counter(full(spark, smallest).collect()) and found


def test_a_piece_is_filed_once_for_neighbouring_values(spark, tmp_path):
    search_index.index_texts({"t": spark.range(5000).selectExpr("concat('BUSHING-', id) AS name")}, str(tmp_path / "index"))
    filed = spark.read.parquet(str(tmp_path / "index" / "pieces"))
    assert filed.where("piece = 'BUS'").count() < 50
    assert search_index.find_text(spark, str(tmp_path / "index"), "ING-499").count() == 11
