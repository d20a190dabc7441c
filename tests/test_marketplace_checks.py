"""Bid prices, dangling references and required tables on a few rows made up for the test."""

from __future__ import annotations

import pytest

from partwise.operators import entities, quality


def test_winning_price_is_ranked_among_the_quotes_bids(spark):
    posts = spark.createDataFrame([(i, "bid") for i in range(1, 8)] + [(8, "part")], "ID bigint, post_type string")
    price = {1: "10", 2: " 20 ", 3: "20", 4: "0", 5: "NaN", 6: "Infinity", 7: "5", 8: "1"}
    meta = [(i, i, "bid_parts_0_price", p) for i, p in price.items()] + [(0, 1, "bid_parts_0_price", "1")]
    quotes = spark.createDataFrame([(100, [1, 2, 3, 3, 4, 5, 6, 8], [3, 2]), (101, [1, 2], [7]), (102, [1], []),
                                    (103, [], []), (104, [4], [4])],
                                   "post_id bigint, bids array<bigint>, chosen_bids array<bigint>")
    prices = entities.bid_prices(posts, spark.createDataFrame(
        meta, "meta_id bigint, post_id bigint, meta_key string, meta_value string"))
    rows = {r[0]: tuple(r)[1:] for r in entities.quote_price_competition(quotes, prices).collect()}
    assert rows == {100: (3, 10.0, 20.0, 20.0, 2), 101: (2, 10.0, 20.0, 5.0, 1), 102: (1, 10.0, 10.0, None, None),
                    103: (0, None, None, None, None), 104: (0, None, None, None, None)}


def test_references_need_a_post_of_their_type(spark):
    posts = spark.createDataFrame([(1, "bid"), (2, "part"), (3, None)], "ID bigint, post_type string")
    rows = spark.createDataFrame([(10, 1), (11, 2), (11, 2), (12, 3), (13, 4), (14, None)], "s bigint, t bigint")
    found = quality.dangling_references(posts, {"a": (rows, "bid"), "b": (rows, None)}).collect()
    assert sorted(map(tuple, found)) == [("a", 11, 2), ("a", 12, 3), ("a", 13, 4), ("b", 13, 4)]


def test_required_tables(spark, caplog):
    one = spark.range(1).toDF("x")
    tables = {"good": one, "empty": one.where("false"), "other": one.withColumn("Y", one.x), "more": one}
    required = {"good": ["x"], "empty": ["x"], "other": ["x", "y"], "absent": ["x"]}
    rows = {r[0]: tuple(r)[1:] for r in quality.check_required_tables(spark, tables, required).collect()}
    assert rows == {"good": (True, [], [], 1, True), "empty": (True, [], [], 0, False),
                    "other": (True, ["y"], ["Y"], 1, False), "absent": (False, None, None, None, False)}
    assert len([r for r in caplog.records if r.levelname == "ERROR" and r.name == quality.__name__]) == 3
    with pytest.raises(quality.AuditFailed, match="absent"):
        quality.check_required_tables(spark, tables, required, strict=True)


def test_manufacturer_posts(spark):
    posts = spark.createDataFrame([(1, "manufacturer", 5, "M", "draft", None, None, None), (2, "manufacturer") + (None,) * 6,
                                   (3, "part") + (None,) * 6],
                                  "ID bigint, post_type string, post_author bigint, post_title string, post_status string, "
                                  "post_date timestamp_ntz, post_date_gmt timestamp_ntz, post_modified_gmt timestamp_ntz")
    meta = spark.createDataFrame([(1, 1, "certifications", "[3, 4]"), (2, 2, "_hidden", "1"), (3, 3, "certifications", "5")],
                                 "meta_id bigint, post_id bigint, meta_key string, meta_value string")
    row, = entities.manufacturer_post_table(posts, meta).collect()
    assert (row.post_id, row.certifications, row.cnc_turning_notes, row.post_title) == (1, [3, 4], "", "M")
