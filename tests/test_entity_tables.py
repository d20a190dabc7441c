"""One wide typed table per post type.  All rows are made up for the test."""

from __future__ import annotations

from partwise.operators.attributes import column_names
from partwise.plans.sources_jobs import entity_tables

POSTS = [(1, "part", "2020-01-02 03:04:05"), (2, "part", "0000-00-00 00:00:00"), (3, "quote", None), (4, "7", None),
         (5, None, None), (6, "part", None)]
ATTRIBUTES = [(1, 1, "name", "old"), (2, 1, "name", "new"), (3, 1, "Name", "other"), (4, 1, "quantity", "2.9"),
              (5, 2, "unit_price", "x"), (6, 2, "_hidden", "x"), (7, 3, "bids", 'a:1:{i:0;s:2:"12";}'), (8, 4, "post_date_gmt", "z"),
              (9, 5, "name", "untyped"), (10, 6, "_hidden", "x"), (11, 99, "name", "no post")]


def test_tables_are_typed_and_keep_every_key(spark, tmp_path):
    spark.createDataFrame(POSTS, "ID bigint, post_type string, post_date_gmt string").write.parquet(f"{tmp_path}/wp_posts.parquet")
    spark.createDataFrame(ATTRIBUTES, "meta_id bigint, post_id bigint, meta_key string, meta_value string") \
        .write.parquet(f"{tmp_path}/wp_postmeta.parquet")
    listed = {r.table_name: (r.row_count, r.columns) for r in entity_tables(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert listed == {
        "wp_type_7": (1, ["post_id", "post_date_gmt", "post_date_gmt_"]),
        "wp_type_part": (2, ["post_id", "post_date_gmt", "Name", "name_", "quantity", "unit_price"]),
        "wp_type_quote": (1, ["post_id", "post_date_gmt", "bids"]),
    }
    first, second = spark.read.parquet(f"{tmp_path}/out/wp_type_part.parquet").orderBy("post_id").collect()
    assert (first["Name"], first["name_"], first["quantity"], first["unit_price"]) == ("other", "new", 2, None)
    assert first["post_date_gmt"].year == 2020 and second["post_date_gmt"] is None and second["unit_price"] is None
    assert spark.read.parquet(f"{tmp_path}/out/wp_type_quote.parquet").first()["bids"] == [12]


def test_column_names_differ_in_more_than_case():
    assert column_names(["a", "A", "a_", "id"], ["ID"]) == {"A": "A", "a": "a_", "a_": "a__", "id": "id_"}
