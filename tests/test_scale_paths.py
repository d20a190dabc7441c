"""Code paths that only large inputs take, forced on small hand-built rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partwise.ml import features
from partwise.operators import pairs, parts, purchasing
from partwise.plans import queries as q
from partwise.plans.marketplace import Marketplace


def test_currency_order_across_line_chunks(spark):
    chunk = purchasing.LINE_CHUNK
    ids = [5, chunk - 1, chunk, chunk + 1, 3 * chunk + 7, 10 * chunk, 2]
    cur = ["USD", None, "EUR", "ILS", "CNY", "USD", "EUR"]
    rows = [(i, "STD", 1.0 + k, k, c) for k, (i, c) in enumerate(zip(ids, cur))]
    rows += [(7 * chunk, "other", None, None, None), (4, "blank", 1.0, 1, ""), (9, "blank", 2.0, 1, "")]
    lines = spark.createDataFrame(rows, "line_id bigint, memo string, rate double, quantity bigint, currency string")
    got = {r.memo: r for r in purchasing.po_prices_by_memo(lines.repartition(3)).collect()}
    ordered = [c for _, c in sorted(zip(ids, cur)) if c is not None]
    assert got["STD"].Currencies == ", ".join(ordered)
    assert got["STD"].num_duplicates == 7 and got["STD"].min_Rate == 1.0 and got["STD"].max_Rate == 7.0
    assert got["blank"].Currencies == ", "
    assert got["other"].Currencies is None and got["other"].num_duplicates == 0 and got["other"].average_Rate is None


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(1, 3001).select(F.col("id").alias("post_id"))
    one = {r.post_id: r.split for r in features.train_test_split(df.coalesce(1)).collect()}
    many = {r.post_id: r.split for r in features.train_test_split(df.repartition(7)).collect()}
    assert one == many and sum(s == "test" for s in one.values()) == 600


def test_pairs_without_broadcast_equal_broadcast(spark, smallest):
    m = Marketplace(spark, smallest)
    cols = ["post_id_quote", "post_id_manuf", "is_manuf_bid", "country"]

    def rows(df):
        return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())

    broadcast = pairs.project_manufacturer_pairs(m.quotes, m.projects, m.manufacturers, few=True)
    shuffled = pairs.project_manufacturer_pairs(m.quotes, m.projects, m.manufacturers, few=False)
    assert rows(broadcast) == rows(shuffled) == rows(q.project_manufacturer_pairs(spark, smallest))


def test_parts_that_share_long_lists_are_dealt_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(parts, "LONG_LIST", 20)
    named = spark.range(400).selectExpr("id AS post_id", "CASE WHEN id < 300 THEN 'hot' WHEN id < 350 THEN 'cold' WHEN id < 390 THEN 'none' END AS name")
    lists = spark.createDataFrame([("hot", "[" + "x" * 30 + "]", [[1.5]]), ("cold", "[y]", [[]])],
                                  "name string, werk_names_list string, enclosing_cuboid_volumes_set_of_sets array<array<double>>")
    copied = parts.with_match_lists(named, lists)
    plain = named.join(lists, "name", "left").select(*copied.columns)
    assert Counter(map(str, copied.collect())) == Counter(map(str, plain.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert parts.with_match_lists(named, lists).where("name = 'hot'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
