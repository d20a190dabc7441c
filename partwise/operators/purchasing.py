"""Purchase-order price summaries and their link to parts.

One memo (a standard bushing) carries about a tenth of all lines, so every
per-memo aggregate here is partial-aggregation friendly.  The ordered
currency list is built in two levels: first per (memo, line-id chunk),
sorting at most one chunk per task, then per memo over the chunk strings.
A memo with no currency at all gets a null list, like every aggregate over
no values.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_CHUNK = 1 << 16

STAT_COLUMNS = ["min_Rate", "max_Rate", "num_duplicates", "average_Rate", "min_Quantity",
                "max_Quantity"]


def _rate_stats(df: DataFrame, key: str, rate: str, currencies: bool, order: str = "line_id") -> DataFrame:
    chunk = F.floor(F.col(order) / LINE_CHUNK)
    level1 = df.where(F.col(key).isNotNull()).groupBy(key, chunk.alias("chunk")).agg(
        F.min(rate).alias("mn"), F.max(rate).alias("mx"), F.count(rate).alias("n"),
        F.sum(rate).alias("s"), F.min("quantity").alias("qmn"), F.max("quantity").alias("qmx"),
        *([F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("currency").isNotNull(), F.struct(F.col(order), F.col("currency"))))),
            lambda x: x["currency"]), ", ").alias("cur"),
           F.count("currency").alias("nc")] if currencies else []))
    out = level1.groupBy(key).agg(
        F.min("mn").alias("min_Rate"), F.max("mx").alias("max_Rate"),
        F.sum("n").cast("bigint").alias("num_duplicates"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("average_Rate"),
        F.min("qmn").alias("min_Quantity"), F.max("qmx").alias("max_Quantity"),
        *([F.when(F.sum("nc") > 0, F.array_join(F.transform(F.array_sort(F.collect_list(
            F.when(F.col("nc") > 0, F.struct("chunk", "cur")))), lambda x: x["cur"]), ", "))
           .alias("Currencies")] if currencies else []))
    return out


def po_prices_by_memo(lines: DataFrame) -> DataFrame:
    """Per memo (exact text): rate min/max/count/mean, quantity range, currencies in line order."""
    return _rate_stats(lines, "memo", "rate", currencies=True)


def po_prices_by_item(lines_eur: DataFrame) -> DataFrame:
    """Per item number: euro rate min/max/count/mean and quantity range."""
    return _rate_stats(lines_eur, "item_number", "rate_eur", currencies=False)


def po_group_stats(lines: DataFrame, by_memo: DataFrame | None = None) -> DataFrame:
    """Each line with its memo group's rate statistics and currency list (null memo: nulls)."""
    stats = (by_memo if by_memo is not None else po_prices_by_memo(lines)).select(
        "memo", "average_Rate", "min_Rate", "max_Rate", "num_duplicates", "Currencies")
    return lines.join(stats, "memo", "left").select(
        "line_id", "memo", "rate", "quantity", "currency", "average_Rate", "min_Rate", "max_Rate",
        "num_duplicates", "Currencies")


def main_spend_items(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Per currency, the items of most spend that together make up ``share`` of it.

    Copies of a line count once; lines without memo or without a positive finite rate and quantity
    don't count.  Memos that differ in A-Z case or outer blanks are one item.  Items are ranked within
    slices of similar spend, whose totals are then offset by those of larger spend, so a
    currency with very many items is spread over tasks.
    """
    infinite = F.lit(float("inf"))
    valid = [(F.col(c).cast("double") > 0) & (F.col(c).cast("double") < infinite) for c in ("rate", "quantity")]
    items = (
        lines.dropDuplicates(["line_id"]).where(F.col("memo").isNotNull() & valid[0] & valid[1])
        .groupBy("currency", F.trim(F.translate("memo", string.ascii_uppercase, string.ascii_lowercase)).alias("item"))
        .agg(F.count("*").alias("num_lines"), F.sum(F.col("rate") * F.col("quantity")).cast("double").alias("spend"))
        .withColumn("slice", F.floor(F.log2("spend") * 16))
    )
    whole = Window.partitionBy("currency")
    larger = whole.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = items.groupBy("currency", "slice").agg(F.sum("spend").alias("slice_spend")).select(
        F.col("currency").alias("of"), F.col("slice").alias("at"), F.sum("slice_spend").over(whole).alias("total"),
        F.coalesce(F.sum("slice_spend").over(larger), F.lit(0.0)).alias("above"))
    before = Window.partitionBy("currency", "slice").orderBy(F.desc("spend"), "item").rowsBetween(Window.unboundedPreceding, -1)
    ranked = items.withColumn("ahead", F.coalesce(F.sum("spend").over(before), F.lit(0.0))).join(
        slices, F.col("currency").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    return ranked.where(F.col("above") + F.col("ahead") < share * F.col("total")).select(
        "currency", "item", "num_lines", "spend", (100 * F.col("spend") / F.col("total")).alias("spend_share"))


def part_po_prices(parts: DataFrame, by_memo: DataFrame, by_item: DataFrame) -> DataFrame:
    """Parts with memo (name = memo) and item (post_id = item number) price summaries."""
    memo = by_memo.select(F.col("memo").alias("name"),
                          *[F.col(c).alias(f"memo_{c}") for c in
                            ("average_Rate", "min_Rate", "max_Rate", "num_duplicates")])
    item = by_item.select(F.col("item_number").alias("post_id"),
                          *[F.col(c).alias(f"item_{c}") for c in
                            ("average_Rate", "min_Rate", "max_Rate", "num_duplicates")])
    return parts.join(memo, "name", "left").join(item, "post_id", "left")


def po_price_training_table(enriched_parts: DataFrame, by_memo: DataFrame) -> DataFrame:
    """Matched parts with volume > 0 and a known mean purchase-order rate for their name."""
    base = enriched_parts.where((F.col("found_werk") == 1) & (F.col("max_enclosing_cuboid_volume") > 0))
    memo = by_memo.select(F.col("memo").alias("name"), "average_Rate", "min_Rate", "max_Rate",
                          "num_duplicates")
    return base.join(memo, "name", "inner").where(F.col("average_Rate").isNotNull())


def price_vs_po_rate(part_prices: DataFrame) -> DataFrame:
    """Quoted unit price over the memo mean rate, for positive prices and rates."""
    return part_prices.where((F.col("unit_price") > 0) & (F.col("memo_average_Rate") > 0)).select(
        "post_id", "name", "unit_price", "memo_average_Rate",
        (F.col("unit_price") / F.col("memo_average_Rate")).alias("price_to_rate"))
