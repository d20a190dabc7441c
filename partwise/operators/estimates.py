"""Price estimates of projects from the prices of the parts they list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import decode_id_list, truncated_long


def price_breakdown(projects: DataFrame, raw_parts: DataFrame, predicted_parts: DataFrame) -> DataFrame:
    """One row per part that a project lists, repeats included: its quantity, price and where the price is from.

    ``predicted_parts`` are part rows with ``unit_price``, ``found_werk`` and
    a model's ``prediction``.  A price above 0 is 'known'; otherwise that of a
    part with a drawing is 'predicted'; the rest are 'unpriced'.
    """
    known = (F.col("unit_price") > 0) & (F.col("unit_price") < float("inf"))
    source = F.when(known, "known").when(F.col("found_werk") == 1, "predicted")
    prices = predicted_parts.select(F.col("post_id").alias("part_id"), source.alias("source"),
                                    F.when(known, F.col("unit_price")).otherwise(F.col("prediction")).alias("price"))
    quantities = raw_parts.select(F.col("post_id").alias("part_id"), truncated_long("quantity").alias("quantity"))
    listed = projects.select(F.col("post_id").alias("project_id"), F.explode(decode_id_list("parts")).alias("part_id"))
    return (listed.join(quantities, "part_id", "left").join(prices.where("source IS NOT NULL"), "part_id", "left")
            .select("project_id", "part_id", F.coalesce("quantity", F.lit(0)).alias("quantity"), "price",
                    F.coalesce("source", F.lit("unpriced")).alias("source")))


def project_estimates(projects: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Per project, its parts by source of their price, and the totals without and with predicted prices."""
    def count(source: str):
        return F.count_if(F.col("source") == source)

    def total(source: str):
        return F.coalesce(F.sum(F.when(F.col("source") == source, F.col("price") * F.col("quantity"))), F.lit(0.0))

    totals = breakdown.groupBy(F.col("project_id").alias("post_id")).agg(
        F.count("*").alias("num_parts"), count("known").alias("num_known"), count("predicted").alias("num_predicted"),
        count("unpriced").alias("num_unpriced"), total("known").alias("known_total"), total("predicted").alias("predicted_total"))
    return projects.select("post_id").join(totals, "post_id", "left").na.fill(0).select(
        "post_id", "num_parts", "num_known", "num_predicted", "num_unpriced", "known_total",
        (F.col("known_total") + F.col("predicted_total")).alias("estimated_total"))
