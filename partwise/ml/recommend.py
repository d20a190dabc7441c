"""Which manufacturers are likely to bid on a quote, learned from earlier quotes.

A bid's chance is taken to depend on the manufacturer and on what the quote's
project requires.  Quotes with equal requirements are therefore counted
together: the model is fitted on weighted counts and ranks manufacturers once
per requirement, so the product of quotes and manufacturers is never formed.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.ml.features import row_at

REQUIREMENT = ["req_milling", "req_turning"]
INPUTS = ["popularity", "cnc_milling", "cnc_turning"]


def mark_recent(quotes: DataFrame, share: float = 0.2) -> DataFrame:
    """The quotes with ``recent``: true for the last ceil(share * n) by ``posted``, then ``post_id_quote``.

    Quotes without a time come first.  The input is checkpointed once, as finding the cut reads it repeatedly.
    """
    since = F.timestamp_diff("MICROSECOND", F.lit("0001-01-01").cast("timestamp_ntz"), F.col("posted"))
    timed = quotes.withColumn("h", F.coalesce(since, F.lit(0))).checkpoint()
    n = timed.count()
    last = row_at(timed.select("h", F.col("post_id_quote").alias("post_id")), n - math.ceil(round(share * n, 9)))
    later = F.lit(True) if last is None else \
        (F.col("h") > last[0]) | ((F.col("h") == last[0]) & (F.col("post_id_quote") > last[1]))
    return timed.withColumn("recent", later).drop("h")


def bid_counts(earlier: DataFrame, requirements: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per requirement and manufacturer: earlier quotes, bids on them, whether it is capable, its popularity.

    A bid of a manufacturer that lacks a required capability doesn't count.
    Popularity is the log-odds of a bid over all earlier quotes the manufacturer is capable of.
    """
    bids = earlier.select(*REQUIREMENT, F.explode(F.array_distinct("competing_manufacturers")).alias("post_id_manuf")) \
        .groupBy(*REQUIREMENT, "post_id_manuf").agg(F.count("*").alias("bids"))
    quotes = earlier.groupBy(*REQUIREMENT).agg(F.count("*").alias("quotes"))
    capable = (F.col("cnc_milling") >= F.col("req_milling")) & (F.col("cnc_turning") >= F.col("req_turning"))
    counts = (requirements.join(quotes, REQUIREMENT, "left").crossJoin(manufacturers)
              .join(bids, [*REQUIREMENT, "post_id_manuf"], "left")
              .withColumn("capable", capable.cast("int"))
              .withColumn("quotes", F.coalesce("quotes", F.lit(0)))
              .withColumn("bids", F.coalesce("bids", F.lit(0)) * F.col("capable")))
    own = Window.partitionBy("post_id_manuf")
    won, lost = F.sum("bids").over(own), F.sum((F.col("quotes") - F.col("bids")) * F.col("capable")).over(own)
    return counts.withColumn("popularity", F.ln((won + 0.5) / (lost + 0.5)))


def chance(model: LogisticRegressionModel) -> Column:
    """The model's probability of a bid, from the columns ``INPUTS``.

    A fitted model keeps its session, which can't be sent to tasks once a query of it was observed; so
    only the coefficients are used.
    """
    margin = F.lit(float(model.intercept))
    for name, weight in zip(INPUTS, model.coefficients):
        margin += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-margin))


def recommend_manufacturers(quotes: DataFrame, manufacturers: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` manufacturers for each recent quote, with their rank and chance of bidding.

    ``quotes`` come from ``mark_recent``; the recent ones' bids aren't looked at.  A manufacturer that
    lacks a required capability has no chance, so the model is fitted on capable ones only.
    """
    earlier, recent = quotes.where(~F.col("recent")), quotes.where("recent")
    counts = bid_counts(earlier, quotes.select(*REQUIREMENT).distinct(), manufacturers)
    counts = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(counts).checkpoint()
    labelled = counts.where("capable = 1").select("features", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("bids").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("quotes") - F.col("bids")).cast("double").alias("weight"))))).where(F.col("weight") > 0)
    if labelled.isEmpty():
        return recent.select("post_id_quote", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("post_id_manuf"),
                             F.lit(0.0).alias("score")).where("false")
    model = LogisticRegression(weightCol="weight", regParam=1e-6).fit(labelled)
    scored = counts.withColumn("score", F.when(F.col("capable") == 1, chance(model)).otherwise(0.0))
    order = Window.partitionBy(*REQUIREMENT).orderBy(F.desc("score"), "post_id_manuf")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return recent.join(ranked, REQUIREMENT).select("post_id_quote", "rank", "post_id_manuf", "score")
