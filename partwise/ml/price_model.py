"""The part-price model: fit, store as tables, load, score and evaluate."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.columns import exponential_label, tolerance_bands
from partwise.ml.features import DEFAULT_FEATURES, category_vocabulary, held_features, with_active_indexes
from partwise.ml.network import (
    NetworkSettings, fit, params_from_table, params_to_table, predict_column, training_cells,
)

#: Distinct combinations of inputs that one task trains on.
CELLS_PER_TASK = 4096
RATIO_CAP = 10.0

SETTINGS_SCHEMA = ("model_name string, model_inputs array<string>, list_of_relu_layer_widths array<int>, "
                   "categorical_features_dict string, epochs int, batch_size int, learning_rate double, "
                   "target_column_name string, last_neuron_activation string, loss_function string, "
                   "features array<string>, label_mean double, label_std double, rounds int, seed int")


@dataclass
class PriceModel:
    name: str
    features: list[str]
    vocab: DataFrame
    params: list[np.ndarray]
    settings: NetworkSettings = field(default_factory=NetworkSettings)
    label_mean: float = 0.0
    label_std: float = 1.0
    target: str = "unit_price"

    def score(self, active: str) -> Column:
        return predict_column(active, self.params, self.settings.last_activation, self.label_mean, self.label_std)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Rows with a ``prediction`` column; features the model lacks encode to nothing."""
        encoded = with_active_indexes(rows, self.vocab, held_features(rows, self.features))
        return encoded.withColumn("prediction", self.score("active"))

    # -- storage -----------------------------------------------------------------
    def save(self, spark: SparkSession, root: str) -> str:
        """Write weights, vocabulary and settings as Parquet tables below ``root/name``."""
        base = f"{root.rstrip('/')}/{self.name}"
        s = self.settings
        # The settings are one row by definition, with every input's name in it.
        inputs, values = [], {f: [] for f in self.features}
        for feature, value, name, _ in self.vocab.orderBy("idx").toLocalIterator():
            inputs.append(name)
            values[feature].append(value)
        settings_row = [(self.name, inputs, list(s.layer_widths), json.dumps(values, ensure_ascii=False), s.epochs,
                         s.batch_size, float(s.learning_rate), self.target, s.last_activation, s.loss,
                         list(self.features), float(self.label_mean), float(self.label_std),
                         s.rounds, s.seed)]
        spark.createDataFrame(settings_row, SETTINGS_SCHEMA).write.mode("overwrite").parquet(f"{base}/settings")
        self.vocab.write.mode("overwrite").parquet(f"{base}/vocabulary")
        spark.createDataFrame(params_to_table(self.params)).write.mode("overwrite").parquet(f"{base}/weights")
        return base

    @classmethod
    def load(cls, spark: SparkSession, root: str, name: str) -> PriceModel:
        base = f"{root.rstrip('/')}/{name}"
        s = spark.read.parquet(f"{base}/settings").collect()[0]
        vocab = spark.read.parquet(f"{base}/vocabulary")
        params = params_from_table(spark.read.parquet(f"{base}/weights").toArrow())
        settings = NetworkSettings(list(s["list_of_relu_layer_widths"]), s["epochs"], s["batch_size"],
                                   s["learning_rate"], s["last_neuron_activation"], s["loss_function"],
                                   s["rounds"], s["seed"])
        return cls(s["model_name"], list(s["features"]), vocab, params, settings, s["label_mean"],
                   s["label_std"], s["target_column_name"])

    @staticmethod
    def settings_table(spark: SparkSession, root: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}/settings").select(
            "model_name", "model_inputs", "list_of_relu_layer_widths", "categorical_features_dict",
            "epochs", "batch_size", "learning_rate", "target_column_name", "last_neuron_activation",
            "loss_function")


def train_price_model(train_rows: DataFrame, name: str, features: Sequence[str] = DEFAULT_FEATURES,
                      label: str = "part_price_label", settings: NetworkSettings | None = None,
                      partitions: int | None = None) -> PriceModel:
    """Fit the network on labelled feature rows; empty input is an error.

    The weights depend on ``partitions``, which are trained side by side, and not on the
    cluster; by default their number follows from the distinct combinations of inputs.
    """
    settings = settings or NetworkSettings()
    stats = train_rows.agg(F.count("*").alias("n"), F.avg(label).alias("mean"),
                           F.stddev_pop(label).alias("std")).collect()[0]
    if not stats["n"]:
        raise ValueError("no training rows")
    std = stats["std"] if stats["std"] and stats["std"] > 0 else 1.0
    vocab = category_vocabulary(train_rows, features)
    encoded = with_active_indexes(train_rows, vocab, held_features(train_rows, features)).select(label, "active")
    cells = training_cells(encoded, label).persist()
    try:
        partitions = partitions or -(-cells.count() // CELLS_PER_TASK)
        params = fit(cells.repartition(partitions, "active"), partitions, vocab.count(), settings, float(stats["mean"]), float(std))
    finally:
        cells.unpersist()
    return PriceModel(name, list(features), vocab, params, settings, float(stats["mean"]), float(std))


def error_ratio(actual: Column, prediction: Column) -> Column:
    """min(10, max(r, 1/r)) with r = actual / prediction; zero gives 10, negative gives r."""
    r = actual / prediction
    return (F.when(prediction.isNull() | actual.isNull(), F.lit(None).cast("double"))
            .when(prediction == 0, F.lit(RATIO_CAP))
            .when(prediction < 0, r)
            .otherwise(F.least(F.lit(RATIO_CAP), F.greatest(r, F.lit(1.0) / r))))


def evaluate_rows(model: "PriceModel", rows: DataFrame, label: str = "part_price_label") -> DataFrame:
    """Score labelled hold-out rows and compare in the same pass (no join back to the labels)."""
    scored = model.transform(rows)
    return scored.select("post_id", F.col(label).cast("double").alias("actual"), "prediction",
                         error_ratio(F.col(label).cast("double"), F.col("prediction")).alias("ratio"))


def evaluation_summary(evaluated: DataFrame) -> DataFrame:
    """Hold-out mean squared error, row count and count of non-positive predictions."""
    return evaluated.agg(
        F.avg(F.pow(F.col("actual") - F.col("prediction"), 2)).alias("mean_squared_error"),
        F.count("*").alias("rows"),
        F.count_if(F.col("prediction") <= 0).alias("non_positive_predictions"))


def histograms(evaluated: DataFrame, series: Sequence[str] = ("prediction", "ratio"), bins: int = 100) -> DataFrame:
    """Equal-width bin counts per series, every bin present (count 0 allowed).

    bin = 1 + floor(bins * (v - min) / (max - min)), the maximum in the last
    bin and everything in bin 1 when min = max.  Each series' minimum and
    maximum are one small aggregate; they enter the binning as literals.
    """
    spark = evaluated.sparkSession
    out = None
    for s in series:
        vals = evaluated.select(F.col(s).cast("double").alias("v")).where(
            F.col("v").isNotNull() & ~F.isnan("v"))
        lo, hi = vals.agg(F.min("v"), F.max("v")).collect()[0]
        grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        if lo is None:
            frame = grid.select(F.lit(s).alias("series"), "bin", F.lit(None).cast("double").alias("lower"),
                                F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
        else:
            width = hi - lo
            b = F.lit(1) if width == 0 else F.least(
                F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("v") - F.lit(lo)) / F.lit(width)))
            counts = vals.groupBy(b.cast("int").alias("bin")).count()
            step = width / bins
            frame = grid.join(counts, "bin", "left").select(
                F.lit(s).alias("series"), "bin",
                (F.lit(lo) + (F.col("bin") - 1) * F.lit(step)).alias("lower"),
                (F.lit(lo) + F.col("bin") * F.lit(step)).alias("upper"),
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        out = frame if out is None else out.unionByName(frame)
    return out


# -- request scoring ------------------------------------------------------------------

MEASURES_SCHEMA = ("struct<part_name: string, measures: array<struct<measure_name: string, "
                   "upper_tolerance: string, lower_tolerance: string>>>")
TITLE_REQUEST_SCHEMA = "struct<name: string, title_block: struct<material: struct<material_category: array<string>>>>"


def score_measure_requests(model: PriceModel, requests: DataFrame) -> DataFrame:
    """Measure-list requests: band counts, their bucket labels and the model's prediction."""
    valid = F.try_parse_json("body").isNotNull() & F.col("body").rlike(r"^\s*\{")
    parsed = F.when(valid, F.from_json("body", MEASURES_SCHEMA))
    rows = requests.select("request_id", parsed["measures"].alias("m"))

    def band_count(band):
        def tol(x):
            return x["upper_tolerance"].try_cast("double") - x["lower_tolerance"].try_cast("double")
        return F.when(F.col("m").isNotNull(), F.size(F.filter("m", lambda x: tolerance_bands(tol(x))[band])))

    counted = rows.select("request_id", *[band_count(b).cast("bigint").alias(f"count_{b}")
                                          for b in ("01", "001", "0001")])
    labelled = counted.select("*", *[exponential_label(f"count_{b}", 10).alias(f"average_tolerance_{b}_bucketed")
                                     for b in ("01", "001", "0001")])
    scored = model.transform(labelled)
    return scored.select("request_id", "count_01", "count_001", "count_0001",
                         "average_tolerance_01_bucketed", "average_tolerance_001_bucketed",
                         "average_tolerance_0001_bucketed",
                         F.when(F.col("count_01").isNotNull(), F.col("prediction")).alias("prediction"))


def score_title_block_requests(model: PriceModel, requests: DataFrame) -> DataFrame:
    """Title-block requests: match count (1 with a material list), level-1 set, prediction."""
    valid = F.try_parse_json("body").isNotNull() & F.col("body").rlike(r"^\s*\{")
    parsed = F.when(valid, F.from_json("body", TITLE_REQUEST_SCHEMA))
    cats = parsed["title_block"]["material"]["material_category"]
    rows = requests.select(
        "request_id", valid.alias("ok"),
        F.when(F.size(cats) > 0, 1).otherwise(0).cast("int").alias("num_werk_results"),
        F.when(F.try_element_at(cats, F.lit(1)).isNotNull(),
               F.concat(F.lit("["), F.try_element_at(cats, F.lit(1)), F.lit("]")))
        .alias("first_material_category_level_1_set"))
    scored = model.transform(rows)
    return scored.select("request_id", "num_werk_results", "first_material_category_level_1_set",
                         F.when(F.col("ok"), F.col("prediction")).alias("prediction"))


def score_feature_requests(model: PriceModel, requests: DataFrame) -> DataFrame:
    """Feature-object requests: prediction, firing input names (idx order), model features."""
    valid = F.try_parse_json("body").isNotNull() & F.col("body").rlike(r"^\s*\{")
    body = F.when(valid, F.from_json("body", "map<string,string>"))
    rows = requests.select("request_id", body.alias("b"))
    values = {f: F.try_element_at(F.col("b"), F.lit(f)) for f in model.features}
    encoded = with_active_indexes(rows, model.vocab, values)
    return encoded.select(
        "request_id",
        F.when(F.col("b").isNotNull(), model.score("active")).alias("prediction"),
        "active_inputs",
        F.array(*[F.lit(f) for f in model.features]).alias("features"))
