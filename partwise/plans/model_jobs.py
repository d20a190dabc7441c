"""Price-model jobs over a folder of source tables.

The model is trained on the 'train' split of the price training table and
stored as Parquet tables below the session's shared folder; the scoring and
evaluation jobs of one session reuse the stored model of the same tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.ml import features as feat
from partwise.ml.estimator import PriceEstimator
from partwise.ml.price_model import (
    PriceModel, evaluate_rows, evaluation_summary, histograms, score_feature_requests,
    score_measure_requests, score_title_block_requests, train_price_model,
)
from partwise.ml.recommend import mark_recent
from partwise.ml.recommend import recommend_manufacturers as recommend
from partwise.operators import estimates, pairs
from partwise.operators.numbering import number_rows
from partwise.plans.marketplace import Marketplace
from partwise.session import run_dir
from partwise.sources.tables import files_state

DEFAULT_MODEL_NAME = "part_price"
#: Models trained at the same time when feature sets are compared.
TRAINED_TOGETHER = 4
log = logging.getLogger(__name__)
_STORED: dict[tuple[str, str, int, str], str] = {}
_SPLITS: dict[tuple[str, str, int], DataFrame] = {}


def label_features(spark: SparkSession, root: str) -> DataFrame:
    """Price training rows as key, price label and the model's categorical features."""
    return feat.select_label_features(Marketplace(spark, root).price_training)


def select_label_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows as key, price label and the configured features."""
    return label_features(spark, root)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """'train' or 'test' per training row, exactly ceil(0.2 n) test rows, seed 42.

    Both sets are also written as tables, below a new folder of the shared folder.
    """
    rows, output = labelled_splits(spark, root), run_dir(spark, "price-split")
    write_splits(rows, output)
    log.info("train and test tables written below %s", output)
    return rows.select("post_id", "split")


def write_splits(rows: DataFrame, output: str) -> None:
    """Write the 80% and the 20% table below ``output``."""
    for split, share in (("train", 80), ("test", 20)):
        rows.where(F.col("split") == split).drop("split").write.mode("overwrite").parquet(
            f"{output}/part_price_training_table_{share}")


def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    """Label-feature rows with their split, checkpointed once per session and state of the tables."""
    key = (spark.sparkContext.applicationId, root, files_state(spark, root))
    if key not in _SPLITS:
        _SPLITS[key] = feat.train_test_split(label_features(spark, root))
    return _SPLITS[key]


def _splits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    joined = labelled_splits(spark, root)
    return joined.where(F.col("split") == "train"), joined.where(F.col("split") == "test")


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The model's input vocabulary: distinct training values per feature as indexed input names."""
    train, _ = _splits(spark, root)
    return feat.category_vocabulary(train)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Every training row encoded against the training vocabulary as sorted active input indexes."""
    train, _ = _splits(spark, root)
    vocab = feat.category_vocabulary(train)
    return feat.encode_features(label_features(spark, root), vocab)


def stored_model(spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME) -> tuple[PriceModel, str]:
    """The model trained on these tables, training and storing it on first use."""
    key = (spark.sparkContext.applicationId, root, files_state(spark, root), name)
    if key not in _STORED:
        train, _ = _splits(spark, root)
        model = train_price_model(train, name)
        folder = run_dir(spark, "models")
        model.save(spark, folder)
        _STORED[key] = folder
    folder = _STORED[key]
    return PriceModel.load(spark, folder, name), folder


def train_price_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the freshly trained model for every 'test' row."""
    model, _ = stored_model(spark, root)
    _, test = _splits(spark, root)
    return model.transform(test).select("post_id", "prediction")


def model_tables(spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """The stored model's settings table, read back by model name."""
    _, folder = stored_model(spark, root, name)
    return PriceModel.settings_table(spark, folder, name)


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return Marketplace(spark, root).t["price_requests"].where(F.col("kind") == kind)


def score_parts(spark: SparkSession, root: str) -> DataFrame:
    """Feature requests scored with the stored model: predicted price, active input names and the
    model's features.
    """
    model, _ = stored_model(spark, root)
    return score_feature_requests(model, _requests(spark, root, "features"))


def score_from_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measure-list requests: tolerances counted per band, the counts bucketed and a price
    predicted.
    """
    model, _ = stored_model(spark, root)
    return score_measure_requests(model, _requests(spark, root, "measures"))


def score_from_title_block(spark: SparkSession, root: str) -> DataFrame:
    """Title-block requests: match count and level-1 material set derived, then a price predicted.
    """
    model, _ = stored_model(spark, root)
    return score_title_block_requests(model, _requests(spark, root, "title_block"))


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Per hold-out part: actual, predicted price and capped error ratio.

    The rows are stored once; their mean squared error and the number of predictions that are not
    positive are logged and written beside them.
    """
    model, _ = stored_model(spark, root)
    _, test = _splits(spark, root)
    output = run_dir(spark, "price-evaluation")
    evaluate_rows(model, test).write.parquet(f"{output}/evaluation")
    evaluated = spark.read.parquet(f"{output}/evaluation")
    evaluation_summary(evaluated).write.parquet(f"{output}/evaluation_summary")
    summary = spark.read.parquet(f"{output}/evaluation_summary").first()
    log.info("hold-out mean squared error %s, %s of %s predictions not positive", summary["mean_squared_error"],
             summary["non_positive_predictions"], summary["rows"])
    return evaluated


def model_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out mean squared error, row count and count of non-positive predictions."""
    return evaluation_summary(evaluate_model(spark, root))


def evaluation_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out predictions and error ratios counted in 100 equal-width bins each."""
    return histograms(evaluate_model(spark, root))


def price_model_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train, store, evaluate and write histograms; returns the evaluation summary.

    Writes the 80% and 20% tables, the evaluation rows and the histograms
    below ``output`` (a new folder under the shared folder by default).
    """
    output = output or run_dir(spark, "price-model")
    write_splits(feat.train_test_split(label_features(spark, root)), output)
    train = spark.read.parquet(f"{output}/part_price_training_table_80")
    test = spark.read.parquet(f"{output}/part_price_training_table_20")
    model = train_price_model(train, DEFAULT_MODEL_NAME)
    model.save(spark, f"{output}/models")
    model = PriceModel.load(spark, f"{output}/models", DEFAULT_MODEL_NAME)
    evaluated = evaluate_rows(model, test)
    evaluated.write.mode("overwrite").parquet(f"{output}/evaluation")
    evaluated = spark.read.parquet(f"{output}/evaluation")
    histograms(evaluated).write.mode("overwrite").parquet(f"{output}/evaluation_histograms")
    return evaluation_summary(evaluated)


def feature_sets() -> dict[str, tuple[str, ...]]:
    """The default features, these with each optional one, and all of them."""
    added = {name: (*feat.DEFAULT_FEATURES, name) for name in feat.OPTIONAL_FEATURES}
    return {"default": feat.DEFAULT_FEATURES, **added, "all": feat.DEFAULT_FEATURES + feat.OPTIONAL_FEATURES}


def compare_feature_sets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Hold-out predictions of one model per feature set, all trained and tested on the same parts.

    Each set's mean squared error is logged and written beside the predictions.
    """
    output = output or run_dir(spark, "feature-sets")
    every = feature_sets()["all"]
    rows = feat.train_test_split(feat.select_label_features(Marketplace(spark, root).price_training, every))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")

    def predict(name: str, features: tuple[str, ...]) -> None:
        train_price_model(train, name, features).transform(test).select(
            F.lit(name).alias("feature_set"), "post_id", F.col("part_price_label").alias("unit_price"), "prediction",
        ).write.mode("overwrite").parquet(f"{output}/predictions/{name}")

    with ThreadPoolExecutor(TRAINED_TOGETHER) as pool:
        list(pool.map(predict, *zip(*feature_sets().items())))
    predictions = spark.read.parquet(*[f"{output}/predictions/{name}" for name in feature_sets()])
    predictions.groupBy("feature_set").agg(
        F.avg(F.pow(F.col("unit_price") - F.col("prediction"), 2)).alias("mean_squared_error")) \
        .write.mode("overwrite").parquet(f"{output}/errors")
    for name, error in spark.read.parquet(f"{output}/errors").orderBy("mean_squared_error").collect():
        log.info("features %s: hold-out mean squared error %s", name, error)
    return predictions


def tuning_candidates(estimator: PriceEstimator) -> dict[str, dict]:
    """Settings of the price model to choose from."""
    e = estimator
    return {"default": {}, "short": {e.epochs: 10, e.batchSize: 32, e.learningRate: 0.01}, "deep": {e.layerWidths: [100, 50, 20, 10]}}


def with_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Add ``fold``, from 1: parts in an order that depends on their ids alone, dealt out in turn."""
    numbered = number_rows(rows.withColumn("fold_order", feat.split_hash("post_id")), "fold_order", "post_id", into="fold")
    return numbered.drop("fold_order").withColumn("fold", (F.col("fold") % folds + 1).cast("int"))


def tune_price_model(spark: SparkSession, root: str, output: str | None = None, folds: int = 5) -> DataFrame:
    """Each training part's price as predicted by every candidate model trained on the other folds.

    Logs and writes the mean squared error of each candidate (``errors`` below ``output``), then trains the best
    one on all training parts and stores it below ``models``, where ``PriceModel.load`` finds it.
    """
    output = output or run_dir(spark, "tuned-price-model")
    train, _ = _splits(spark, root)
    train, estimator = with_folds(train.drop("split"), folds), PriceEstimator()
    candidates = tuning_candidates(estimator)

    def predict(candidate: str, fold: int) -> None:
        model = estimator.fit(train.where(F.col("fold") != fold), candidates[candidate])
        model.transform(train.where(F.col("fold") == fold)).select(
            F.lit(candidate).alias("candidate"), "post_id", "fold", F.col("part_price_label").alias("unit_price"), "prediction",
        ).write.mode("overwrite").parquet(f"{output}/predictions/{candidate}-{fold}")

    runs = [(candidate, fold) for fold in range(1, folds + 1) for candidate in candidates]
    with ThreadPoolExecutor(TRAINED_TOGETHER) as pool:
        list(pool.map(predict, *zip(*runs)))
    predictions = spark.read.parquet(*[f"{output}/predictions/{candidate}-{fold}" for candidate, fold in runs])
    predictions.groupBy("candidate").agg(
        F.avg(F.pow(F.col("unit_price") - F.col("prediction"), 2)).alias("mean_squared_error")) \
        .write.mode("overwrite").parquet(f"{output}/errors")
    errors = spark.read.parquet(f"{output}/errors").orderBy("mean_squared_error", "candidate").collect()
    for candidate, error in errors:
        log.info("settings %s: mean squared error %s over the folds", candidate, error)
    estimator.fit(train, candidates[errors[0].candidate]).network.save(spark, f"{output}/models")
    return predictions


def estimate_project_prices(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each project's total price from its parts' known prices and, where one is missing, the model's prediction.

    The breakdown by part is written to the ``breakdown`` table below ``output``.
    """
    output = output or run_dir(spark, "project-prices")
    model, _ = stored_model(spark, root)
    m = Marketplace(spark, root)
    own = m.posts.where(F.col("post_type") == "project").select(F.col("ID").alias("post_id"))
    projects = m.t["wp_projects"].join(own, "post_id", "left_semi")
    estimates.price_breakdown(projects, m.t["wp_parts"], model.transform(m.enriched_parts)) \
        .write.mode("overwrite").parquet(f"{output}/breakdown")
    log.info("price breakdown written to %s/breakdown", output)
    return estimates.project_estimates(projects, spark.read.parquet(f"{output}/breakdown"))


def recommend_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """For each of the latest fifth of quotes, the ten manufacturers most likely to bid, learned from earlier ones."""
    m = Marketplace(spark, root)
    posted = m.posts.where(F.col("post_type") == "quote").select(
        F.col("ID").alias("post_id_quote"), F.col("post_date").alias("posted"))
    quotes = pairs.quoted_projects(m.quotes, m.projects).join(posted, "post_id_quote")
    return recommend(mark_recent(quotes), pairs.active_manufacturers(m.quotes, m.projects, m.manufacturers))
