"""The price model in pipelines and cross-validation, and the tuning job."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from partwise.ml.estimator import PriceEstimator
from partwise.ml.price_model import PriceModel
from partwise.plans import model_jobs


@pytest.fixture(scope="module")
def priced(spark):
    """Made-up parts: the price follows from two categories."""
    rng = random.Random(6)
    rows = [(i, a, b, {"a": 10.0, "b": 60.0, "c": 200.0}[a] + 20.0 * (b == "y") + rng.random())
            for i in range(300) for a, b in [(rng.choice("abc"), rng.choice("xy"))]]
    return spark.createDataFrame(rows, "post_id long, f1 string, f2 string, price double").cache()


def test_pipeline_with_cross_validation_is_stored(spark, priced, tmp_path):
    estimator = PriceEstimator(features=["big", "f2"], labelCol="price", layerWidths=[8], epochs=40, learningRate=0.02)
    pipeline = Pipeline(stages=[SQLTransformer(statement="SELECT *, upper(f1) AS big FROM __THIS__"), estimator])
    grid = [{estimator.epochs: 1, estimator.learningRate: 1e-6}, {}]
    evaluator = RegressionEvaluator(labelCol="price", metricName="mse")
    best = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2, seed=1).fit(priced)
    assert best.avgMetrics[1] < 0.2 * best.avgMetrics[0]
    best.bestModel.write().overwrite().save(str(tmp_path / "p"))
    loaded = PipelineModel.load(str(tmp_path / "p"))
    scores = [{r.post_id: r.prediction for r in m.transform(priced).collect()} for m in (best.bestModel, loaded)]
    assert scores[0] == pytest.approx(scores[1]) and len(scores[0]) == 300
    estimator.save(str(tmp_path / "e"))
    assert PriceEstimator.load(str(tmp_path / "e")).extractParamMap().keys() == estimator.extractParamMap().keys()


def test_tuning_predicts_each_part_from_the_other_folds(spark, smallest, tmp_path):
    rows = model_jobs.tune_price_model(spark, smallest, str(tmp_path / "t"))
    found = rows.collect()
    train = model_jobs.labelled_splits(spark, smallest).where("split = 'train'").select("post_id", "part_price_label").collect()
    prices = {r.post_id: r.part_price_label for r in train}
    assert Counter((r.candidate, r.post_id) for r in found) == Counter((c, i) for c in ("default", "short", "deep") for i in prices)
    folds = {r.post_id: r.fold for r in found}
    sizes = Counter(folds.values())
    assert all(folds[r.post_id] == r.fold and prices[r.post_id] == r.unit_price for r in found)
    assert set(sizes) == set(range(1, 6)) and max(sizes.values()) - min(sizes.values()) <= 1
    errors = {r.candidate: r.mean_squared_error for r in spark.read.parquet(str(tmp_path / "t/errors")).collect()}
    settings = PriceModel.load(spark, str(tmp_path / "t/models"), "part_price").settings
    best = min(errors, key=errors.get)
    assert (settings.epochs == 10, len(settings.layer_widths) == 4) == (best == "short", best == "deep")
    again = model_jobs.with_folds(model_jobs.labelled_splits(spark, smallest).where(F.col("split") == "train").repartition(3), 5)
    assert {r.post_id: r.fold for r in again.collect()} == folds
