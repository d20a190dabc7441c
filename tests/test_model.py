"""Split, vocabulary, encoding, training and scoring of the price model.

The split is checked against a brute-force sort, the network by held-out
accuracy on rows whose price is a known function of their features, and the
model store by an exact save/load round trip.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from partwise.ml import features
from partwise.ml.network import NetworkSettings
from partwise.ml.price_model import PriceModel, error_ratio, histograms, train_price_model


def _md5_order(ids, seed=42):
    return sorted((int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:15], 16), i) for i in ids)


def test_split_matches_sorted_hash(spark):
    ids = list(range(1, 1001)) + [10**12, -5]
    df = spark.createDataFrame([(i,) for i in ids], "post_id bigint")
    got = {r["post_id"]: r["split"] for r in features.train_test_split(df).collect()}
    k = math.ceil(0.2 * len(ids))
    test_ids = {i for _, i in _md5_order(ids)[:k]}
    assert {i for i, s in got.items() if s == "test"} == test_ids
    assert len(got) == len(ids)


def test_cut_by_histogram_rounds(spark):
    ids = list(range(5000))
    df = spark.createDataFrame([(i,) for i in ids], "post_id bigint") \
        .select("post_id", features.split_hash("post_id").alias("h"))
    order = _md5_order(ids)
    for k in (1, 777, 5000):
        assert features.row_at(df, k, max_collect=16) == order[k - 1]
    assert features.row_at(df, 5001, max_collect=16) is None


def _rows(spark, n, seed):
    """Made-up parts: price is a fixed function of two categorical features."""
    rng = random.Random(seed)
    base = {"a": 10.0, "b": 40.0, "c": 160.0}
    extra = {"x": 0.0, "y": 25.0}
    rows = []
    for i in range(n):
        f1, f2 = rng.choice("abc"), rng.choice("xy")
        rows.append((i, base[f1] + extra[f2] + rng.uniform(-1, 1), f1, f2, None))
    return spark.createDataFrame(rows, "post_id bigint, part_price_label double, f1 string, f2 string, f3 string")


def test_vocabulary_and_encoding(spark):
    rows = _rows(spark, 50, 1)
    vocab = features.category_vocabulary(rows, ("f1", "f2", "f3"))
    assert [(v.input_name, v.idx) for v in vocab.orderBy("idx").collect()] == [
        ("f1_a", 0), ("f1_b", 1), ("f1_c", 2), ("f2_x", 3), ("f2_y", 4)]
    probe = spark.createDataFrame([(1, "b", "y", "q"), (2, "unseen", None, None)],
                                  "post_id bigint, f1 string, f2 string, f3 string")
    got = {r["post_id"]: r["active"] for r in features.encode_features(probe, vocab, ("f1", "f2", "f3")).collect()}
    assert got == {1: [1, 4], 2: []}


def test_held_out_accuracy_and_round_trip(spark, tmp_path):
    train, test = _rows(spark, 400, 2), _rows(spark, 100, 3)
    settings = NetworkSettings(layer_widths=[16, 8], epochs=60, batch_size=30, learning_rate=0.01, rounds=4)
    model = train_price_model(train, "toy", features=("f1", "f2"), settings=settings, partitions=4)
    scored = model.transform(test).orderBy("post_id").select("part_price_label", "prediction").toPandas()
    mse = float(np.mean((scored["prediction"] - scored["part_price_label"]) ** 2))
    baseline = float(np.var(scored["part_price_label"]))
    assert mse < 0.05 * baseline, (mse, baseline)

    model.save(spark, str(tmp_path))
    loaded = PriceModel.load(spark, str(tmp_path), "toy")
    assert sorted(loaded.vocab.collect()) == sorted(model.vocab.collect()) and loaded.features == model.features
    again = loaded.transform(test).orderBy("post_id").select("prediction").toPandas()["prediction"]
    assert np.allclose(again.to_numpy(), scored["prediction"].to_numpy())


def test_error_ratio_and_histograms(spark):
    df = spark.createDataFrame([(10.0, 5.0), (5.0, 10.0), (1.0, 0.0), (1.0, -2.0), (100.0, 1.0), (None, 1.0)],
                               "actual double, prediction double")
    ratios = [r[0] for r in df.select(error_ratio(F.col("actual"), F.col("prediction"))).collect()]
    assert ratios == [2.0, 2.0, 10.0, -0.5, 10.0, None]
    values = [0.0, 0.05, 0.5, 0.99, 1.0, 1.0]
    ev = spark.createDataFrame([(v, v) for v in values], "prediction double, ratio double")
    h = {(r["series"], r["bin"]): r["count"] for r in histograms(ev, bins=10).collect()}
    assert len(h) == 20 and sum(v for (s, _), v in h.items() if s == "ratio") == len(values)
    assert h[("prediction", 1)] == 2 and h[("prediction", 6)] == 1 and h[("prediction", 10)] == 3


def test_evaluation_summary_matches_numpy(spark):
    from partwise.ml.price_model import evaluation_summary
    actual = [10.0, 20.0, 5.0, 7.5]
    predicted = [12.0, -1.0, 0.0, 7.5]
    df = spark.createDataFrame(list(zip(actual, predicted)), "actual double, prediction double")
    row = evaluation_summary(df).first()
    assert math.isclose(row["mean_squared_error"], float(np.mean((np.array(actual) - np.array(predicted)) ** 2)))
    assert row["rows"] == 4 and row["non_positive_predictions"] == 2


def _toy_model(spark):
    """A made-up model over the default tolerance-bucket features with fixed random weights."""
    from partwise.ml.network import init_weights
    feats = list(features.DEFAULT_FEATURES)
    values = ["[0-1)", "[1-2)", "[2-4)"]
    vocab = [(f, v, f"{f}_{v}", i) for i, (f, v) in enumerate((f, v) for f in feats for v in values)]
    params = init_weights(len(vocab), [4], seed=3)
    return PriceModel("toy", feats, features.vocabulary_frame(spark, vocab), params, NetworkSettings(layer_widths=[4]), 100.0, 10.0)


def _numpy_score(model, active):
    from partwise.ml.network import forward, padded_inputs
    pred, _ = forward(model.params, padded_inputs([active]))
    return float(pred[0] * model.label_std + model.label_mean)


def test_score_measure_requests_brute_force(spark):
    from partwise.ml.price_model import score_measure_requests
    model = _toy_model(spark)
    # Made-up requests: tolerances in every band, a missing side, an empty list and broken JSON.
    bodies = {
        1: '{"part_name": "P1", "measures": [{"measure_name": "a", "upper_tolerance": "0.2", "lower_tolerance": "0"},'
           ' {"measure_name": "b", "upper_tolerance": 0.05, "lower_tolerance": 0.0},'
           ' {"measure_name": "c", "upper_tolerance": 0.005, "lower_tolerance": 0},'
           ' {"measure_name": "d", "upper_tolerance": null, "lower_tolerance": 0}]}',
        2: '{"part_name": "P2", "measures": []}',
        3: '{"part_name": ',
    }
    reqs = spark.createDataFrame(list(bodies.items()), "request_id bigint, body string")
    got = {r.request_id: r for r in score_measure_requests(model, reqs).collect()}
    assert (got[1].count_01, got[1].count_001, got[1].count_0001) == (1, 1, 1)
    assert (got[2].count_01, got[2].count_001, got[2].count_0001) == (0, 0, 0)
    assert got[3].prediction is None and got[3].count_01 is None
    assert math.isclose(got[1].prediction, _numpy_score(model, [1, 4, 7]), rel_tol=1e-9)
    assert math.isclose(got[2].prediction, _numpy_score(model, [0, 3, 6]), rel_tol=1e-9)


def test_score_feature_requests_names_active_inputs(spark):
    from partwise.ml.price_model import score_feature_requests
    model = _toy_model(spark)
    f1, f2, f3 = features.DEFAULT_FEATURES
    bodies = {1: f'{{"{f1}": "[2-4)", "{f3}": "[0-1)", "unknown": "x"}}', 2: f'{{"{f2}": "nope"}}', 3: "[1, 2]"}
    reqs = spark.createDataFrame(list(bodies.items()), "request_id bigint, body string")
    got = {r.request_id: r for r in score_feature_requests(model, reqs).collect()}
    assert got[1].active_inputs == [f"{f1}_[2-4)", f"{f3}_[0-1)"]
    assert math.isclose(got[1].prediction, _numpy_score(model, [2, 6]), rel_tol=1e-9)
    assert got[2].active_inputs == [] and math.isclose(got[2].prediction, _numpy_score(model, []), rel_tol=1e-9)
    assert got[3].prediction is None and got[3].features == list(features.DEFAULT_FEATURES)


def test_gradient_equals_differences():
    """Every weight's gradient against a small change of it, with rows of no, one and two active inputs."""
    from partwise.ml.network import forward, gradients, init_weights, padded_inputs
    x, y, w = padded_inputs([[], [1], [0, 3], None, [3]]), np.array([1.0, -2.0, 0.5, 3.0, 1.5]), np.array([1.0, 2.0, 1.0, 3.0, 1.0])
    # No weight is zero, where the slope isn't defined.
    params = [p + 0.1 for p in init_weights(5, [4, 3], seed=1)]
    loss = lambda: float((w * (y - forward(params, x)[0]) ** 2).sum() / w.sum())
    used, grads = gradients(params, x, y, w)
    assert used.tolist() == [0, 1, 3]
    grads[0] = np.array([grads[0][used.tolist().index(i)] if i in used else np.zeros(4) for i in range(5)])
    for p, g in zip(params, grads):
        for place in np.ndindex(p.shape):
            kept, p[place] = p[place], p[place] + 1e-6
            up, p[place] = loss(), kept - 1e-6
            assert math.isclose((up - loss()) / 2e-6, g[place], rel_tol=1e-4, abs_tol=1e-6)
            p[place] = kept


def test_200_000_values(spark, tmp_path):
    """A category of which nearly every row has a value of its own trains, is stored and scores."""
    rows = spark.range(200_000).select(
        F.col("id").alias("post_id"), (F.col("id") % 2 * 50 + 10.0).alias("part_price_label"),
        F.concat(F.lit("text "), F.col("id").cast("string")).alias("f1"), F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("f2"))
    settings = NetworkSettings(layer_widths=[8], epochs=2, batch_size=50, learning_rate=0.01, rounds=2)
    model = train_price_model(rows, "wide", features=("f1", "f2"), settings=settings)
    assert model.vocab.count() == 200_002 and model.params[0].shape == (200_002, 8)
    model.save(spark, str(tmp_path))
    scored = PriceModel.load(spark, str(tmp_path), "wide").transform(rows)
    error, spread = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("part_price_label"), 2)), F.var_pop("part_price_label")).first()
    assert error < 0.2 * spread
