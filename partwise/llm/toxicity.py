"""Severity of toxic language by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.licenses import WORD_BYTES

#: Labelled documents to fit on, and features to keep.
SAMPLE, FEATURES = 20_000, 4096
#: Bytes of a longer word that make its stem; a stem ends in a hyphen.
STEM = 5


class SeverityModel(NamedTuple):
    """One weight per feature, shared by all thresholds between neighbouring grades."""

    weights: dict[bytes, float]
    thresholds: list[float]


def features(text: str | None) -> tuple[Counter, int]:
    """How often each word and stem occurs, and the number of words."""
    words = Counter((text or "").encode().translate(WORD_BYTES).split())
    total = sum(words.values())
    for word, count in list(words.items()):
        if len(word) > STEM:
            words[word[:STEM] + b"-"] += count
    return words, total


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, by label, summed over the task's documents."""
    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            seen[toxic].update(features(text)[0].keys())
    names = list(seen[0] | seen[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.binary()), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (0, 1))],
        ["feature", "clean", "toxic"])


def fit(grade: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int, steps: int = 400,
        penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that make the grades likeliest, by gradient steps (Adam).

    The chance of at least grade k is the logistic function of the score less threshold k.
    ``rows`` and ``columns`` name the features present.
    """
    levels = int(grade.max())
    share = np.array([(grade >= k).mean() for k in range(1, levels + 1)])
    first = np.log((1 - share) / share)
    # Thresholds are a start and positive gaps, which keeps them in order.
    free = np.r_[np.zeros(size), first[0], np.log(np.maximum(np.diff(first), 1e-2))]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        gaps = np.exp(free[size + 1:])
        edges = np.r_[-np.inf, free[size] + np.r_[0, np.cumsum(gaps)], np.inf]
        score = np.bincount(rows, free[columns], minlength=len(grade))
        low, high = (1 / (1 + np.exp(np.clip(score - edges[grade + k], -500, 500))) for k in (0, 1))
        chance = np.maximum(high - low, 1e-12)
        slope = -(high + low - 1) / len(grade)
        by_edge = np.bincount(grade + 1, high * (1 - high) / chance, levels + 2) - \
            np.bincount(grade, low * (1 - low) / chance, levels + 2)
        by_edge = -by_edge[1:-1] / len(grade)
        gradient = np.r_[np.bincount(columns, slope[rows], size) + penalty * free[:size],
                         by_edge.sum(), np.cumsum(by_edge[::-1])[::-1][1:] * gaps]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        free -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return free[:size], free[size] + np.r_[0, np.cumsum(np.exp(free[size + 1:]))]


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels say toxic (1) or not (0).  Toxic documents are graded 1 to 3 by thirds of the share of
    their words that mark toxic documents; others have grade 0.  Null labels are ignored and a
    document labelled twice is toxic if either says so.  Without both kinds of document the model
    has no features and every severity is 0.
    """
    chosen = labels.where(labels[label_column].isin(0, 1) & labels[id_column].isNotNull()) \
        .groupBy(labels[id_column].alias("id")).agg(F.max(label_column).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")) \
        .join(F.broadcast(chosen), "id").select("text", "toxic")
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return SeverityModel({}, [math.inf])
    counts = texts.mapInArrow(count_features, "feature binary, clean long, toxic long") \
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = F.col("clean") / totals[0], F.col("toxic") / totals[1]
    spread = (F.col("clean") + F.col("toxic") + 1) / sum(totals.values())
    marked = counts.withColumn("mark", (toxic - clean) / F.sqrt(spread)) \
        .orderBy(F.abs("mark").desc(), "feature").limit(FEATURES).collect()
    place = {bytes(r.feature): i for i, r in enumerate(marked)}
    marks = {bytes(r.feature) for r in marked if r.toxic / totals[1] > 10 * r.clean / totals[0]}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                found, total = features(text)
                out.append(([place[f] for f in found if f in place], sum(n for f, n in found.items() if f in marks) / max(total, 1)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([x[0] for x in out], pa.list_(pa.int32())),
                                              pa.array([x[1] for x in out], pa.float64())], ["toxic", "present", "density"])

    data = texts.mapInArrow(present, "toxic int, present array<int>, density double").toPandas()
    is_toxic, density = data["toxic"].to_numpy() == 1, data["density"].to_numpy()
    thirds = np.quantile(density[is_toxic], [1 / 3, 2 / 3])
    grade = np.where(is_toxic, 1 + np.searchsorted(np.unique(thirds), density), 0)
    grade = np.unique(grade, return_inverse=True)[1]
    sizes = data["present"].map(len).to_numpy()
    columns = np.concatenate([np.asarray(x, dtype=np.int64) for x in data["present"]])
    weights, thresholds = fit(grade, np.repeat(np.arange(len(data)), sizes), columns, len(place))
    return SeverityModel({f: float(weights[i]) for f, i in place.items()}, [float(t) for t in thresholds])


def severity_task(model: SeverityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights
        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                words = set((text or "").encode().translate(WORD_BYTES).split())
                words |= {w[:STEM] + b"-" for w in words if len(w) > STEM}
                scores.append(sum(sorted(weights[w] for w in words & weights.keys())))
            chances = [1 / (1 + np.exp(np.maximum(t - np.array(scores), -700))) for t in model.thresholds]
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array(np.sum(chances, axis=0)), pa.array(chances[0])],
                ["document", "severity", "toxic_chance"])

    return score


def grade_documents(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """Expected severity (0 to 3) of every document and its chance of being toxic at all.

    Returns ``document`` (a struct of the input's columns), ``severity`` and ``toxic_chance``.  A null
    or empty text has no features and gets the model's lowest evidence.  Whole texts are read.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs[text_column].alias("text"))
    schema = rows.select("document", F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic_chance")).schema
    return rows.mapInArrow(severity_task(model), schema)
