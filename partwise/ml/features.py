"""Model inputs: label/feature selection, a repeatable split, vocabulary and encoding."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.numbering import number_rows

DEFAULT_FEATURES = ("average_tolerance_01_bucketed", "average_tolerance_001_bucketed",
                    "average_tolerance_0001_bucketed")
#: Features that may be added to the default ones.
OPTIONAL_FEATURES = ("max_enclosing_cuboid_volume_bucketed", "average_number_of_nominal_sizes_bucketed",
                     "first_material_category_level_1_set", "first_material_category_level_2_set",
                     "quantity_bucket", "machining_process")
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def select_label_features(training: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                          target: str = "unit_price") -> DataFrame:
    """Key, label and the configured categorical features, copied unchanged."""
    return training.select("post_id", F.col(target).cast("double").alias("part_price_label"),
                           *features)


def split_hash(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """A 60-bit ordering hash of ``seed:key`` (md5 agrees across engines)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 15),
                  16, 10).cast("bigint")


def row_at(df: DataFrame, k: int, max_collect: int = 50_000) -> tuple[int, int] | None:
    """The (hash, key) of the k-th row (1-based) in (hash, key) order, without a global sort.

    Rounds of 4096-bucket histograms over the hash narrow the range until
    the bucket holding the k-th row is small enough to read; only bucket
    counts and that last bucket (at most ``max_collect`` pairs) reach the
    driver.
    """
    if k <= 0:
        return None
    lo, width, size = 0, 1 << 60, None
    while True:
        window = df.where((F.col("h") >= lo) & (F.col("h") < lo + width))
        if width > 4096 and (size is None or size > max_collect):
            step = -(-width // 4096)
            hist = sorted(window.groupBy(F.expr(f"(h - {lo}) div {step}").alias("b")).count()
                          .collect(), key=lambda r: r["b"])
            seen = 0
            for r in hist:
                if seen + r["count"] >= k:
                    k -= seen
                    lo, width, size = lo + r["b"] * step, step, r["count"]
                    break
                seen += r["count"]
            else:
                return None
            continue
        picked = sorted((r["h"], r["post_id"]) for r in window.select("h", "post_id").collect())
        return picked[k - 1] if k <= len(picked) else None


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                     key: str = "post_id") -> DataFrame:
    """The input rows with a ``split`` column: exactly ceil(test_fraction * n) rows are 'test'.

    Membership depends only on the key and the seed: rows are ordered by an
    md5 hash of ``seed:key`` (ties by key) and the first ceil(0.2 n) are
    'test'.  The hashed input is checkpointed once, so counting, finding the
    cut and labelling all read the same rows without recomputing the input.
    """
    hashed = df.withColumn("__h", split_hash(key, seed)).checkpoint(eager=True)
    n = hashed.count()
    k = math.ceil(round(test_fraction * n, 9))
    cut = row_at(hashed.select(F.col("__h").alias("h"), F.col(key).alias("post_id")), k)
    if cut is None:
        split = F.lit("train")
    else:
        ch, ck = cut
        is_test = (F.col("__h") < ch) | ((F.col("__h") == ch) & (F.col(key) <= ck))
        split = F.when(is_test, "test").otherwise("train")
    return hashed.select(*df.columns, split.alias("split"))


def category_vocabulary(train_rows: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Distinct non-null training values per feature: ``feature``, ``value``, ``input_name`` and ``idx``.

    ``idx`` counts from 0 by the feature's position, then by value in code-point order.
    The vocabulary may hold any number of values: it is numbered by ranges and stored.
    """
    stacked = F.array(*[F.struct(F.lit(pos).alias("pos"), F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                        for pos, f in enumerate(features)])
    distinct = train_rows.select(F.inline(stacked)).where(F.col("value").isNotNull()).distinct()
    return number_rows(distinct, "pos", "value").select(
        "feature", "value", F.concat_ws("_", "feature", "value").alias("input_name"), F.col("idx").cast("int").alias("idx"))


def vocabulary_frame(spark: SparkSession, vocab: list[tuple[str, str, str, int]]) -> DataFrame:
    return spark.createDataFrame(vocab, "feature string, value string, input_name string, idx int")


def with_active_indexes(rows: DataFrame, vocab: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``active``, the sorted ``array<int>`` of the vocabulary indexes whose (feature, value) a row holds.

    Also adds their names, ``active_inputs``.  ``values`` gives each feature's column, in the vocabulary's order.  The vocabulary is joined once for each
    feature; Spark broadcasts it as long as it is small.
    """
    out, found, names = rows, [], []
    for k, (feature, value) in enumerate(values.items()):
        own = vocab.where(F.col("feature") == feature).select(F.col("value").alias(f"_value_{k}"), F.col("idx").alias(f"_idx_{k}"),
                                                           F.col("input_name").alias(f"_name_{k}"))
        out = out.join(own, value.cast("string") == F.col(f"_value_{k}"), "left")
        found.append(F.col(f"_idx_{k}"))
        names.append(F.col(f"_name_{k}"))
    return out.select(*rows.columns, F.array_sort(F.array_compact(F.array(*found).cast("array<int>"))).alias("active"),
                      F.array_compact(F.array(*names).cast("array<string>")).alias("active_inputs"))


def held_features(rows: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """The columns of those of the ``features`` that the rows have."""
    return {f: F.col(f) for f in features if f in rows.columns}


def encode_features(rows: DataFrame, vocab: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """``post_id`` and its sorted active input indexes; unseen values add nothing."""
    return with_active_indexes(rows, vocab, held_features(rows, features)).select("post_id", "active")
