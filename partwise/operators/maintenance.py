"""Table maintenance: key-based appends, deletes, one-hot columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_key_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not yet in the target (all of them, repeats within the batch too).

    Keys compare null-safely, so a null key already appended is not appended
    again on a rerun.  The target's keys are reduced to distinct values
    before the anti-join's shuffle.
    """
    seen = target.select(*[F.col(k).alias(f"__seen_{k}") for k in keys]).distinct()
    cond = [F.col(k).eqNullSafe(F.col(f"__seen_{k}")) for k in keys]
    return batch.join(seen, cond, "left_anti")


def append_new_keys(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str]) -> int:
    """Append the new-key rows to the stored target in place; never updates existing rows.

    The job's file commit is atomic, and the anti-join reads the target as it
    stands, so rerunning after a stop or a success appends nothing twice.
    Returns the number of appended rows.
    """
    target = spark.read.parquet(target_path)
    fresh = new_key_rows(batch.select(*target.columns), target, keys)
    staged = fresh.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(target_path)
    return n


def delete_where(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column is null or differs from ``value``; all columns unchanged."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def one_hot_columns(df: DataFrame, column: str, prefix: str | None = None,
                    values: Sequence | None = None) -> DataFrame:
    """One boolean column per distinct non-null value (``<prefix>_<value>`` or the bare value).

    ``values`` fixes the columns; by default they are the column's distinct
    values, found by one aggregation.  Null rows are false everywhere.  Values colliding with existing column names get a
    ``_value`` suffix.
    """
    if values is None:
        values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    taken = {c.lower() for c in df.columns}
    cols = []
    for v in sorted(values, key=lambda s: str(s).encode("utf-8")):
        name = f"{prefix}_{v}" if prefix else str(v)
        while name.lower() in taken:
            name = f"{name}_value"
        taken.add(name.lower())
        cols.append(F.coalesce(F.col(column) == F.lit(v), F.lit(False)).alias(name))
    return df.select("*", *cols)
