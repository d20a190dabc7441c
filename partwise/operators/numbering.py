"""Places and running counts over the rows of a large table, without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.session import run_dir

#: Spark's row ids hold the partition above this many bits and the row's place in it below.
PLACE_BITS = 33


def _sorted(df: DataFrame, order: tuple[str, ...], into: str) -> DataFrame:
    """The rows sorted over ranges and stored, so that their ids stay as they are however often they are read."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, "sorted")
    placed = df.orderBy(*order).withColumn(into, F.monotonically_increasing_id())
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def _shifted(placed: DataFrame, into: str, place: Column, rows: Column, shift_of) -> DataFrame:
    """``place`` plus what all earlier ranges hold; one number for each range reaches the driver."""
    part = F.shiftright(into, PLACE_BITS)
    starts, total = [], 0
    for number, counted in sorted(placed.groupBy(part).agg(rows).collect()):
        starts.append((number, shift_of(number, total)))
        total += counted
    shifts = placed.sparkSession.createDataFrame(starts, "sorted_part long, shift long")
    columns = [c for c in placed.columns if c != into]
    return placed.withColumn("place_in_part", place).join(F.broadcast(shifts), part == F.col("sorted_part")).select(
        *columns, (F.col("place_in_part") + F.col("shift")).alias(into))


def number_rows(df: DataFrame, *order: str, into: str = "idx") -> DataFrame:
    """Add ``into``: each row's place, from 0, in the order of the columns ``order``.

    Rows that agree in all of ``order`` are numbered in any order.
    """
    return _shifted(_sorted(df, order, into), into, F.col(into), F.count("*"),
                    lambda part, total: total - (part << PLACE_BITS))


def count_before(df: DataFrame, counted: str, *order: str, into: str = "before") -> DataFrame:
    """Add ``into``: how many rows for which the boolean column ``counted`` holds come earlier in ``order``."""
    one = F.when(F.col(counted), 1).otherwise(0)
    earlier = Window.partitionBy(F.shiftright(into, PLACE_BITS)).orderBy(into).rowsBetween(Window.unboundedPreceding, -1)
    return _shifted(_sorted(df, order, into), into, F.coalesce(F.sum(one).over(earlier), F.lit(0)), F.sum(one),
                    lambda part, total: total)
