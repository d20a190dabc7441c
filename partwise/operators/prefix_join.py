"""Prefix join: pair each name with every drawing name that starts with it.

A ``startswith`` condition would plan as a nested-loop join.  Instead each
drawing name is cut at the lengths that part names actually have, and the
cuts are equi-joined with the part names, so the join is a hash or
sort-merge join on the prefix text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_matches(names: DataFrame, name_col: str, drawings: DataFrame, drawing_col: str) -> DataFrame:
    """Pairs ``(name, drawing name)`` where the drawing name starts with the name.

    Both sides should hold distinct names; null and empty names match nothing.
    Matching is literal and case-sensitive with no word boundary.  Only the
    two names go through the join: attach other columns to its result.
    """
    keyed = names.where(F.col(name_col) != "").select(F.col(name_col).alias("prefix"))
    # One row, however many names: as many numbers as the longest name has characters, at most.
    lengths = keyed.agg(F.collect_set(F.length("prefix")).alias("lengths"))
    cuts = (drawings.where(F.col(drawing_col).isNotNull()).select(F.col(drawing_col).alias("whole"))
            .join(F.broadcast(lengths))
            .select("whole", F.explode("lengths").alias("length"))
            .where(F.col("length") <= F.length("whole"))
            .select("whole", F.expr("left(whole, length)").alias("prefix")))
    return cuts.join(keyed, "prefix").select(F.col("prefix").alias(name_col), F.col("whole").alias(drawing_col))
