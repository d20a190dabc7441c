"""Aggregates over all drawings that start with a name, at a cost that doesn't grow with their number.

Sorted by name, the drawings that start with a part's name lie side by side, so each part name
stands for one range of places.  Aggregates are kept for every aligned block of 1, 16, 256, ... places,
and a range is put together from the few largest blocks that fill it: a two-letter name that
a third of all drawings start with needs some dozen blocks, not one row for each drawing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.operators.numbering import count_before

#: Blocks of one size in a block of the next, as a power of two.
BLOCK_BITS = 4


def prefix_ranges(names: DataFrame, drawings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Places of the distinct ``drawings`` in name order, and each name's range among them.

    Returns (``name``, ``place``) and (``name``, ``low``, ``high``): the drawings at places from ``low``, below
    ``high``, start with the name.  Both sides have a column ``name``; null and empty names of ``names`` and
    names that no drawing starts with have no range.  Order and match are by UTF-8 bytes.
    """
    text = F.col("name").cast("binary")
    drawn = drawings.where(F.col("name").isNotNull()).select("name", text.alias("key"), F.lit(True).alias("is_drawing"), F.lit(0).alias("end"))
    # No UTF-8 text holds the byte FF, so it follows whatever may stand after the name.
    ends = F.array(F.struct(text.alias("key"), F.lit(False).alias("is_drawing"), F.lit(0).alias("end")),
                   F.struct(F.concat(text, F.lit(b"\xff")).alias("key"), F.lit(False).alias("is_drawing"), F.lit(1).alias("end")))
    probes = names.where(F.col("name") != "").select("name", F.inline(ends))
    # False sorts before true: a name's start comes before a drawing of just that name.
    placed = count_before(drawn.unionByName(probes), "is_drawing", "key", "is_drawing", into="place").drop("key")
    ranges = placed.where(~F.col("is_drawing")).groupBy("name").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    return placed.where("is_drawing").select("name", "place"), ranges.where("low < high")


def _places(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))


def range_blocks(low: str, high: str, levels: int) -> Column:
    """The fewest blocks that fill the places from ``low``, below ``high``: an array of (level, block)."""
    def inner(level: int) -> tuple[Column, Column]:
        size = 1 << BLOCK_BITS * level
        return F.shiftright(F.col(low) + (size - 1), BLOCK_BITS * level), F.shiftright(high, BLOCK_BITS * level)

    found = []
    for level in range(levels):
        start, stop = inner(level)
        blocks = _places(start, stop)
        if level + 1 < levels:
            above, until = (F.shiftleft(c, BLOCK_BITS) for c in inner(level + 1))
            blocks = F.when(above < until, F.concat(_places(start, above), _places(until, stop))).otherwise(blocks)
        found.append(F.arrays_zip(F.array_repeat(F.lit(level), F.size(blocks)).alias("level"), blocks.alias("block")))
    return F.flatten(F.array(*found))


def range_aggregates(ranges: DataFrame, placed: DataFrame, count: int, parts: dict[str, Column],
                     merged: dict[str, Column]) -> DataFrame:
    """Per row of ``ranges`` (``name``, ``low``, ``high``), aggregates over the rows of ``placed`` in its range.

    ``parts`` names aggregates over columns of ``placed``, among them ``place``; ``merged`` names aggregates
    that put the parts of several blocks together.  ``placed`` has at most ``count`` rows, one to a place.
    """
    levels = max(1, -(-max(count - 1, 1).bit_length() // BLOCK_BITS))
    sizes = F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("place", BLOCK_BITS * level).alias("block"))
                      for level in range(levels)])
    blocks = placed.select("*", F.inline(sizes)).groupBy("level", "block").agg(*[c.alias(n) for n, c in parts.items()])
    wanted = ranges.select("name", F.inline(range_blocks("low", "high", levels)))
    return wanted.join(blocks, ["level", "block"]).groupBy("name").agg(*[c.alias(n) for n, c in merged.items()])
