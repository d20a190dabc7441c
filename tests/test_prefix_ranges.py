"""Ranges of drawings that start with a name, and aggregates over them, against plain loops."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from partwise.operators.numbering import count_before, number_rows
from partwise.operators.prefix_ranges import prefix_ranges, range_aggregates, range_blocks

NAMES = ["P1", "P12", "p1", "AB-100", "", None, "  ", "Z", "no match", "ü", "A", "￿", "P1\U0010ffff"]


def test_rows_are_numbered_in_order(spark):
    rows = [(w, i) for i, w in enumerate("the quick brown fox jumps over the lazy dog".split() * 40)]
    df = spark.createDataFrame(rows, "word string, i int").repartition(7)
    got = sorted(number_rows(df, "word", "i", into="n").collect(), key=lambda r: r.n)
    assert [tuple(r) for r in got] == [(*r, n) for n, r in enumerate(sorted(rows))]
    before = count_before(df.withColumn("even", F.col("i") % 2 == 0), "even", "word", "i")
    evens, expected = 0, {}
    for word, i in sorted(rows):
        expected[i] = evens
        evens += i % 2 == 0
    assert {r.i: r.before for r in before.collect()} == expected
    assert number_rows(df.where("false"), "word").count() == 0


def test_blocks_fill_ranges(spark):
    rng = random.Random(1)
    ranges = [(a, b) for a, b in (sorted(rng.choices(range(5000), k=2)) for _ in range(300))] + [(0, 5000), (0, 4096), (16, 32)]
    df = spark.createDataFrame(ranges, "low long, high long").select("low", "high", range_blocks("low", "high", 4).alias("blocks"))
    for r in df.collect():
        places = [p for level, block in r.blocks for p in range(block << 4 * level, block + 1 << 4 * level)]
        assert sorted(places) == list(range(r.low, r.high)) and len(r.blocks) <= 30 * 4


def test_aggregates_equal_loops(spark):
    rng = random.Random(2)
    drawings = {p + rng.choice(["", "-x", "3", "ü"]) + str(rng.randrange(90)): rng.random() for p in ("P1", "P12", "AB-100", "Z", "ü", "p") for _ in range(80)}
    drawings |= {"P1": 2.0, "Z": 3.0, "": 4.0, "￿1": 5.0, "P1\U0010ffff": 6.0}
    table = spark.createDataFrame(list(drawings.items()), "name string, value double").repartition(5)
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    places, ranges = prefix_ranges(names, table)
    found = range_aggregates(ranges, table.join(places, "name"), len(drawings),
                             {"n": F.count("*"), "top": F.max("value")}, {"n": F.sum("n"), "top": F.max("top")})
    expected = {n: [v for d, v in drawings.items() if d.startswith(n)] for n in NAMES if n}
    assert {r.name: (r.n, r.top) for r in found.collect()} == {n: (len(v), max(v)) for n, v in expected.items() if v}
