"""Column helpers on hand-built rows, odd values included, against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from pyspark.sql import functions as F

from partwise.functions import columns as c


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_decode_id_list_formats(spark):
    cases = {
        'a:2:{i:0;s:3:"101";i:1;i:102;}': [101, 102],
        'a:2:{i:1;i:5;i:0;s:1:"6";}': [6, 5],
        "a:0:{}": [],
        "[1, 2]": [1, 2],
        "[3,3]": [3, 3],
        "4,5": [4, 5],
        "7": [7],
        " 8 ": [8],
        "": [],
        "   ": [],
        "1,x,2": [1, 2],
        None: [],
    }
    got = _one(spark, list(cases), c.decode_id_list("v"))
    assert got == list(cases.values())


def test_interval_label_edges(spark):
    values = [None, float("nan"), -1.0, 0.0, 1.0, 3.999, 4.0, 10.5, 11.0, 19.0, 20.0, 1e9]
    got = _one(spark, values, c.interval_label("v", c.PART_COUNT_EDGES), "v double")
    assert got == [None, None, "<1", "<1", "[1-4)", "[1-4)", "[4-11)", "[4-11)", "[11-20)",
                   "[11-20)", ">=20", ">=20"]


def test_exponential_label(spark):
    assert c.exponential_edges(4) == [0, 1, 2, 4, 8]
    got = _one(spark, [0, 1, 3, 8, 100], c.exponential_label("v", 4), "v long")
    assert got == ["[0-1)", "[1-2)", "[2-4)", ">=8", ">=8"]


def test_price_bucket_matches_bisect(spark):
    values = [None, float("nan"), -1.0, 0.0, 0.5, 1.0, 1.49, 1.5, 99.9, 100.0, 1999.0, 2000.0, 5e6]
    values += [i * 7.31 for i in range(400)]
    got = _one(spark, values, c.price_bucket("v"), "v double")
    want = [0 if v is None or math.isnan(v) else bisect.bisect_right(c.PRICE_BUCKET_EDGES, v)
            for v in values]
    assert got == want


def test_country_iso_is_exact(spark):
    got = _one(spark, ["India", "india", "IL", " IL", "Hong Kong", "", None],
               c.country_iso("v"))
    assert got == ["IN", None, "IL", None, "HK", None, None]


def test_parse_day_and_elapsed_days(spark):
    got = _one(spark, ["20200131", "20201332", "0", "", None, "2020013"], c.parse_day("v"))
    assert got == [dt.datetime(2020, 1, 31), None, None, None, None, None]
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2, 10), dt.datetime(2020, 1, 1, 20)),
         (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 3, 23)),
         (None, dt.datetime(2020, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(c.elapsed_days("a", "b")).collect()] == [-1, 2, None]


def test_render_set_and_token_count(spark):
    df = spark.createDataFrame([(["b", "a", "b"], "1,2,3"), ([], ""), (None, None)],
                               "v array<string>, t string")
    rows = df.select(c.render_set("v"), c.token_count("t")).collect()
    assert [tuple(r) for r in rows] == [("[a, b]", 3), ("[]", 1), (None, 0)]


def test_tolerance_bands_are_disjoint(spark):
    values = [None, 0.0, 0.0099, 0.01, 0.05, 0.0999, 0.1, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bands = c.tolerance_bands("v")
    rows = df.select(*[F.coalesce(bands[k], F.lit(False)).alias(k) for k in ("01", "001", "0001")]).collect()
    for v, r in zip(values, rows):
        flags = (r["01"], r["001"], r["0001"])
        if v is None:
            assert flags == (False, False, False)
        else:
            assert flags == (v >= 0.1, 0.01 <= v < 0.1, v < 0.01)


def test_parse_float_set(spark):
    got = _one(spark, ["[1.0, 2.5, 1.0]", "[]", " [3] ", "[1.0, x]", "1.0", None], c.parse_float_set("v"))
    assert got == [[1.0, 2.5], [], [3.0], None, None, None]
