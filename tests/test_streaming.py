"""Each stream, fed in arrivals with a stop and restart in between, ends equal
to the batch job over all arrived rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from partwise.operators import drawings
from partwise.streaming import incremental as inc


def _arrive(df, folder, i):
    df.write.mode("overwrite").parquet(f"{folder}/part-{i}")


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_po_dedup_keeps_one_row_per_line(spark, tmp_path):
    cols = ["line_id", "memo", "rate", "quantity", "currency"]
    lines = [(1, "STD-BUSHING-12", 2.5, 10, "USD"), (2, None, None, None, None), (3, "x", 0.0, 1, "EUR")]
    src, out, ck = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ck"
    schema = inc.PO_LINES_SCHEMA
    _arrive(spark.createDataFrame(lines[:2] + lines[:1], schema), src, 0)
    inc.po_dedup_stream(spark, f"{src}/*", out, ck)
    # The copy of line 1 arrives again after a restart, next to a new line.
    _arrive(spark.createDataFrame(lines[2:] + lines[:1], schema), src, 1)
    inc.po_dedup_stream(spark, f"{src}/*", out, ck)
    assert _rows(spark.read.parquet(out), cols) == Counter(lines)


def test_attribute_upsert_takes_highest_meta_id(spark, tmp_path):
    schema = inc.POSTMETA_SCHEMA
    first = [(5, 1, "name", "old"), (6, 1, "unit_price", "3"), (9, 2, "name", "n2"), (10, 2, "", "skip")]
    second = [(7, 1, "name", "new"), (4, 2, "name", "older"), (11, 3, None, "skip")]
    src, table, ck = f"{tmp_path}/src", f"{tmp_path}/table", f"{tmp_path}/ck"
    _arrive(spark.createDataFrame(first, schema), src, 0)
    inc.attribute_upsert_stream(spark, f"{src}/*", table, ck)
    _arrive(spark.createDataFrame(second, schema), src, 1)
    inc.attribute_upsert_stream(spark, f"{src}/*", table, ck)
    got = _rows(inc.current_attributes(spark, table), ["post_id", "meta_key", "meta_id", "meta_value"])
    assert got == Counter([(1, "name", 7, "new"), (1, "unit_price", 6, "3"), (2, "name", 9, "n2")])
    compacted = inc.compact_attributes(spark, table, f"{tmp_path}/compacted")
    assert _rows(spark.read.parquet(compacted), ["post_id", "meta_key", "meta_id", "meta_value"]) == got


def test_drawing_stream_equals_batch_flattening(spark, smallest, tmp_path):
    files = spark.read.parquet(f"{smallest}/drawing_files.parquet")
    src, table, ck = f"{tmp_path}/src", f"{tmp_path}/table", f"{tmp_path}/ck"
    # Files of one drawing are split across arrivals, so pages complete late.
    part = F.pmod(F.xxhash64("path"), F.lit(3))
    for i in range(3):
        _arrive(files.where(part == i), src, i)
        inc.drawing_ingest_stream(spark, f"{src}/*", table, ck, buckets=8)
    cols = [c for c, _ in drawings.FLAT_COLUMNS]
    want = _rows(drawings.flatten_drawings(files), cols)
    assert _rows(inc.flat_drawing_table(spark, table), cols) == want
