"""Repeated-passage removal against a scan that looks up every window in a dictionary."""

from __future__ import annotations

import hashlib

import numpy as np

from partwise.llm.suffix_dedup import multikey_sort, remove_repeated_passages, suffix_blocks

COLUMNS = "doc_id long, text string, source string"


def brute_force(rows, length):
    first, out = {}, []
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc, text, *_ in ordered:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            place = (doc is None, doc or 0, i)
            first[raw[i:i + length]] = min(place, first.get(raw[i:i + length], place))
    for doc, text, *_ in ordered:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < (doc is None, doc or 0, i):
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def spark_rows(df):
    return sorted(((r.document.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()), key=repr)


def test_equals_brute_force(spark, corpus):
    df = spark.createDataFrame(corpus, COLUMNS).repartition(5)
    for length in (300, 100, 40):
        assert spark_rows(remove_repeated_passages(df, length)) == brute_force(corpus, length)


def test_null_ids_repeated_rows_and_long_texts(spark, monkeypatch):
    text = "".join(f"{i} and " for i in range(60))
    rows = [(None, text, "a"), (None, text[::-1], "a"), (4, text, "b"), (4, text, "b"), (5, text, "b"), (9, text * 3, None)]
    assert spark_rows(remove_repeated_passages(spark.createDataFrame(rows, COLUMNS))) == brute_force(rows, 100)
    long = [(1, "".join(f"{i * i} " for i in range(250_000)), "a"), (2, "".join(f"{i * i} " for i in range(249_000, 250_100)), "a")]
    assert spark_rows(remove_repeated_passages(spark.createDataFrame(long, COLUMNS))) == brute_force(long, 100)


def test_a_passage_in_most_documents_is_sorted_once_per_block(spark):
    shared = "".join(f"{i}; " for i in range(80))
    rows = [(i, f"{i * i * i} {shared}{i}", "a") for i in range(300)] + [(None, shared, "a"), (7, shared, "b")]
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    assert spark_rows(remove_repeated_passages(df)) == brute_force(rows, 100)
    texts = df.selectExpr("doc_id as order_id", "xxhash64(text) as text_key", "text").where("doc_id is not null")
    blocks = texts.mapInArrow(suffix_blocks(np.array([], np.uint64), 100),
                              "bucket int, runs int, places binary, reach binary, context binary")
    alone = texts.where("order_id = 0").mapInArrow(suffix_blocks(np.array([], np.uint64), 100), blocks.schema)
    sorted_runs, own = (b.where("context is not null").selectExpr("sum(runs)").first()[0] for b in (blocks, alone))
    # Only the few runs at a document's own edges of the passage are left beside the shared ones.
    assert sorted_runs < 3 * own + 301 * 8


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0


def test_multikey_sort_orders_rows_and_measures_prefixes():
    rows = np.random.default_rng(2).integers(0, 3, (400, 21), dtype=np.uint8)
    rows[100:200] = rows[:100]
    order, prefix = multikey_sort(rows)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings)
    for i in range(1, len(strings)):
        common = next((k for k in range(21) if strings[i][k] != strings[i - 1][k]), 21)
        assert prefix[i] == common
