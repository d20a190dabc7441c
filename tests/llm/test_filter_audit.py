"""Filter interactions against applying the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from partwise.llm.filter_audit import audit_filters, failure_counts
from partwise.llm.queries import filter_interactions


def failed(row, rows):
    text = row[1] or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    earlier = any((r[1] or "") == text and r[0] is not None and (row[0] is None or r[0] < row[0]) for r in rows)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}


def slow_audit(rows, labels):
    """Every order applied document by document."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    found, removed_by = {}, {}
    fails = [(row, failed(row, rows)) for row in rows]
    for part in {row[2] or "" for row in rows}:
        own = [(row, f) for row, f in fails if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [row for row, f in left if f[letter]]
                left = [(row, f) for row, f in left if not f[letter]]
                found[part, order, step] = [
                    len(left), len(gone), sum(f[letter] for _, f in own) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for _, f in own),
                    sum(row[0] in good for row in gone), sum(row[0] in toxic for row in gone)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def as_dict(df):
    rows = df.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_equals_filters_applied_in_turn(spark, corpus):
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t, _ in corpus]
    rows += [(200, "SHOUT " * 120, "en"), (201, "a # b", "en"), (202, "SHOUT " * 120, "fr"), (203, None, "de")]
    rows += [(None, "a # b", "en"), (None, "only here", "en"), (None, "only here", "en"), (7, corpus[7][1], "de"), (7, corpus[7][1], "de")]
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 210, 2)] + [(4, 1, 0), (4, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_dict(audit_filters(failure_counts(docs, marked), "ABCDE")) == slow_audit(rows, labels)


def test_registered_job_equals_filters_applied_in_turn(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{odd}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert as_dict(filter_interactions(spark, odd)) == slow_audit(rows, labels)


def test_empty_table_and_number_of_filters(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    counts = failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit_filters(counts, "ABCDE").count() == 0
    with pytest.raises(ValueError):
        audit_filters(counts, "ABCDEFGH")
