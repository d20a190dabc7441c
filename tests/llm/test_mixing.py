"""Source mixing against targets found by repeated resharing, and the bounds each document keeps."""

from __future__ import annotations

import re
from collections import defaultdict

from partwise.llm.mixing import fair_queue, mixed_documents

COLUMNS = "doc_id long, text string, source string"


def resharing(sizes):
    """Targets by taking full sources out until none is above three times its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_and_taken_words(spark, corpus):
    rows = corpus + [(900, "one two", "z"), (901, None, "empty"), (3, corpus[3][1], corpus[3][2]), (None, "a\tb c", "z")]
    df = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = fair_queue(df).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((repr(r.document.doc_id), r["size"]) for r in got) == sorted((repr(d), count(t)) for d, t, _ in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        s = r.document.source
        sizes[s] += r["size"]
        taken[s] += r["size"] * len(r.finish_times)
        largest[s] = max(largest[s], r["size"])
        assert len(r.finish_times) <= 3
    targets = resharing(sizes)
    for r in got:
        assert r.source_size == sizes[r.document.source]
        assert abs(r.target - targets[r.document.source]) < 1e-6
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6
    # One cut through the queue of all sources parts what is taken from what isn't.
    middle = lambda r, time: time - r["size"] / r.weight / 2
    last = max(middle(r, t) for r in got for t in r.finish_times)
    period = lambda r: r.source_size / r.weight
    for r in got:
        if r.finish_times and len(r.finish_times) < 3:
            assert middle(r, r.finish_times[-1] + period(r)) > last - 1e-9
    again = fair_queue(df.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_mix_rows_are_sorted_copies(spark, corpus):
    df = spark.createDataFrame(corpus, COLUMNS)
    mix = mixed_documents(df)
    rows = mix.collect()
    assert mix.columns == df.columns + ["mix_finish"]
    assert [r.mix_finish for r in rows] == sorted(r.mix_finish for r in rows)
    assert len(rows) == sum(len(r.finish_times) for r in fair_queue(df).collect())


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], COLUMNS)).count() == 0
