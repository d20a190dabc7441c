"""Divergence of sources against direct sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from partwise.llm import source_divergence as sd
from partwise.llm.queries import source_divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def slow_divergence(rows, min_docs=10, top_terms=10):
    """Every term of every pair of sources, one by one."""
    counts, docs = {}, {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text)]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum(sources.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // total for t in kept}

        q = shares(whole)
        p = {s: shares(own) for s, own in sources.items()}
        price = lambda x, y: (x - y) ** 2 // (x + y)
        for s, own in sources.items():
            pairs = [(-sum(price(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-price(p[s][t], q[t]), t.encode()) for t in kept if own[t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_registered_job_equals_direct_sums(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").collect()
    assert sorted(map(tuple, source_divergences(spark, odd).collect())) == slow_divergence(map(tuple, rows))


@pytest.mark.parametrize("segment, sources", [(4, 3), (4096, 256)])
def test_segments_and_blocks_of_any_size(spark, corpus, segment, sources):
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "ü", "", None, "z", "c d"]), t) for _, t, _ in corpus]
    rows += [("xx", "alone", None), ("yy", "a", "one Word"), ("yy", "b", "ÉTÉ été"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    found = sd.source_divergence(docs, min_docs=2, top_terms=3, segment=segment, block=sources)
    assert sorted(map(tuple, found.collect())) == slow_divergence(rows, 2, 3)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_equal_subtrees_are_shared():
    counts = np.array([[1, 2, 0, 0, 0, 0, 0, 0], [1, 2, 0, 0, 1, 2, 0, 0]])
    values, levels, roots = sd.consed_trees(counts)
    assert values.tolist() == [0, 1, 2] and [len(left) for left, _ in levels] == [2, 2, 2] and roots[0] != roots[1]
