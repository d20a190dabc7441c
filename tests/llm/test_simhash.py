"""SimHash near-duplicates against all pairs of fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash

from partwise.llm.components import connected_components
from partwise.llm.simhash import close_pairs, gray_rank, near_duplicates

COLUMNS = "doc_id long, text string, source string"


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows):
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)), key=repr)


def found(df):
    return sorted(((r.document.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(df).collect()), key=repr)


def test_equals_all_pairs(spark, corpus):
    text = " ".join(f"w{i}" for i in range(400))
    rows = corpus + [(500 + i, text.replace(f"w{i * 7} ", "other "), "a") for i in range(40)]
    rows += [(None, "word", "a"), (3, corpus[3][1], "b"), (600, "WORD", None), (601, " x y", None)]
    assert found(spark.createDataFrame(rows, COLUMNS).repartition(4)) == slow_components(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    noise = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 40, 60), dtype=np.uint64), axis=0)
    prints = np.unique(np.r_[(centres[:, None] ^ noise).ravel(), rng.integers(0, 2**63, 3000, dtype=np.uint64)])
    prints = prints[np.argsort(gray_rank(prints))]
    pairs = {(int(a), int(b)) for x, y in close_pairs(prints, 3) for a, b in zip(x, y)}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(near, 1)))}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, x) for x in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}
