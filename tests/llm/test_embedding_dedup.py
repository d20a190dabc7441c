"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from partwise.llm.embedding_dedup import CoverTree, distances, near_duplicate_vectors
from partwise.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def slow_links(rows, threshold=0.93):
    """Every pair of rows compared; groups merged link by link."""
    sound = [r[1] is not None and len(r[1]) > 0 and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    units = [np.float32(r[1]).astype(float) / np.linalg.norm(np.float32(r[1]).astype(float)) if ok else None for r, ok in zip(rows, sound)]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            linked = (sound[i] and sound[j] and a[2] is not None and a[2] == b[2] and len(a[1]) == len(b[1])
                      and units[i] @ units[j] >= threshold)
            if linked:
                links[i] += 1
                links[j] += 1
            if (linked or a[0] is not None and a[0] == b[0]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], n, first[g], r[0] == first[g]) for r, n, g in zip(rows, links, group)), key=repr)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def clustered():
    """Tight and loose clusters of 12 dimensions, chains, copies and odd rows."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(14, 12))
    spread = np.r_[np.full(4, .02), np.full(5, .25), np.full(5, .6)]
    rows = [(int(i), (centres[i % 14] + rng.normal(size=12) * spread[i % 14]).tolist(), int(i % 3 > 0)) for i in rng.permutation(600)]
    rows += [(1000 + i, [float(np.cos(i / 4)), float(np.sin(i / 4))], 1) for i in range(12)]
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(50)] + [(2100, [2 * x for x in rows[5][1]], rows[5][2])]
    nan, inf = float("nan"), float("inf")
    return rows + [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 12, 1), (3003, [nan] * 12, 1), (3004, [inf] + [1.0] * 11, 1),
                   (3005, [None] + [1.0] * 11, 1), (3006, rows[5][1], None), (3007, rows[5][1], 9), (None, [1.0, 5.0], 7), (None, [1.0, 5.0], 7)]


@pytest.mark.parametrize("cell_rows, block_rows", [(4096, 4096), (40, 4096), (150, 30), (10**9, 50)])
def test_equals_all_pairs(spark, clustered, cell_rows, block_rows):
    df = spark.createDataFrame(clustered, SCHEMA).repartition(3)
    assert found(near_duplicate_vectors(df, cell_rows=cell_rows, block_rows=block_rows)) == slow_links(clustered)


def test_registered_job_equals_all_pairs(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert found(near_duplicate_embeddings(spark, odd)) == slow_links(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_balls_cover_what_lies_below(clustered):
    vectors = np.array([v for _, v, _ in clustered[:600]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = CoverTree(vectors)
    assert sorted(tree.order) == list(range(600)) and len(tree.centre) > 50
    for node, below in enumerate(tree.children):
        members = tree.order[tree.start[node]:tree.stop[node]]
        assert tree.centre[node] in members
        assert (distances(vectors[members], vectors[tree.centre[node]][None]) <= tree.radius[node] + 1e-9).all()
        if len(below):
            assert tree.centre[below[0]] == tree.centre[node]
            assert sum(tree.stop[below] - tree.start[below]) == len(members)
