"""Exact near-duplicates among embeddings, found by walking two cover trees at once.

A cover tree holds vectors in nested balls: each level halves the radius, and a ball's centre is also the
centre of one of the balls inside it.  Two balls whose centres lie further apart than both radii and
the threshold together hold no close pair, so all they contain is skipped; two balls that lie
close enough hold only close pairs, which are counted without a look at their vectors.

On the cluster, vectors are dealt to the nearest of a bounded number of sampled centres with their
label, and a vector visits a neighbouring cell only if that cell's radius lets it have a close
vector there.  Cells of any size are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.components import connected_components
from partwise.llm.storage import stored

#: Most sampled centres of all labels together, which every task gets.
MAX_CELLS = 4096
#: Vectors in a leaf, candidates for new centres judged together, and distances held at once.
LEAF, CANDIDATES, HELD = 32, 64, 1 << 21
#: Allowance for rounding in distances; cosines decide within it.
SLACK = 1e-6
#: Stands for vectors without an id: larger than any id.
NO_ID = 1 << 62


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


class CoverTree:
    """Nested balls over unit vectors.

    Node k covers ``order[start[k]:stop[k]]`` within ``radius[k]`` of ``centre[k]``; ``children[k]`` is empty for a leaf.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order, none = vectors, np.arange(len(vectors)), np.zeros(0, dtype=int)
        levels = [(np.array([0]), distances(vectors, vectors[:1]).max(axis=0), np.array([0]), np.array([len(vectors)]))]
        self.children, waiting = [none], [(0, 2.0, *(column[0] for column in levels[0]))]
        while waiting:
            node, cover, centre, radius, start, stop = waiting.pop()
            if stop - start > LEAF and radius > SLACK:
                while cover >= radius:
                    cover /= 2
                levels.append(self._split(centre, start, stop, cover))
                self.children[node] = len(self.children) + np.arange(len(levels[-1][0]))
                self.children += [none] * len(levels[-1][0])
                large = np.flatnonzero(levels[-1][3] - levels[-1][2] > LEAF)
                waiting += zip(self.children[node][large], [cover] * len(large), *(column[large] for column in levels[-1]))
        self.centre, self.radius, self.start, self.stop = map(np.concatenate, zip(*levels))
        self.leaf = np.array([not len(below) for below in self.children])

    def _split(self, centre: int, start: int, stop: int, cover: float) -> tuple[np.ndarray, ...]:
        """Balls of radius ``cover`` around ``centre`` and around others that no ball holds yet."""
        left, candidates, balls = self.order[start:stop].copy(), np.array([centre]), []
        while len(left):
            near, free, picked = distances(self.vectors[candidates], self.vectors[candidates]) <= cover, np.ones(len(candidates), dtype=bool), []
            while free.any():
                picked.append(free.argmax())
                free &= ~near[picked[-1]]
                free[picked[-1]] = False
            centres = candidates[picked]
            dots = self.vectors[left] @ self.vectors[centres].T
            own = dots.argmax(axis=1)
            far = np.sqrt(np.maximum(0, 2 - 2 * dots[np.arange(len(left)), own]))
            # A centre belongs to its own ball, whatever rounding says.
            held = np.flatnonzero((far <= cover) | np.isin(left, centres))
            held = held[np.argsort(own[held], kind="stable")]
            cuts = np.searchsorted(own[held], np.arange(len(centres)))
            balls.append((centres, np.maximum.reduceat(far[held], cuts), start + cuts))
            self.order[start:start + len(held)] = left[held]
            start += len(held)
            left = np.delete(left, held)
            candidates = left[:CANDIDATES]
        centres, radius, starts = map(np.concatenate, zip(*balls))
        return centres, radius, starts, np.r_[starts[1:], stop]


class Groups:
    """Things joined by links; each group is known by its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def top(self, x: np.ndarray) -> np.ndarray:
        while (self.parent[x] != x).any():
            x = self.parent[x]
        return x

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.top(a), self.top(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, b, a)


class Side:
    """One of the trees of a walk: the weight of its vectors and what each has been linked with."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, offset: int):
        self.tree, self.weights, self.offset = CoverTree(vectors), weights, offset
        self.up_to = np.r_[0, np.cumsum(weights[self.tree.order])]
        self.found, self.change = np.zeros(len(vectors), dtype=np.int64), np.zeros(len(vectors) + 1, dtype=np.int64)
        self.joined = np.zeros(len(self.tree.centre), dtype=bool)

    def below(self, node: int) -> np.ndarray:
        return self.tree.children[node] if len(self.tree.children[node]) else np.array([node])

    def members(self, node: int) -> np.ndarray:
        return self.tree.order[self.tree.start[node]:self.tree.stop[node]]

    def weight(self, nodes: np.ndarray) -> np.ndarray:
        return self.up_to[self.tree.stop[nodes]] - self.up_to[self.tree.start[nodes]]

    def add(self, nodes: np.ndarray, weights: np.ndarray) -> None:
        """All vectors below each of ``nodes`` are linked with vectors of so much weight."""
        np.add.at(self.change, self.tree.start[nodes], weights)
        np.add.at(self.change, self.tree.stop[nodes], -weights)

    def linked(self) -> np.ndarray:
        """Per vector, the weight of all it is linked with."""
        total = self.found.copy()
        total[self.tree.order] += np.cumsum(self.change[:-1])
        return total


def link_leaves(a: Side, b: Side, groups: Groups, threshold: float, x: int, ys: np.ndarray) -> None:
    """Compare the vectors of leaf ``x`` of ``a`` with those of the leaves ``ys`` of ``b``."""
    left, sizes = a.members(x), b.tree.stop[ys] - b.tree.start[ys]
    right = b.tree.order[np.arange(sizes.sum()) + np.repeat(b.tree.start[ys] - np.cumsum(sizes) + sizes, sizes)]
    for rows in np.array_split(left, -(-len(left) * len(right) // HELD)):
        close = a.tree.vectors[rows] @ b.tree.vectors[right].T >= threshold
        if close.any():
            a.found[rows] += close @ b.weights[right]
            if a is not b:
                b.found[right] += a.weights[rows] @ close
            i, j = np.nonzero(close)
            groups.join(rows[i] + a.offset, right[j] + b.offset)


def link_blocks(a: Side, b: Side, groups: Groups, threshold: float) -> None:
    """Find every pair of a vector of ``a`` and one of ``b`` whose cosine is ``threshold`` or more.

    ``b`` may be ``a`` itself; each pair is then met from both ends, and every vector meets itself.
    """
    reach, waiting = np.sqrt(2 - 2 * threshold), [(0, 0)]
    if a.tree.leaf[0] and b.tree.leaf[0]:
        link_leaves(a, b, groups, threshold, 0, np.array([0]))
        return
    while waiting:
        x, y = waiting.pop()
        left, right = a.below(x), b.below(y)
        left = left[np.argsort(a.tree.radius[left])]
        for rows in np.array_split(left, -(-len(left) * len(right) // HELD)):
            # Far pairs go by the largest radius of these rows, before each pair's own radii are looked at.
            most = reach + SLACK + a.tree.radius[rows[-1]] + b.tree.radius[right]
            dots = a.tree.vectors[a.tree.centre[rows]] @ b.tree.vectors[b.tree.centre[right]].T
            i, j = np.nonzero(dots >= 1 - np.minimum(most, 2) ** 2 / 2 - SLACK)
            apart, i, j = np.sqrt(np.maximum(0, 2 - 2 * dots[i, j])), rows[i], right[j]
            balls = a.tree.radius[i] + b.tree.radius[j]
            whole, leaves = apart + balls <= reach - SLACK, a.tree.leaf[i] & b.tree.leaf[j]
            open_ = ~whole & (apart - balls <= reach + SLACK)
            waiting += zip(i[open_ & ~leaves], j[open_ & ~leaves])
            xs, ys = i[open_ & leaves], j[open_ & leaves]
            cuts = np.flatnonzero(np.diff(xs)) + 1
            for first, some in zip(np.r_[0, cuts], np.split(ys, cuts)):
                if len(some):
                    link_leaves(a, b, groups, threshold, xs[first], some)
            i, j = i[whole], j[whole]
            a.add(i, b.weight(j))
            if a is not b:
                b.add(j, a.weight(i))
            groups.join(a.tree.centre[i] + a.offset, b.tree.centre[j] + b.offset)
            for side, nodes in ((a, i), (b, j)):
                # Every vector of either ball is linked with the other's centre.
                for node in np.unique(nodes[~side.joined[nodes]]):
                    side.joined[node] = True
                    members = side.members(node) + side.offset
                    groups.join(members, np.full(len(members), side.tree.centre[node] + side.offset))


def compared_blocks(threshold: float) -> Callable:
    """A task that links the vectors of one block of a cell with those of another, or among themselves."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key[-2:])
        block = table["block"].to_numpy()
        table = table.take(np.r_[np.flatnonzero(block == first), np.flatnonzero(block == second) if first != second else []].astype(int))
        split = int((block == first).sum())
        vectors, weights = unit_rows(table["vector"].combine_chunks()), table["copies"].to_numpy()
        groups, linked = Groups(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        if first == second:
            one = Side(vectors, weights, 0)
            link_blocks(one, one, groups, threshold)
            linked = one.linked() - weights
        elif 0 < split < len(vectors):
            a, b = Side(vectors[:split], weights[:split], 0), Side(vectors[split:], weights[split:], split)
            link_blocks(a, b, groups, threshold)
            linked = np.r_[a.linked(), b.linked()]
        some = np.flatnonzero(linked)
        node, top = table["node"].to_numpy(), groups.top(np.arange(len(vectors)))
        return pa.table({"key_a": table["key_a"].take(some), "key_b": table["key_b"].take(some), "links": linked[some],
                         "a": node[some], "b": node[top[some]]})

    return run


class Cells:
    """Sampled centres of each kind of vector: those that share a label and a length."""

    def __init__(self, centres: list[tuple]):
        """``centres`` holds (label, length, vector) of each."""
        self.numbers: dict[tuple, np.ndarray] = {}
        for number, (label, size, _) in enumerate(centres):
            self.numbers[label, size] = np.append(self.numbers.get((label, size), np.zeros(0, dtype=int)), number)
        self.units = {kind: unit_rows(pa.array([centres[i][2] for i in own])) for kind, own in self.numbers.items()}

    def home(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of the batch, the numbers of their kind's centres, the distances to them, and the nearest one's place."""
        kinds = list(zip(batch["label"].to_pylist(), batch["length"].to_pylist()))
        for kind in set(kinds) & set(self.units):
            rows = np.array([i for i, k in enumerate(kinds) if k == kind])
            for some in np.array_split(rows, -(-len(rows) * len(self.units[kind]) // HELD)):
                far = distances(unit_rows(batch["vector"].take(pa.array(some))), self.units[kind])
                yield some, self.numbers[kind], far, far.argmin(axis=1)

    def radii(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How far each cell's own vectors lie from its centre."""
        for batch in batches:
            for _, numbers, far, own in self.home(batch):
                yield pa.RecordBatch.from_pydict({"cell": numbers[own], "far": far[np.arange(len(own)), own]})

    def visits(self, radius: np.ndarray, reach: float) -> Callable:
        """A task that adds each vector's own cell (-1 without centres) and the later cells that may hold a close vector."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, visited = np.full(len(batch), -1), [[]] * len(batch)
                for rows, numbers, far, own in self.home(batch):
                    cell[rows] = numbers[own]
                    near = (far <= radius[numbers] + reach + SLACK) & (numbers > numbers[own][:, None])
                    for i in np.flatnonzero(near.any(axis=1)):
                        visited[rows[i]] = numbers[near[i]].tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(visited, pa.list_(pa.int64()))],
                                                 [*batch.schema.names, "cell", "visited"])

        return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label", cell_rows: int = 4096,
                           block_rows: int = 4096) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` (between 0 and 1) or more, and group them.

    Returns, per row, ``vec_id``, ``n_links`` (other rows it is linked with), ``component_id`` (the smallest id it
    reaches by links, itself included) and ``kept``, whether that is its own id.  A null label, or a vector that
    is null, empty, zero or holds null or non-finite components, links with nothing, nor do vectors of different
    lengths.  Repeated rows count as copies of each other.  Rows that share an id belong to one group; a null id
    is never the smallest, and a group without any other has a null component and keeps its rows.

    Equal vectors are merged before the search.  One in ``cell_rows`` vectors, ``MAX_CELLS`` at most, becomes a
    cell's centre; no task holds more than two blocks of about ``block_rows`` vectors.
    """
    spark = vectors.sparkSession
    raw = F.col(vector_column)
    sound = (F.size(raw) > 0) & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(raw, lambda x: x != 0)
    usable = F.col(label_column).isNotNull() & F.coalesce(sound, F.lit(False))
    keys = [F.when(usable, F.xxhash64(F.lit(salt), F.col(label_column).cast("string"), raw)) for salt in (1, 2)]
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), keys[0].alias("key_a"), keys[1].alias("key_b"))
    copies = vectors.where(usable).groupBy(F.col(label_column).cast("string").alias("label"), raw.alias("vector")).agg(
        F.min(F.col(id_column).cast("long")).alias("first"), F.count("*").alias("copies"))
    hashed = [F.xxhash64(F.lit(salt), "label", "vector") for salt in (1, 2)]
    node = F.coalesce("first", NO_ID + F.pmod(hashed[0], F.lit(NO_ID >> 1)))
    copies = stored(copies.select(hashed[0].alias("key_a"), hashed[1].alias("key_b"), node.alias("node"), "copies", "label",
                                  F.size("vector").alias("length"), "vector"), "vector-copies")

    sampled = copies.orderBy("key_b", "key_a").limit(min(MAX_CELLS, copies.count() // cell_rows))
    cells, reach = Cells([tuple(r) for r in sampled.select("label", "length", "vector").collect()]), float(np.sqrt(2 - 2 * threshold))
    radius = np.full(MAX_CELLS, -np.inf)
    for cell, far in copies.select("label", "length", "vector").mapInArrow(cells.radii, "cell long, far double").groupBy(
            "cell").agg(F.max("far")).collect():
        radius[cell] = far
    schema = copies.select("*", F.lit(0).cast("long").alias("cell"), F.array().cast("array<long>").alias("visited")).schema
    placed = stored(copies.mapInArrow(cells.visits(radius, reach), schema), "vector-cells")

    stays = F.array(F.struct(F.col("cell").alias("into"), F.lit(True).alias("own")))
    comes = F.transform("visited", lambda cell: F.struct(cell.alias("into"), F.lit(False).alias("own")))
    dealt = placed.withColumn("stay", F.explode(F.concat(stays, comes))).select(*copies.columns, "stay.into", "stay.own")
    kind = ["label", "length", "into"]
    blocks = dealt.groupBy(*kind).agg(F.ceil(F.count_if("own") / block_rows).alias("own_blocks"),
                                      F.ceil(F.count_if(~F.col("own")) / block_rows).alias("other_blocks"))
    block = F.when(F.col("own"), F.pmod("key_a", "own_blocks")).otherwise(
        F.col("own_blocks") + F.pmod("key_a", F.greatest("other_blocks", F.lit(1))))
    last = F.col("own_blocks") + F.when(F.col("own"), F.col("other_blocks")).otherwise(0) - 1
    meets = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda other: F.struct(
        F.least("block", other).alias("one"), F.greatest("block", other).alias("two")))
    found = dealt.join(blocks, kind).withColumn("block", block).select(*copies.columns, "into", "block", F.inline(meets))
    found = stored(found.groupBy(*kind, "one", "two").applyInArrow(
        compared_blocks(threshold), "key_a long, key_b long, links long, a long, b long"), "vector-links")

    groups = connected_components(found.select("a", "b"), "vector-groups")
    links = found.groupBy("key_a", "key_b").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", F.col("copy.node"))
    ends = copies.select("key_a", "key_b", F.struct("node", "copies").alias("copy")).join(links, ["key_a", "key_b"], "left").join(
        groups, F.col("copy.node") == F.col("node"), "left").select(
        "key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copy.copies") - 1).alias("n_links"),
        F.when(component < NO_ID, component).alias("component_id"), F.lit(True).alias("placed"))
    own = F.when(F.col("placed"), F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.join(stored(ends, "vector-ends"), ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept"))
