"""Approximate nearest neighbours by multiprobe hashing with p-stable projections."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwise.llm.storage import row_blocks
from partwise.session import run_dir

#: Hash tables, projections per table, and buckets visited per table.
TABLES, PROJECTIONS, PROBES = 8, 6, 50
#: Width of a bucket, in units of the root mean square length of the vectors.
WIDTH = 1.75
#: Queries answered in one pass over the vectors; bounds what is sent to the tasks.
QUERIES_PER_PASS = 8192


def probe_order(into: np.ndarray, probes: int) -> np.ndarray:
    """Offsets of the buckets to visit, likeliest first.

    ``into`` says how far into its bucket (0 to 1) the query lies in each projection.  Stepping to a
    neighbour costs the squared distance to the border; sets of steps are visited by total cost.
    """
    size = len(into)
    cost, step = np.r_[into ** 2, (1 - into) ** 2], np.repeat([-1, 1], size)
    axis, order = np.tile(np.arange(size), 2), np.argsort(np.r_[into ** 2, (1 - into) ** 2], kind="stable")
    cost, step, axis = cost[order], step[order], axis[order]
    found, heap = [np.zeros(size, dtype=np.int64)], [(cost[0], (0,))]
    while heap and len(found) < probes:
        total, steps = heapq.heappop(heap)
        end = steps[-1]
        if end + 1 < len(cost):
            heapq.heappush(heap, (total - cost[end] + cost[end + 1], (*steps[:-1], end + 1)))
            heapq.heappush(heap, (total + cost[end + 1], (*steps, end + 1)))
        chosen = axis[list(steps)]
        if len(set(chosen)) == len(chosen):
            found.append(np.zeros(size, dtype=np.int64))
            found[-1][chosen] = step[list(steps)]
    return np.array(found)


class Hashing:
    """Random projections of every table; a bucket's key mixes its cell in all projections."""

    def __init__(self, dimension: int, width: float, seed: int = 17) -> None:
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((dimension, TABLES * PROJECTIONS)) / width
        self.shift = random.random(TABLES * PROJECTIONS)
        self.mix = random.integers(1, 2 ** 62, PROJECTIONS) | 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.shift).reshape(-1, TABLES, PROJECTIONS)

    def keys(self, cells: np.ndarray) -> np.ndarray:
        return (cells.astype(np.int64) * self.mix).sum(axis=-1)


def nearest_names(far: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest different names, each at its smallest distance; ties go to the smaller name."""
    order, size = np.lexsort((names, far)), k
    while True:
        first = np.sort(np.unique(names[order[:size]], return_index=True)[1])
        if len(first) >= k or size >= len(order):
            return order[first[:k]]
        size *= 4


def search_task(ids: np.ndarray, queries: np.ndarray, hashing: Hashing | None, k: int) -> Callable:
    """A task that finds its ``k`` nearest candidates of every query; without hashing, of all its vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)
        if hashing:
            places = hashing.places(queries)
            cells = np.floor(places)
            probes = [[hashing.keys(cells[q, t] + probe_order(places[q, t] - cells[q, t], PROBES))
                       for t in range(TABLES)] for q in range(len(ids))]
        for batch in batches:
            names = batch["vec_id"].to_numpy(zero_copy_only=False)
            vectors = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(names), -1)
            if not len(names):
                continue
            if hashing:
                keys = hashing.keys(np.floor(hashing.places(vectors)))
                order = np.argsort(keys, axis=0, kind="stable")
                keys = np.take_along_axis(keys, order, axis=0)
            for q, query in enumerate(queries):
                chosen = np.full(len(names), not hashing)
                for t in range(TABLES if hashing else 0):
                    first, end = (np.searchsorted(keys[:, t], probes[q][t], side) for side in ("left", "right"))
                    for a, b in zip(first[end > first], end[end > first]):
                        chosen[order[a:b, t]] = True
                rows = np.flatnonzero(chosen & (names != ids[q]))
                far = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                far, near = np.r_[best[q][0], far], np.r_[best[q][1], names[rows]]
                top = nearest_names(far, near, k)
                best[q] = far[top], near[top]
        sizes = [len(b[0]) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([b[1] for b in best])),
             pa.array(np.concatenate([b[0] for b in best]))], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by exact Euclidean distance of all candidates.

    ``is_query`` is a condition on the table.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Null or zero vectors, those with null or non-finite
    components, null ids and vectors of another length than most take no part; rows with the
    query's own id are no candidates, and an id in several rows counts once, at its nearest.

    Queries are sent to the tasks in blocks of bounded size.  Each task hashes its own vectors, so
    no bucket is ever gathered in one place, however many vectors share it, and vectors are not
    shuffled.  Queries for which hashing finds fewer than ``k`` are compared with all vectors.
    """
    spark = vectors.sparkSession
    good = (F.size(vector_column) > 0) & ~F.exists(
        vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        vector_column, lambda x: x != 0) & F.col(id_column).isNotNull()
    rows = vectors.where(F.coalesce(good, F.lit(False))).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    path, result = run_dir(spark, "neighbours"), "query_id long, vec_id long, score double"
    spark.createDataFrame([], result).write.parquet(path)
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")) \
        .orderBy(F.desc("rows"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths.n)
    hashing = Hashing(lengths.n, WIDTH * float(lengths.square) ** 0.5)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def answer(block: list, how: Hashing | None) -> DataFrame:
        ids, queries = np.array([r.vec_id for r in block]), np.array([r.vector for r in block])
        found = rows.select("vec_id", "vector").mapInArrow(search_task(ids, queries, how, k), result)
        found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    for block in row_blocks(rows.where("asks").select("vec_id", "vector").dropDuplicates(["vec_id"]), QUERIES_PER_PASS):
        part = run_dir(spark, "neighbours-pass")
        answer(block, hashing).drop("rank").write.parquet(part)
        found = spark.read.schema(result).parquet(part)
        full = {r.query_id for r in found.groupBy("query_id").count().where(F.col("count") >= k).collect()}
        short = [r for r in block if r.vec_id not in full]
        if short:
            found = found.join(F.broadcast(spark.createDataFrame([(r.vec_id,) for r in short], "query_id long")),
                               "query_id", "left_anti").unionByName(answer(short, None).drop("rank"))
        found.write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path).withColumn("rank", F.row_number().over(ranked)) \
        .select("query_id", "rank", "vec_id", "score")
