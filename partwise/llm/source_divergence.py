"""How far the sources of each language differ in what words they use, and by which words.

Every source's counts over the numbered terms of its language form a segment tree.  Trees are hash-consed:
equal subtrees, such as the many runs of terms that a source never uses, are one node.  To compare
two sources, their trees are walked together from the roots; a pair of nodes met in several places is
priced once and counted as often as it was met.  Terms are numbered from frequent to rare, which
puts the long equal stretches side by side.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwise.llm.storage import stored
from partwise.operators.numbering import number_rows

#: Source pairs that walk their trees together.
PAIRS_AT_ONCE = 1024
#: Distinct terms that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
SCALE = 1_000_000_000
#: Bytes of a text: capitals become small letters, other ASCII characters than letters become blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and an empty term for each source."""
    counts: dict = defaultdict(lambda: (Counter({b"": 0}), Counter()))

    def found() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (terms, docs) in counts.items() for term, n in terms.items()]
        counts.clear()
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms, docs = counts[lang, source]
            words = text.translate(LETTERS).split()
            terms.update(words)
            docs.update(set(words))
        if sum(len(terms) for terms, _ in counts.values()) > COUNTED_AT_ONCE:
            yield found()
    if counts:
        yield found()


def share(count: int, total: int, terms: int) -> int:
    """Smoothed share of a term among all, in billionths."""
    return 1 + SCALE * (count + 2) // (total + 2 * terms)


def consed_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, whose length is a power of two, with equal subtrees shared.

    Returns the distinct counts, for each level from the leaves upwards the left and right child of every
    node, and each row's root.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, levels, size = nodes.reshape(counts.shape), [], len(values)
    while nodes.shape[1] > 1:
        distinct, places = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append(np.divmod(distinct, size))
        nodes, size = places.reshape(len(counts), -1), len(distinct)
    return values, levels, nodes[:, 0]


def tree_distances(counts: np.ndarray, totals: list[int], terms: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Divergence of rows ``a`` from rows ``b`` of ``counts``, in which -1 stands for no term."""
    values, levels, roots = consed_trees(counts)
    pair, x, y, times = np.arange(len(a)), roots[a], roots[b], np.ones(len(a), dtype=np.int64)
    for left, right in reversed(levels):
        pair, times = np.tile(pair, 2), np.tile(times, 2)
        x, y = np.r_[left[x], right[x]], np.r_[left[y], right[y]]
        size = max(x.max(), y.max()) + 1
        met, places = np.unique((pair * size + x) * size + y, return_inverse=True)
        summed = np.zeros(len(met), dtype=np.int64)
        np.add.at(summed, places, times)
        (pair, x), y, times = np.divmod(met // size, size), met % size, summed

    def shares(rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        distinct, places = np.unique(rows * len(values) + leaves, return_inverse=True)
        exact = [share(int(values[k % len(values)]), totals[k // len(values)], terms) for k in distinct.tolist()]
        return np.array(exact, dtype=np.int64)[places]

    real = values[x] >= 0
    pair, x, y, times = pair[real], x[real], y[real], times[real]
    out = np.zeros(len(a), dtype=np.int64)
    if len(pair):
        p, q = shares(a[pair], x), shares(b[pair], y)
        np.add.at(out, pair, (p - q) ** 2 // (p + q) * times)
    return out


def compared_sources(width: int) -> Callable:
    """A task that compares every source of one block with every one of another, over ``width`` terms."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, segment, first, second = key
        heads = rows[rows["place"] < 0].sort_values("source")
        terms, names = int(heads["terms"].iloc[0]), heads["source"].to_numpy()
        counts = np.zeros((len(names), width), dtype=np.int64)
        counts[:, max(0, terms - segment * width):] = -1
        used = rows[rows["place"] >= 0]
        counts[np.searchsorted(names, used["source"]), used["place"]] = used["n"]
        block, totals = heads["block"].to_numpy(), heads["n"].tolist()
        a, b = np.nonzero((block == first)[:, None] & (block == second))
        if first == second:
            a, b = a[a < b], b[a < b]
        value = np.zeros(len(a), dtype=np.int64)
        for i in range(0, len(a), PAIRS_AT_ONCE):
            some = slice(i, i + PAIRS_AT_ONCE)
            value[some] = tree_distances(counts, totals, terms, a[some], b[some])
        return pd.DataFrame({"lang": lang, "source": np.r_[names[a], names[b]], "item": np.r_[names[b], names[a]],
                             "value": np.r_[value, value]})

    return run


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, segment: int = 4096,
                      block: int = 256) -> DataFrame:
    """Per language and source: its divergence from each other source, and the terms it favours most.

    A term is a run of letters, only A-Z lower-cased and every character beyond ASCII a letter; each language
    keeps those of at least ``min_docs`` documents.  With p and q a term's smoothed shares in billionths, it
    adds floor((p - q)^2 / (p + q)).  Rows of ``part`` 'pair' give the sum over all kept terms for each
    other source (``item``), 0 if none is kept; rows of ``part`` 'term' give the ``top_terms`` terms whose share
    in the source exceeds that in its whole language.  ``rank`` counts from 1, ties by ``item``.

    Null texts, languages and sources count as ''; repeated rows count each.  The only source of a
    language has no pairs.  A task compares two blocks of about ``block`` sources over ``segment`` terms, a
    power of two.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    seen = docs.select(*named, text).mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
    counts = stored(seen.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(
        (-F.sum("docs")).alias("rarity"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses")
    ).where(F.col("rarity") <= -min_docs)
    kept = number_rows(kept, "lang", "rarity", "term", into="place")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.min("place").alias("start"), F.sum("lang_n").alias("lang_total"))
    uses = kept.select("lang", "term", "place", "lang_n", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) / block)
    sources = stored(sources.fillna(0).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("source"), "blocks")), "term-sources")

    place = F.col("place") - F.col("start")
    uses = uses.join(sources, ["lang", "source"])
    leaves = uses.select("lang", "source", "terms", "block", "blocks", (place / segment).cast("long").alias("segment"),
                         (place % segment).alias("place"), "n")
    last = F.greatest(F.ceil(F.col("terms") / segment) - 1, F.lit(0))
    heads = sources.select("lang", "source", "terms", "block", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("segment"),
                           F.lit(-1).cast("long").alias("place"), F.col("total").alias("n"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    pairs = leaves.unionByName(heads).select("*", F.inline(meets)).groupBy("lang", "segment", "first", "second").applyInPandas(
        compared_sources(segment), "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own, whole = (F.expr(f"1 + ({SCALE}BD * ({n} + 2)) div ({total} + 2 * terms)") for n, total in (("n", "total"), ("lang_n", "lang_total")))
    terms = uses.select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q")).where("p > q").select(
        "lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
              for part, df in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
