"""SimHash near-duplicates, found with a hierarchical index over Gray-ordered fingerprints.

Two fingerprints that differ in few bits agree wholly in one of ``max_bits + 1`` equal blocks of
bits, so each distinct fingerprint is filed once per block and every link lies inside a group
that shares a block.  A group is indexed by sorting it in Gray order, which puts fingerprints
with common bit patterns side by side.  Upper nodes of the index hold the bits that all
fingerprints below them share; a search adds up the differences to the shared bits on the way
down and drops a node, with everything below it, as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.components import connected_components
from partwise.llm.storage import stored

#: Shingles hashed at once, and children of an index node.
HASHED_AT_ONCE, FAN_OUT = 1 << 16, 8
#: Largest group that is compared without an index.
LEAF = 32
#: Fingerprints searched together, which bounds the memory of a search.
SEARCHED_AT_ONCE = 4096


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, lower-cased in A-Z, repeats included."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    total, ones = max(1, len(tokens) - words + 1), np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHED_AT_ONCE):
        block = tokens[start:start + HASHED_AT_ONCE + words - 1]
        shingles = zip(*(block[i:] for i in range(words))) if len(tokens) >= words else [tokens]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the distinct ``prints`` that differ in at most ``max_bits`` bits.

    ``prints`` must be in Gray order.  ``levels`` runs from the leaves to the root; a node holds
    the shared bits of its children that its parent does not hold already.
    """
    shared, mask = [prints], [np.full(len(prints), ~np.uint64(0))]
    while len(shared[-1]) > FAN_OUT:
        cuts = np.arange(0, len(shared[-1]), FAN_OUT)
        every, some = np.bitwise_and.reduceat, np.bitwise_or.reduceat
        differ = every(shared[-1], cuts) ^ some(shared[-1], cuts)
        mask.append(every(mask[-1], cuts) & ~differ)
        shared.append(shared[-1][cuts])
    for start in range(0, len(prints), SEARCHED_AT_ONCE):
        query = np.repeat(np.arange(start, min(start + SEARCHED_AT_ONCE, len(prints))), len(shared[-1]))
        node = np.tile(np.arange(len(shared[-1])), len(query) // len(shared[-1]))
        spent = np.zeros(len(query), dtype=np.int64)
        above = np.zeros(len(query), dtype=np.uint64)
        for level in range(len(shared) - 1, -1, -1):
            new = mask[level][node] & ~above
            spent = spent + np.bitwise_count((prints[query] ^ shared[level][node]) & new)
            keep = np.flatnonzero(spent <= max_bits)
            query, node, spent, above = query[keep], node[keep], spent[keep], mask[level][node[keep]]
            if level:
                children = np.minimum(FAN_OUT, len(shared[level - 1]) - node * FAN_OUT)
                first = np.repeat(np.cumsum(children) - children, children)
                node = np.repeat(node * FAN_OUT, children) + np.arange(len(first)) - first
                query, spent, above = (np.repeat(x, children) for x in (query, spent, above))
        ahead = query < node
        yield query[ahead], node[ahead]


def linked_prints(max_bits: int) -> Callable:
    """A task that links the fingerprints of each of its groups.

    Links are thinned to one per fingerprint: to the smallest position it reaches in its group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not sum(map(len, found)):
            return
        table = pa.Table.from_batches(found)
        prints, block, bits = (table[c].to_numpy() for c in table.column_names)
        prints = prints.view(np.uint64)
        order = np.lexsort((gray_rank(prints), bits, block))
        prints, block, bits = prints[order], block[order], bits[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | (np.diff(bits) != 0)])
        sizes = np.diff(np.r_[starts, len(prints)])
        group = np.repeat(np.arange(len(starts)), sizes)
        root = np.arange(len(prints))

        def top(x: np.ndarray) -> np.ndarray:
            while (root[x] != x).any():
                x = root[x]
            return x

        def join(a: np.ndarray, b: np.ndarray) -> None:
            # Union by smaller position until both ends of every pair meet.
            while len(a):
                a, b = top(a), top(b)
                apart = a != b
                a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
                np.minimum.at(root, b, a)

        # A group of few fingerprints is a single leaf: its members are compared side by side.
        leaf = (sizes <= LEAF)[group]
        for step in range(1, min(LEAF, sizes.max(initial=1))):
            a = np.flatnonzero(leaf[:-step] & (group[:-step] == group[step:]))
            a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
            join(a, a + step)
        for k in np.flatnonzero(sizes > LEAF):
            for a, b in close_pairs(prints[starts[k]:starts[k] + sizes[k]], max_bits):
                join(a + starts[k], b + starts[k])
        ends = top(np.arange(len(prints)))
        linked = ends != np.arange(len(prints))
        signed = prints.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[ends[linked]])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``document`` (a struct of the input's columns other than the text), ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest id that the document reaches, itself included, and ``component``, a
    number that tells groups apart also where ids repeat across them.  Null and blank
    texts have fingerprint zero and are linked like any other; null ids are never the smallest,
    and a group without any other id has a null component.  Repeated rows stay in their group.

    Equal fingerprints are merged before the search, so a large group of copies costs one entry.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t or "", words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["document"], batch["id"], pa.array(prints, pa.int64())],
                                             ["document", "id", "print"])

    slim = [c for c in docs.columns if c != text_column]
    schema = docs.select(F.struct(*[docs[c] for c in slim]).alias("document"), docs[id_column].cast("long").alias("id"),
                         F.lit(0).cast("long").alias("print")).schema
    prints = stored(docs.select(F.struct(*[docs[c] for c in slim]).alias("document"),
                                docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
                    .mapInArrow(hashed, schema), "simhash-prints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "simhash-distinct")
    blocks = max_bits + 1
    width = 64 // blocks
    keys = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", i * width).bitwiseAND(
        F.lit((1 << (64 - i * width if i == max_bits else width)) - 1 if blocks > 1 else -1)).alias("bits"))
        for i in range(blocks)]
    filed = distinct.select("print", F.explode(F.array(*keys)).alias("key"))
    links = filed.select("print", "key.block", "key.bits").repartition("block", "bits").mapInArrow(
        linked_prints(max_bits), "a long, b long")
    groups = stored(connected_components(links, "simhash-links"), "simhash-groups")
    named = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = stored(named, "simhash-named").groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(smallest, "component").select("print", "component", "component_id"), "simhash-labels")
    return prints.join(labels, "print").select(
        "document", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component")
