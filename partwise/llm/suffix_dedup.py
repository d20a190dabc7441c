"""Exact removal of long repeated passages with a range-partitioned sparse suffix array.

Sorting a suffix for every byte would move hundreds of times the corpus.  Instead each window of
``length`` bytes names an anchor, the position of the smallest hash among its 16-byte grams.  The
choice depends on the window's bytes alone, so equal windows anywhere have equal anchors, and
only the suffixes that start at anchors are sorted.  Neighbouring windows mostly share an anchor;
they travel together as one run with the bytes they cover.

1. Runs are dealt to buckets by the leading bytes of their anchored suffix; the splitters are
   quantiles of a sample, which affects balance only.  Of runs that are equal throughout, a task
   sends on the earliest alone; the others are repeats already.  A passage that very many
   documents share thus costs its bucket one entry per block of runs, not one per document.
2. A bucket sorts its suffixes with a multikey sort, eight bytes at a time, once to the right of
   the anchor and once to the left, and notes the common prefixes of neighbours.  Two windows
   are equal where both common prefixes are long enough.  Equal suffixes have equal leading
   bytes, so no match crosses the boundary of two buckets.
3. The spans found are joined back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

GRAM = 16
#: Bytes of text hashed at once, and runs packed into one set of blocks.
PIECE_BYTES, BLOCK_RUNS = 1 << 20, 150_000
NULL_ID = np.iinfo(np.int64).max


def zstd() -> pa.Codec:
    """The blocks are the largest thing shuffled, so they are worth a slower compression level."""
    return pa.Codec("zstd", 6)


def anchored_runs(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first window, last window, anchor.

    ``valid`` marks the window starts to use; others lie too near the end of a document.
    """
    words = np.ndarray((len(data) - 7,), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed &= np.uint64(0xFFFFFFFF00000000)
    mixed |= np.arange(len(mixed), dtype=np.uint64)
    span, reach, least = length - GRAM + 1, 1, mixed
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    windows = len(mixed) - span + 1
    least = np.minimum(least[:windows], least[span - reach:span - reach + windows])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(valid[:windows])
    if not len(starts):
        return starts, starts, starts
    at = anchor[starts]
    new = np.flatnonzero((np.diff(at) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.r_[0, new], np.r_[new - 1, len(starts) - 1]
    return starts[first], starts[last], at[first]


def pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts as byte pieces: data, valid window starts, and each piece part's document and offset.

    Short texts share a piece; a long text is cut into pieces that overlap by ``length - 1``
    bytes, so every window lies in exactly one.
    """
    parts: list[tuple[bytes, int, int, int]] = []
    size = 0

    def piece() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(p[0] for p in parts) + bytes(length + GRAM), dtype=np.uint8)
        ends = np.cumsum([len(p[0]) for p in parts])
        begins = np.r_[0, ends[:-1]]
        valid = np.zeros(len(data), dtype=bool)
        for begin, end in zip(begins, ends):
            valid[begin:max(begin, end - length + 1)] = True
        return data, valid, begins, *(np.array([p[k] for p in parts], dtype=np.int64) for k in (1, 2, 3))

    for batch in batches:
        for doc, key, text in zip(*(column.to_pylist() for column in batch.columns)):
            raw = text.encode()
            for start in range(0, max(1, len(raw) - length + 1), PIECE_BYTES):
                parts.append((raw[start:start + PIECE_BYTES + length - 1], NULL_ID if doc is None else doc, key, start))
                size += len(parts[-1][0])
                if size >= PIECE_BYTES:
                    yield piece()
                    parts, size = [], 0
    if parts:
        yield piece()


def whole_repeats(doc: np.ndarray, key: np.ndarray, anchor: np.ndarray, back: np.ndarray, ahead: np.ndarray,
                  context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs whose every window also starts earlier in an equal run, and runs to keep for the sort.

    Rows that repeat a document's id and text are in neither: their spans are found with the first.
    """
    count, width = context.shape
    padded = np.zeros((count, -(-width // 8) * 8), dtype=np.uint8)
    padded[:, :width] = context
    words = padded.view(np.uint64)
    factors = np.random.default_rng(1).integers(1, 2 ** 63, words.shape[1], dtype=np.uint64) | np.uint64(1)
    mixed = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(factors):
        mixed = (mixed ^ words[:, k]) * factor
        mixed ^= mixed >> np.uint64(32)
    order = np.lexsort((key, anchor, doc, ahead, back, mixed))
    new = np.r_[True, np.any([np.diff(x[order]) != 0 for x in (mixed, back, ahead)], axis=0)]
    first = np.empty(count, dtype=np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    # The hash only proposes: a run is a repeat if its bytes are those of the first.
    rows = np.flatnonzero(first != np.arange(count))
    rows = rows[(words[rows] == words[first[rows]]).all(axis=1)]
    same_place = (doc[rows] == doc[first[rows]]) & (anchor[rows] == anchor[first[rows]])
    kept = np.ones(count, dtype=bool)
    kept[rows[~same_place | (key[rows] == key[first[rows]])]] = False
    return rows[~same_place], np.flatnonzero(kept)


def joined_spans(doc: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans of each text with those that meet made one, as four rows.  A later start has no earlier end."""
    order = np.lexsort((end, start, key, doc))
    doc, key, start, end = (x[order] for x in (doc, key, start, end))
    new = np.r_[True, (np.diff(doc) != 0) | (np.diff(key) != 0) | (start[1:] > end[:-1])]
    last = np.r_[new[1:], True]
    return np.stack([doc[new], key[new], start[new], end[last]])


def suffix_blocks(splitters: np.ndarray, length: int) -> Callable:
    """A task that finds the runs of its texts and packs them, compressed, by bucket.

    Spans known to repeat already travel in a block without context, through any bucket.
    """
    left, width, distance = length - GRAM, 2 * length - GRAM, np.min_scalar_type(length)
    column = np.arange(width)
    names = ["bucket", "runs", "places", "reach", "context"]

    def pack(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        lead, doc, key, anchor, back, ahead, context = (np.concatenate(x) for x in zip(*found))
        repeats, kept = whole_repeats(doc, key, anchor, back, ahead, context)
        if len(repeats):
            spans = joined_spans(doc[repeats], key[repeats], (anchor - back)[repeats], (anchor + ahead)[repeats])
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(spans[1, 0] % (len(splitters) + 1))], pa.int32()), pa.array([spans.shape[1]], pa.int32()),
                 pa.array([zstd().compress(spans.tobytes(), asbytes=True)], pa.binary()),
                 *[pa.array([None], pa.binary())] * 2], names)
            lead, doc, key, anchor, back, ahead, context = (x[kept] for x in (lead, doc, key, anchor, back, ahead, context))
        bucket = np.searchsorted(splitters, lead, side="right")
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for rows in np.split(order, cuts):
            places = np.stack([doc[rows], key[rows], anchor[rows]])
            reach = np.stack([back[rows], ahead[rows]]).astype(distance)
            packed = [zstd().compress(x.tobytes(), asbytes=True)
                      for x in (places, reach, context[rows])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(bucket[rows[0]])], pa.int32()), pa.array([len(rows)], pa.int32()),
                 *(pa.array([x], pa.binary()) for x in packed)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, count = [], 0
        for data, valid, begins, doc, key, offset in pieces(batches, length):
            first, last, anchor = anchored_runs(data, valid, length)
            if not len(first):
                continue
            part = np.searchsorted(begins, first, side="right") - 1
            back, ahead = anchor - first, length - (anchor - last)
            padded = np.concatenate([np.zeros(left, np.uint8), data])
            context = np.lib.stride_tricks.sliding_window_view(padded, width)[anchor]
            covered = (column >= (left - back)[:, None]) & (column < (left + ahead)[:, None])
            context = context * covered
            lead = np.ascontiguousarray(context[:, left:left + 8]).view(">u8").ravel().astype(np.uint64)
            found.append((lead, doc[part], key[part], anchor - begins[part] + offset[part], back, ahead, context))
            count += len(first)
            if count >= BLOCK_RUNS:
                yield from pack(found)
                found, count = [], 0
        if found:
            yield from pack(found)

    return run


def multikey_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of equal-length byte rows, and each row's common prefix with the one before.

    Rows are split by their first eight bytes, then only the rows still tied by the next eight.
    """
    count, width = strings.shape
    padded = np.zeros((count, -(-width // 8) * 8), dtype=np.uint8)
    padded[:, :width] = strings
    words = padded.view(">u8").astype(np.uint64)
    order, tied, prefix = np.arange(count), np.arange(count), np.full(count, width, dtype=np.int64)
    group = np.zeros(count, dtype=np.int64)
    prefix[:1] = 0
    for k in range(words.shape[1]):
        if not len(tied):
            break
        symbol = words[order[tied], k]
        sort = np.lexsort((symbol, group[tied]))
        order[tied], symbol = order[tied][sort], symbol[sort]
        new = np.r_[False, (np.diff(symbol) != 0) & (np.diff(group[tied]) == 0)]
        split = tied[new]
        differ = padded[order[split], 8 * k:8 * k + 8] != padded[order[split - 1], 8 * k:8 * k + 8]
        prefix[split] = np.minimum(8 * k + differ.argmax(axis=1), width)
        starts = np.r_[True, (np.diff(group[tied]) != 0)] | new
        group[tied] = tied[np.flatnonzero(starts)][np.cumsum(starts) - 1]
        alone = np.bincount(np.cumsum(starts) - 1)[np.cumsum(starts) - 1] == 1
        tied = tied[~alone]
    return order, prefix


def repeated_spans(length: int) -> Callable:
    """A task that sorts the suffixes of its bucket and yields the spans that also start earlier."""
    left, width, distance = length - GRAM, 2 * length - GRAM, np.min_scalar_type(length)
    names = ["order_id", "text_key", "span_start", "span_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            for runs, places, reach, context in zip(*(batch[c].to_pylist() for c in ("runs", "places", "reach", "context"))):
                if context is None:
                    spans = np.frombuffer(zstd().decompress(places, 32 * runs), dtype=np.int64).reshape(4, runs)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names)
                    continue
                unpack = [np.frombuffer(zstd().decompress(x, n), dtype=t).reshape(shape) for x, n, t, shape in (
                    (places, 24 * runs, np.int64, (3, runs)), (reach, 2 * runs * distance.itemsize, distance, (2, runs)),
                    (context, width * runs, np.uint8, (runs, width)))]
                blocks.append(unpack)
        if not blocks:
            return
        doc, key, anchor = np.concatenate([b[0] for b in blocks], axis=1)
        back, ahead = np.concatenate([b[1] for b in blocks], axis=1).astype(np.int64)
        gram = np.concatenate([b[2][:, left:left + GRAM] for b in blocks]).view(">u8").astype(np.uint64)
        # A gram that occurs once starts no repeated window.
        order = np.lexsort((gram[:, 1], gram[:, 0]))
        same = np.r_[False, (np.diff(gram[order].astype(np.uint64), axis=0) == 0).all(axis=1), False]
        again = np.zeros(len(order), dtype=bool)
        again[order] = same[1:] | same[:-1]
        at = np.cumsum([0, *(len(b[2]) for b in blocks)])
        context = np.concatenate([b[2][again[i:j]] for b, i, j in zip(blocks, at, at[1:])])
        del blocks
        doc, key, anchor, back, ahead = (x[again] for x in (doc, key, anchor, back, ahead))
        if not len(doc):
            return
        order = np.lexsort((anchor, doc))
        doc, key, anchor, back, ahead, context = (x[order] for x in (doc, key, anchor, back, ahead, context))
        place = np.cumsum(np.r_[0, (np.diff(doc) != 0) | (np.diff(anchor) != 0)])
        right_order, right_prefix = multikey_sort(context[:, left:])
        left_order, left_prefix = multikey_sort(context[:, :left][:, ::-1])
        del context
        nearest, farthest = np.full(len(doc), -1), np.full(len(doc), -1)
        right_class, left_class = np.empty(len(doc), np.int64), np.empty(len(doc), np.int64)
        for before in range(int(back.max()) + 1):
            # The window that starts this many bytes before the anchor.
            rows = np.flatnonzero((back >= before) & (length - before <= ahead))
            if len(rows) < 2:
                continue
            right_class[right_order] = np.cumsum(right_prefix < length - before)
            left_class[left_order] = np.cumsum(left_prefix < before)
            window = right_class[rows] * (len(doc) + 1) + left_class[rows]
            sort = np.argsort(window, kind="stable")
            rows, window = rows[sort], window[sort]
            starts = np.r_[True, np.diff(window) != 0]
            earliest = place[rows[np.flatnonzero(starts)]][np.cumsum(starts) - 1]
            later = rows[place[rows] > earliest]
            nearest[later] = np.where(nearest[later] < 0, before, nearest[later])
            farthest[later] = before
        hit = np.flatnonzero(farthest >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[hit]), pa.array(key[hit]), pa.array(anchor[hit] - farthest[hit]),
             pa.array(anchor[hit] - nearest[hit] + length)], names)

    return run


def leading_sample(length: int) -> Callable:
    """A task that yields the leading bytes of up to 8,192 anchored suffixes per text piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, valid, *_ in pieces(batches, length):
            anchor = anchored_runs(data, valid, length)[2]
            anchor = anchor[::max(1, len(anchor) // 4096)]
            lead = np.lib.stride_tricks.sliding_window_view(data, 8)[anchor]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in lead], pa.binary())], ["lead"])

    return run


def removed(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes inside, and the number of joined spans."""
    kept, at, runs, count = [], 0, 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            count += end - start
        elif end > at:
            count += end - at
        at = max(at, end)
    return b"".join(kept) + text[at:], count, runs


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        for text, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "starts", "ends"))):
            raw = (text or "").encode()
            kept, count, runs = removed(raw, list(zip(starts or [], ends or [])))
            values = (len(raw), count, runs, hashlib.sha256(kept).hexdigest(),
                      None if text is None else kept.decode(errors="ignore"))
            for column, value in zip(out, values):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch["document"], *(pa.array(x, pa.int64()) for x in out[:3]), *(pa.array(x, pa.string()) for x in out[3:])],
            ["document", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, length: int = 100, bucket_bytes: int = 8 << 20,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document.  Null ids count
    as the largest id; rows with equal ids are never earlier than each other at the same offset.
    Null texts are empty.  Strings are judged on the input, so overlapping repeats all go, and
    the first occurrence of everything stays.

    Returns ``document`` (a struct of the input's columns other than the text), ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text`` (null for null), where a character
    cut in two is left out.

    ``bucket_bytes`` is the text whose suffixes one task sorts; the task needs about eight times
    as much memory.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text_column]).alias("document"),
        F.coalesce(docs[id_column].cast("long"), F.lit(int(NULL_ID))).alias("order_id"),
        F.xxhash64(docs[text_column]).alias("text_key"), docs[text_column].alias("text"))
    texts = rows.where(F.octet_length("text") >= length).select("order_id", "text_key", "text")
    size, count = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))
    share = min(1.0, 4 * max(buckets, 500) / max(count, 1))
    sample = texts.sample(share, seed=5).mapInArrow(leading_sample(length), "lead binary").collect()
    leads = np.sort(np.frombuffer(b"".join(r.lead for r in sample), dtype=">u8").astype(np.uint64))
    splitters = np.unique(leads[np.arange(1, buckets) * len(leads) // buckets]) if len(leads) else leads
    blocks = texts.mapInArrow(suffix_blocks(splitters, length),
                              "bucket int, runs int, places binary, reach binary, context binary")
    spans = blocks.repartitionById(buckets, F.col("bucket")).mapInArrow(
        repeated_spans(length), "order_id long, text_key long, span_start long, span_end long")
    by_text = spans.groupBy("order_id", "text_key").agg(
        F.collect_list("span_start").alias("starts"), F.collect_list("span_end").alias("ends"))
    found = rows.join(by_text, ["order_id", "text_key"], "left").select("document", "text", "starts", "ends")
    schema = StructType([found.schema["document"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return found.mapInArrow(without_repeats, schema.add("kept_sha256", StringType()).add("kept_text", StringType()))
