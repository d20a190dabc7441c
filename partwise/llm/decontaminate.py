"""Benchmark items in documents, found within a bounded number of edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.llm.storage import row_blocks
from partwise.session import run_dir

#: Letters of an item for each edit allowed; shorter items must stand unchanged, as whole words.
LETTERS_PER_EDIT = 14
#: Two letters inside one word.  Scripts written without blanks have a border between any two letters.
INSIDE_WORD = regex.compile(
    r"(?V1)[\w--[\p{Han}\p{Hiragana}\p{Katakana}\u30FC\uFF70\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]]{2}|.\p{M}")
#: Items whose pieces are searched for in one pass over the documents.
ITEMS_PER_PASS = 5000


def plain(text: str | None) -> str:
    """Lower case, with single blanks for white space."""
    return " ".join((text or "").lower().split())


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a word border stands at both ends of this part of the text."""
    return not any(0 < at < len(text) and INSIDE_WORD.fullmatch(text, at - 1, at + 1) for at in (start, end))


def nearest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between the pattern and any substring of the text, and where the first such ends.

    Bit-parallel after Myers: a column of the edit table is held as the signs of its steps.
    """
    where: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        where[letter] = where.get(letter, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, edits = every, 0, len(pattern)
    best = (edits, 0)
    for end, letter in enumerate(text, 1):
        same = where.get(letter, 0)
        steady = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = (down | ~(across | up)) & every, up & across
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = (fall | ~(steady | rise)) & every, rise & steady
        best = min(best, (edits, end))
    return best


def item_search(items: dict[int, str]) -> Callable:
    """A task that finds the given items (already plain) in its documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = defaultdict(list)
        for item, text in items.items():
            count = len(text) // LETTERS_PER_EDIT + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((item, a))
        finder = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            finder.add_word(piece, (len(piece), owners))
        finder.make_automaton()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = plain(text)
                starts = defaultdict(set)
                for end, (length, owners) in finder.iter(text):
                    for item, offset in owners:
                        starts[item].add(end + 1 - length - offset)
                for item, places in starts.items():
                    wanted = items[item]
                    allowed = len(wanted) // LETTERS_PER_EDIT
                    if not allowed:
                        ends = (s + len(wanted) for s in sorted(places) if whole_words(text, s, s + len(wanted)))
                        if (end := next(ends, None)) is not None:
                            rows.append((doc, item, 0, end))
                        continue
                    best, seen = None, -1
                    for start in sorted(places):
                        # One window holds every place whose distance is within the edits allowed.
                        if start <= seen:
                            continue
                        seen = start + allowed
                        a = max(0, start - allowed)
                        edits, end = nearest(wanted, text[a:start + len(wanted) + 2 * allowed])
                        if edits <= allowed and (best is None or edits < best[0]):
                            best = (edits, a + end)
                        if edits == 0:
                            break
                    if best:
                        rows.append((doc, item, *best))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))], ["doc_id", "item", "edits", "match_end"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark items that stand in documents with at most one edit per 14 letters.

    Texts are compared in lower case with single blanks.  An item is cut into one piece more than
    the edits allowed, so one piece must stand unharmed; each exact hit is verified by edit distance.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``edits`` and ``match_end`` (a
    position in the compared text), of the nearest place.  Items under 14 letters must stand
    unchanged between word borders.  Null and blank items match nothing; equal items are reported under each id.  The items are searched for in blocks of
    bounded size, each in one pass over all documents and without a shuffle.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "leaks")
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    items = benchmark.select(benchmark[item_column].alias("item_id"), benchmark[item_text_column].alias("text")).distinct()
    result = "doc_id long, item_id long, edits int, match_end long"
    spark.createDataFrame([], result).write.parquet(path)
    for block in row_blocks(items, ITEMS_PER_PASS):
        wanted = {i: text for i, r in enumerate(block) if (text := plain(r.text))}
        names = spark.createDataFrame([(i, block[i].item_id) for i in wanted], "item long, item_id long")
        found = texts.mapInArrow(item_search(wanted), "doc_id long, item long, edits int, match_end long")
        found.join(F.broadcast(names), "item").select("doc_id", "item_id", "edits", "match_end") \
            .write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)
