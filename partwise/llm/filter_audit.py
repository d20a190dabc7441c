"""How document filters interact: what each removes at every place of every order of the filters.

Which filters a document fails is a mask of a few bits, so a part of the corpus comes down to one
count per mask.  Those counts make a decision diagram: each level asks one filter, equal nodes of a
level are shared, and every node carries the count of the documents below it.  The node reached by
passing all filters so far tells how many documents are left, its failing branch how many the next
filter removes.  Swapping two neighbouring levels turns the diagram of one order into that of the
next, and all orders can be reached in this way, one swap apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most filters of one audit: orders grow with the factorial.
MAX_FILTERS = 7
COUNTS = ("documents", "good", "toxic")
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: A few words, B repeated words, C capitals, D symbols."""
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang",
                   failures: Callable[[Column], dict[str, Column]] = quality_failures) -> DataFrame:
    """Documents per ``part`` and mask of failed filters, and how many of them are good or toxic.

    Bit k of ``mask`` stands for the k-th condition of ``failures(text)``, the next one for repeated texts, which
    equal that of a document with a smaller ``doc_id`` in any part.  Null texts count as empty, null parts as
    '' and null ids as larger than any other, never as repeats of each other.  Repeated rows count each; none
    repeats the other.  A document is good or toxic if any of its ``labels`` says so.

    Equal texts are first counted by part, so a large group of copies meets as a few rows.
    """
    read = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures(F.col("text")).values())]
    slim = read.select("doc_id", "part", F.sha2("text", 256).alias("text_key"), sum(bits, F.lit(0)).alias("mask"))
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    kind = ["text_key", "part", "mask", "good", "toxic"]
    rows = slim.join(marked, F.col("doc_id") == F.col("labelled"), "left").fillna(0, ["good", "toxic"])
    by_id = rows.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "n"))
    texts = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), first.alias("first"))
    own = F.struct("first.unknown", "first.doc_id")
    texts = texts.withColumn("earliest", F.min(own).over(Window.partitionBy("text_key")))
    passing = F.when(F.col("earliest.unknown"), F.col("n")).when(own == F.col("earliest"), F.col("first.n")).otherwise(0)
    split = texts.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask"), passing.alias("n")),
        F.struct((F.col("mask") + (1 << len(bits))).alias("mask"), (F.col("n") - passing).alias("n")))))
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


class Diagram:
    """A count-weighted decision diagram: ``levels[i]`` holds (passing, failing) nodes of the level below."""

    def __init__(self, order: str, counts: dict[int, tuple]):
        """``counts`` maps masks, whose bit k stands for the k-th letter of ``order``, to tuples of numbers."""
        self.order = list(order)
        zero = (0,) * len(next(iter(counts.values()), ()))
        masks = [sum((path >> (len(order) - 1 - k) & 1) << k for k in range(len(order))) for path in range(1 << len(order))]
        row, self.levels, self.weights = self._shared([counts.get(m, zero) for m in masks]), [], []
        self.weights.insert(0, row[1])
        while len(row[0]) > 1:
            row = self._shared(list(zip(row[0][::2], row[0][1::2])))
            self.levels.insert(0, row[1])
            self.weights.insert(0, self._weigh(row[1], self.weights[0]))

    @staticmethod
    def _shared(nodes: list[tuple]) -> tuple[list[int], list[tuple]]:
        """The place of each node among the distinct ones, and those."""
        places: dict[tuple, int] = {}
        return [places.setdefault(node, len(places)) for node in nodes], list(places)

    @staticmethod
    def _weigh(nodes: list[tuple], below: list[tuple]) -> list[tuple]:
        return [tuple(a + b for a, b in zip(below[passing], below[failing])) for passing, failing in nodes]

    def swap(self, i: int) -> None:
        """Exchange the filters of levels ``i`` and ``i + 1``; all other levels stay as they are."""
        below = self.levels[i + 1]
        crossed = [(below[p][side], below[f][side]) for p, f in self.levels[i] for side in (0, 1)]
        places, self.levels[i + 1] = self._shared(crossed)
        self.levels[i] = list(zip(places[::2], places[1::2]))
        self.weights[i + 1] = self._weigh(self.levels[i + 1], self.weights[i + 2])
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """Filter, counts left and counts removed, along the path that passes every filter."""
        node = 0
        for i, letter in enumerate(self.order):
            node, failing = self.levels[i][node]
            yield letter, self.weights[i + 1][node], self.weights[i + 1][failing]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, which lead through all orders of ``n`` things, each once."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down  # the last thing now stands in front of the others, or behind them
        down = not down


def audit_part(part: str, counts: dict[int, tuple], filters: str) -> pd.DataFrame:
    """A row for every order of ``filters`` and each of its steps."""
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, f in enumerate(filters)}
    alone = {f: counts.get(1 << k, (0,))[0] for k, f in enumerate(filters)}
    diagram, rows = Diagram(filters, counts), []
    for place in [None, *neighbour_swaps(len(filters))]:
        if place is not None:
            diagram.swap(place)
        order = "".join(diagram.order)
        for step, (letter, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((part, order, step, letter, kept[0], removed[0], failing[letter] - removed[0], alone[letter],
                         removed[1], removed[2]))
    table = pd.DataFrame(rows, columns=["part", "filter_order", "step", "letter", "kept", "removed", "redundant",
                                        "unique_fails", "good_lost", "toxic_lost"])
    table["shapley"] = table.groupby("letter")["removed"].transform("sum")
    return table.drop(columns="letter")


def audit_filters(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Effect of every filter at every place of every order, for each part.

    ``counts`` comes from ``failure_counts``; ``filters`` names each bit of its masks with a letter.  Per part,
    ``filter_order`` and ``step`` (from 1): documents ``kept`` after the step and ``removed`` by it, those its
    filter would remove too but which went earlier (``redundant``), those that fail it alone
    (``unique_fails``), good and toxic documents removed, and ``shapley``, what the filter removes in all orders
    together.  A part without documents has no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {len(filters)}")

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        masks = {int(r.mask): tuple(int(getattr(r, c)) for c in COUNTS) for r in rows.itertuples()}
        return audit_part(key[0], masks, "".join(filters))

    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {numbers}")
