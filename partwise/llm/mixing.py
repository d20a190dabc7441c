"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partwise.llm.storage import stored

#: Hash slices that the documents of one source are dealt to; a slice is summed by one task.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words per source.

    ``totals`` holds one row per source (``source``, ``source_size``).  Sources in code-point
    order, null last, take the weights in turn and share the sum of all sizes.  A target stops at
    ``max_repeats`` times its source's size and the excess is shared anew by weight: the common
    level (words per unit of weight) is the largest of the levels found when the sources that
    fill up first are taken out one by one.  It is also the virtual time at which a fair queue
    of all sources has served the budget (``spent_at``).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills_first = Window.orderBy("full_at", "place")
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights)))
    return (
        totals.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "weight", F.col("level").alias("spent_at"),
                F.least(F.col("most"), F.col("weight") * F.col("level")).alias("target"))
    )


def fair_queue(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 11,
               id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
               carry: Sequence[str] | None = None) -> DataFrame:
    """Place every document in a weighted fair queue of its source and say how often the mix takes it.

    The documents of a source are shuffled by a hash and repeated up to ``max_repeats`` times.  A
    copy's virtual finish time is the number of the source's words up to its end, divided by the
    source's weight.  The copies of all sources stand in one queue by these times, and the queue is
    cut where the budget, all words of the corpus, is spent; the copy that is being served there in
    each source is taken whole if at least half of it was.

    Returns ``document`` (a struct of the columns in ``carry``, by default all), ``size``,
    ``source_size``, ``weight``, ``target`` and ``finish_times``, one per copy taken.  Null and
    empty texts have size 0; a null source is a source of its own; repeated rows queue separately.

    Running sums are kept per source and hash slice, then offset by the totals of earlier slices,
    so a source with a third of all rows is spread over many tasks.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("document"),
        docs[source_column].alias("source"),
        word_count(docs[text_column]).alias("size"),
        F.xxhash64(F.lit(seed), docs[id_column], docs[text_column]).alias("shuffled"),
    ).withColumn("slice", F.pmod("shuffled", F.lit(SLICES)))
    slices = stored(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    known = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))) \
        .select("o.source", "slice", "offset", "source_size", "weight", "target", "spent_at")
    running = Window.partitionBy("source", "slice").orderBy("shuffled", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("through", F.sum("size").over(running)).alias("r").join(
        known.alias("k"), F.col("r.source").eqNullSafe(F.col("k.source")) & (F.col("r.slice") == F.col("k.slice")))
    end = F.col("offset") + F.col("through")
    finish = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda n: (n * F.col("source_size") + end) / F.col("weight"))
    half = F.col("size") / F.col("weight") / 2
    return placed.select("document", "shuffled", "size", "source_size", "weight", "target",
                         F.filter(finish, lambda time: time - half <= F.col("spent_at")).alias("finish_times"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: one row per copy taken, globally sorted by virtual finish time.

    Columns are the input's, then ``mix_finish``, which replaces an input column of that name; read in
    order, every stretch of the result holds the sources in their target proportions.
    """
    queue = fair_queue(docs, **options)
    copies = queue.select("document", "shuffled", F.explode("finish_times").alias("mix_finish"))
    ordered = copies.repartitionByRange("mix_finish", "shuffled").sortWithinPartitions("mix_finish", "shuffled")
    names = [c for c in docs.columns if c.lower() != "mix_finish"]
    return ordered.select(*[F.col("document").getField(c).alias(c) for c in names], "mix_finish")
