"""Dialogues rendered once from every participant's point of view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT, USER, END = "assistant", "user name=", "<|im_end|>\n"


def with_repeated_context(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Deal turns to parts by their number; context messages stand again in every later part."""
    rows = rows.withColumn("part", F.floor(F.col("turn") / turns_per_part))
    parts = rows.select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
    ahead = F.col("part").isNotNull() & (F.col("later").isNull() | (F.col("later") > F.col("part")))
    again = rows.where("is_context").join(parts, F.col("conv_id").eqNullSafe(F.col("of")) & ahead)
    return rows.unionByName(again.withColumn("part", F.col("later")).select(*rows.columns))


def perspectives(turns: DataFrame, context_roles: Sequence[str] = ("system",), turns_per_part: int | None = None,
                 id_column: str = "conv_id", turn_column: str = "turn", speaker_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """Render every dialogue once per participant, with that speaker as the assistant.

    The others become users who carry their own names; roles in ``context_roles`` set the scene and
    take no perspective.  Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and
    ``trained``: the character spans (start, end) of ``text`` to learn from, which are the
    speaker's own messages with their end marks.

    A dialogue of any length is one row per speaker, with ``part`` 0.  ``turns_per_part`` splits it
    instead by turn number, for models with a short window; each part then begins with the
    context messages of the parts before it, and turns without a number form a part of their own (null).

    Turns without a number come last.  A null role is the speaker ``unknown``, a null text is empty,
    repeated turns are kept, and ties are ordered by role and text.  A dialogue without participants
    gives no row.  Marks that stand in a message are broken by a blank, so they can't end it.
    """
    role = F.coalesce(turns[speaker_column], F.lit("unknown"))
    name = F.regexp_replace(role, r"[\s<|>]", "_")
    is_context = role.isin(*context_roles)
    rows = turns.select(
        turns[id_column].alias("conv_id"), turns[turn_column].cast("long").alias("turn"), role.alias("role"),
        is_context.alias("is_context"), F.when(is_context, name).otherwise(F.concat(F.lit(USER), name)).alias("kind"),
        F.regexp_replace(F.coalesce(turns[text_column], F.lit("")), r"<\|", "< |").alias("said"),
        F.lit(0).cast("long").alias("part"))
    if turns_per_part:
        rows = with_repeated_context(rows, turns_per_part)

    def opening(kind: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), kind, F.lit("\n"))

    # Where a message starts for its own speaker: after all earlier ones, of which the speaker's own
    # open with another name than for the rest.  All windows and the grouping share one shuffle.
    part = Window.partitionBy("conv_id", "part")
    in_order = part.orderBy("place")
    own_in_order = Window.partitionBy("conv_id", "part", "role").orderBy("place")
    length = F.length(opening(F.col("kind"))) + F.length("said") + len(END)
    shorter = F.length("kind") - len(ASSISTANT)
    placed = (
        rows.withColumn("speakers", F.collect_set(F.when(~F.col("is_context"), F.col("role"))).over(Window.partitionBy("conv_id")))
        .withColumn("place", F.row_number().over(part.orderBy(F.col("turn").asc_nulls_last(), "role", "said")))
        .withColumn("end", F.sum(length).over(in_order) - F.row_number().over(own_in_order) * shorter)
        .withColumn("start", F.col("end") - F.length("said") - len(END))
    )
    whole = placed.groupBy("conv_id", "part").agg(
        F.first("speakers").alias("speakers"),
        F.sort_array(F.collect_list(F.struct("place", "role", "kind", "said", "start", "end"))).alias("turns"))
    seen = whole.select("conv_id", "part", "turns", F.explode("speakers").alias("speaker"))

    def message(turn: Column) -> Column:
        kind = F.when(turn["role"] == F.col("speaker"), ASSISTANT).otherwise(turn["kind"])
        return F.concat(opening(kind), turn["said"], F.lit(END))

    own = F.filter("turns", lambda t: t["role"] == F.col("speaker"))
    return seen.select(
        "conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", message), "").alias("text"),
        F.transform(own, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("trained"))
