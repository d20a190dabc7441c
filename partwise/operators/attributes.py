"""Entity-attribute-value handling for posts and their attribute rows.

Posts of every entity type share one id space; their attributes arrive as
``(meta_id, post_id, meta_key, meta_value)`` text rows, where a later
``meta_id`` for the same ``(post_id, meta_key)`` is an edit.  These helpers
resolve the current value per key and pivot posts of one type into a wide
table with one column per requested key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import decode_id_list, null_nan, truncated_long

ID_LIST_KEYS = ("bids", "chosen_bids", "engineers", "certifications")
WHOLE_NUMBER_KEYS = ("quantity",)
DECIMAL_KEYS = ("unit_price", "target_price")


def visible_key(key: str = "meta_key"):
    """Keys that are non-empty and do not start with '_' (internal keys)."""
    k = F.col(key)
    return k.isNotNull() & (k != "") & ~k.startswith("_")


def current_attributes(postmeta: DataFrame, keep_internal: bool = False) -> DataFrame:
    """One row per ``(post_id, meta_key)``: the value of the highest ``meta_id``.

    Null and empty keys are dropped; internal keys (leading '_') are kept
    only when ``keep_internal``.  The grouping has a handful of rows per key,
    so partial aggregation keeps the shuffle to about one row per key.
    """
    keyed = postmeta.where(F.col("meta_key").isNotNull() & (F.col("meta_key") != ""))
    if not keep_internal:
        keyed = keyed.where(~F.col("meta_key").startswith("_"))
    return keyed.groupBy("post_id", "meta_key").agg(
        F.max("meta_id").alias("meta_id"),
        F.max_by("meta_value", "meta_id").alias("meta_value"),
    )


def pivot_posts(posts: DataFrame, postmeta: DataFrame, post_type: str,
                keys: Sequence[str], post_columns: Sequence[str] = ()) -> DataFrame:
    """Wide table of posts of one type: ``post_id``, the chosen post columns, one text column per key.

    Only posts with at least one visible attribute appear.  Each key's value
    is the one with the highest ``meta_id``, taken in a single aggregation
    with ``max_by(value, when(key matches, meta_id))`` so the attribute rows
    are shuffled once, on ``post_id``.  Keys absent from a post give null.
    """
    typed = posts.where(F.col("post_type") == post_type).select(
        F.col("ID").alias("post_id"), *post_columns)
    meta = postmeta.where(visible_key()).join(typed.select("post_id"), "post_id", "left_semi")
    aggs = [F.max_by("meta_value", F.when(F.col("meta_key") == k, F.col("meta_id"))).alias(k)
            for k in keys]
    wide = meta.groupBy("post_id").agg(*aggs) if aggs else meta.select("post_id").distinct()
    return wide.join(typed, "post_id", "inner")


def attribute_key_inventory(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Per post type, each visible key and how many distinct posts carry it."""
    meta = postmeta.where(visible_key()).select("post_id", "meta_key").distinct()
    return (meta.join(posts.select(F.col("ID").alias("post_id"), "post_type"), "post_id")
            .groupBy("post_type", "meta_key").agg(F.count("*").alias("num_posts")))


def repeated_attribute_keys(postmeta: DataFrame) -> DataFrame:
    """``(post_id, meta_key)`` pairs with more than one row, and the winning ``meta_id``."""
    return (postmeta.where(F.col("meta_key").isNotNull() & (F.col("meta_key") != ""))
            .groupBy("post_id", "meta_key")
            .agg(F.count("*").alias("num_rows"), F.max("meta_id").alias("winning_meta_id"))
            .where(F.col("num_rows") > 1))


def decoded_id_lists(postmeta: DataFrame, keys: Sequence[str] = ID_LIST_KEYS) -> DataFrame:
    """Every id-list attribute decoded into ``array<bigint>`` (latest row per key)."""
    current = current_attributes(postmeta.where(F.col("meta_key").isin(list(keys))))
    return current.select("post_id", "meta_key", decode_id_list("meta_value").alias("ids"))


def posts_with_attributes(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Posts of a known type that have visible attributes, with the current ones as a map of text."""
    attributes = current_attributes(postmeta).groupBy("post_id").agg(
        F.map_from_entries(F.collect_list(F.struct("meta_key", "meta_value"))).alias("attributes"))
    return posts.where(F.col("post_type").isNotNull()).withColumnRenamed("ID", "post_id").join(attributes, "post_id")


def column_names(keys: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """A column name for each key: the key itself, with ``_`` appended while the name is taken.

    Names differing in case only count as equal, as they do in stored tables.
    """
    used, names = {t.lower() for t in taken}, {}
    for key in sorted(keys):
        name = key
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names[key] = name
    return names


def typed_attribute(key: str) -> Column:
    """An attribute of ``posts_with_attributes`` in its type; text that doesn't parse gives null."""
    text = F.col("attributes")[key]
    if key in ID_LIST_KEYS:
        return decode_id_list(text)
    if key in WHOLE_NUMBER_KEYS:
        return truncated_long(text)
    if key in DECIMAL_KEYS:
        return null_nan(F.trim(text).try_cast("double"))
    return text


def entity_table(typed_posts: DataFrame, post_type: str, keys: Iterable[str]) -> DataFrame:
    """Wide table of one post type: ``post_id``, the posts' own columns and a typed column per key."""
    own = [c for c in typed_posts.columns if c not in ("attributes", "post_type")]
    names = column_names(keys, own)
    return typed_posts.where(F.col("post_type") == post_type).select(
        *own, *[typed_attribute(key).alias(name) for key, name in names.items()])
