"""Typed marketplace entities: quotes, bids, projects, manufacturers, agencies and user roles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import (
    calendar_parts, decode_id_list, elapsed_days, parse_day, to_int_or, token_count,
    truncated_long,
)
from partwise.operators.attributes import pivot_posts

# Test accounts: quote agencies (text ids) and manufacturer profiles.
TEST_AGENCIES = ("216", "439")
TEST_MANUFACTURERS = (437, 590, 708, 1268, 24840)

QUOTE_KEYS = ("agency", "project", "bids", "chosen_bids")
BID_KEYS = ("manufacturer", "bid_parts_0_won", "bid_parts_0_price")
AGENCY_KEYS = ("engineers",)
MANUFACTURER_POST_KEYS = ("certifications", "cnc_turning_notes")
MANUFACTURER_POST_COLUMNS = ("post_author", "post_title", "post_status", "post_date", "post_date_gmt",
                             "post_modified_gmt")

CAPABILITY_TEXT_COLUMNS = (
    "conventional_milling", "conventional_turning", "sheet_metal_press_break",
    "sheet_metal_punching", "sheet_metal_weldings", "preffered_type_full_turnkey",
    "preffered_type_assemblies",
)

def _empty_ids():
    return F.array().cast("array<bigint>")


def exclude_ids(df: DataFrame, column: str, ids: Sequence) -> DataFrame:
    """Drop rows whose column is one of ``ids``; null keys stay."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(ids)))


def bid_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Typed bid posts: manufacturer id, chosen flag (won text exactly '1') and date parts."""
    wide = pivot_posts(posts, postmeta, "bid", BID_KEYS, ["post_status", "post_date"])
    return wide.select(
        "post_id",
        to_int_or("manufacturer", None, "bigint").alias("manufacturer"),
        F.when(F.col("bid_parts_0_won") == "1", 1).otherwise(0).alias("is_chosen"),
        "post_status", "post_date",
    ).withColumns(calendar_parts("post_date", "post_date"))


def quote_bids(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Quotes with their agency, project and decoded bid lists; test agencies removed."""
    wide = exclude_ids(pivot_posts(posts, postmeta, "quote", QUOTE_KEYS), "agency", TEST_AGENCIES)
    return wide.select(
        "post_id", "agency", to_int_or("project", None, "bigint").alias("project"),
        decode_id_list("bids").alias("bids"), decode_id_list("chosen_bids").alias("chosen_bids"),
    )


def quote_table(posts: DataFrame, postmeta: DataFrame, bids: DataFrame) -> DataFrame:
    """Typed quotes with decoded bid lists resolved to manufacturers.

    ``competing_manufacturers`` / ``winning_manufacturers``: manufacturers of
    the distinct listed ids that are bid posts, in bid-id order (a
    manufacturer with two bids appears twice).  Both lists come from one
    explode, one join with the bids and one aggregation per quote.
    """
    quotes = quote_bids(posts, postmeta)
    listed = quotes.select(
        "post_id",
        F.explode(F.array_union(
            F.transform(F.array_distinct("bids"), lambda b: F.struct(F.lit(0).alias("w"), b.alias("bid"))),
            F.transform(F.array_distinct("chosen_bids"), lambda b: F.struct(F.lit(1).alias("w"), b.alias("bid"))),
        )).alias("e"),
    ).select("post_id", F.col("e.w").alias("w"), F.col("e.bid").alias("bid"))
    makers = bids.select(F.col("post_id").alias("bid"), "manufacturer") \
        .where(F.col("manufacturer").isNotNull())
    resolved = listed.join(makers, "bid").groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("w") == 0, F.struct("bid", "manufacturer")))).alias("c"),
        F.array_sort(F.collect_list(F.when(F.col("w") == 1, F.struct("bid", "manufacturer")))).alias("k"),
    ).select(
        "post_id",
        F.transform("c", lambda s: s["manufacturer"]).alias("competing_manufacturers"),
        F.transform("k", lambda s: s["manufacturer"]).alias("winning_manufacturers"),
    )
    out = quotes.join(resolved, "post_id", "left")
    return out.select(
        "post_id", "agency", "project", "bids", "chosen_bids",
        F.coalesce("competing_manufacturers", _empty_ids()).alias("competing_manufacturers"),
        F.coalesce("winning_manufacturers", _empty_ids()).alias("winning_manufacturers"),
    ).withColumns({
        "num_candidates": F.size("competing_manufacturers").cast("int"),
        "is_bid_chosen": F.size("chosen_bids") > 0,
    })


def project_table(raw_projects: DataFrame, posts: DataFrame, raw_parts: DataFrame,
                  quotes: DataFrame) -> DataFrame:
    """Typed projects with dates, elapsed days, part counts, total quantity and quote count.

    ``total_quantity_of_parts`` sums raw part quantities over the listed ids
    (repeats add again, unknown ids add 0).  ``is_quote_carried_out`` is the
    number of quotes naming the project.
    """
    created = posts.where(F.col("post_type") == "project").select(
        F.col("ID").alias("post_id"), F.col("post_date").alias("project_creation_date"))
    projects = raw_projects.join(created, "post_id", "inner").select(
        "post_id", "agency", "project_creation_date", "parts",
        parse_day("approval_date").alias("approval_date"),
        *[to_int_or(c, 0).alias(c) for c in ("req_milling", "req_turning", "one_manufacturer")],
    )
    quantities = raw_parts.select(F.col("post_id").alias("part_id"),
                                  F.coalesce(truncated_long("quantity"), F.lit(0)).alias("q"))
    totals = (projects.select("post_id", F.explode(decode_id_list("parts")).alias("part_id"))
              .join(quantities, "part_id", "left")
              .groupBy("post_id").agg(F.sum(F.coalesce("q", F.lit(0))).alias("total_quantity_of_parts")))
    quote_counts = quotes.where(F.col("project").isNotNull()).groupBy(
        F.col("project").alias("post_id")).agg(F.count("*").alias("is_quote_carried_out"))
    return (projects.join(totals, "post_id", "left").join(quote_counts, "post_id", "left")
            .select(
                "post_id", "agency", "project_creation_date", "approval_date",
                elapsed_days("project_creation_date", "approval_date")
                .alias("num_days_from_creation_to_approval"),
                "req_milling", "req_turning", "one_manufacturer",
                token_count("parts").alias("num_distinct_parts"),
                F.coalesce("total_quantity_of_parts", F.lit(0)).cast("bigint")
                .alias("total_quantity_of_parts"),
                F.coalesce("is_quote_carried_out", F.lit(0)).cast("bigint")
                .alias("is_quote_carried_out"),
            ))


def user_entity_roles(usermeta: DataFrame) -> DataFrame:
    """Zero to two rows per user: its manufacturer and agency relations.

    Per user (in ``umeta_id`` order) the first non-empty ``rel_manufacturer``
    and ``rel_agency`` values count.  Manufacturer status comes from the
    first ``wp_capabilities`` value: 'vendor' if it holds ``"vendor"`` (with
    the quotes), else 'pending_vendor' likewise, else ''.  One aggregation
    per user; ``min_by`` with a conditional ordering key picks the first row.
    """
    k, v, order = F.col("meta_key"), F.col("meta_value"), F.col("umeta_id")

    def first(key, nonempty=True):
        cond = (k == key) & (v.isNotNull() & (v != "") if nonempty else F.lit(True))
        return F.min_by(v, F.when(cond, order))

    per_user = usermeta.where(k.isin("rel_manufacturer", "rel_agency", "wp_capabilities")) \
        .groupBy("user_id").agg(
            first("rel_manufacturer").alias("m"), first("rel_agency").alias("a"),
            first("wp_capabilities", nonempty=False).alias("cap"))
    cap = F.col("cap")
    status = (F.when(cap.contains('"vendor"'), "vendor")
              .when(cap.contains('"pending_vendor"'), "pending_vendor").otherwise(""))
    rows = F.filter(F.array(
        F.struct(F.lit("manufacturer").alias("user_type"), F.col("m").alias("v"),
                 status.alias("user_type_status")),
        F.struct(F.lit("agency").alias("user_type"), F.col("a").alias("v"),
                 F.lit(None).cast("string").alias("user_type_status")),
    ), lambda r: r["v"].isNotNull())
    return per_user.select("user_id", F.inline(rows)).select(
        "user_id", "user_type", to_int_or("v", None, "bigint").alias("user_type_post_id"),
        "user_type_status")


def manufacturer_table(raw: DataFrame, posts: DataFrame, quotes: DataFrame,
                       roles: DataFrame) -> DataFrame:
    """Cleaned manufacturer profiles with post data, participation count and vendor status."""
    clean = exclude_ids(raw, "post_id", TEST_MANUFACTURERS).select(
        "post_id", "country",
        F.when(F.col("vendors") == "", F.lit(0).cast("bigint"))
        .otherwise(to_int_or("vendors", None, "bigint")).alias("vendors"),
        F.coalesce("house", F.lit("")).alias("house"),
        to_int_or("cnc_milling", 0).alias("cnc_milling"),
        to_int_or("cnc_turning", 0).alias("cnc_turning"),
        F.coalesce("cnc_turning_notes", F.lit("")).alias("cnc_turning_notes"),
        *[F.coalesce(c, F.lit("0")).alias(c) for c in CAPABILITY_TEXT_COLUMNS],
    )
    profile = posts.where(F.col("post_type") == "manufacturer").select(
        F.col("ID").alias("post_id"), F.col("post_title").alias("manufacturer_name"),
        F.col("post_date").alias("manufacturer_creation_date"))
    participation = manufacturer_counts(quotes, "competing_manufacturers", "participation_count")
    status = roles.where((F.col("user_type") == "manufacturer") & F.col("user_type_post_id").isNotNull()) \
        .groupBy(F.col("user_type_post_id").alias("post_id")).agg(
            F.when(F.bool_or(F.col("user_type_status") == "vendor"), "vendor")
            .when(F.bool_or(F.col("user_type_status") == "pending_vendor"), "pending_vendor")
            .alias("vendor_status"))
    return (clean.join(profile, "post_id", "left").join(participation, "post_id", "left")
            .join(status, "post_id", "left")
            .withColumn("participation_count",
                        F.coalesce("participation_count", F.lit(0)).cast("bigint")))


def manufacturer_counts(quotes: DataFrame, list_column: str, name: str) -> DataFrame:
    """How often each manufacturer id occurs across a list column of the quotes."""
    return (quotes.select(F.explode(list_column).alias("post_id"))
            .groupBy("post_id").agg(F.count("*").alias(name)))


def agency_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Agency posts: name from the post title and decoded engineer ids."""
    wide = pivot_posts(posts, postmeta, "agency", AGENCY_KEYS, ["post_title"])
    return wide.select("post_id", F.coalesce("post_title", F.lit("")).alias("agency_name"),
                       decode_id_list(F.coalesce("engineers", F.lit(""))).alias("engineers"))


def manufacturer_post_table(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Manufacturer posts: decoded certifications, turning notes ('' if missing) and the post's own columns."""
    wide = pivot_posts(posts, postmeta, "manufacturer", MANUFACTURER_POST_KEYS, MANUFACTURER_POST_COLUMNS)
    return wide.select("post_id", decode_id_list("certifications").alias("certifications"),
                       F.coalesce("cnc_turning_notes", F.lit("")).alias("cnc_turning_notes"),
                       *MANUFACTURER_POST_COLUMNS)


def bid_prices(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Bid posts with a finite price above 0; only the price attribute rows are read."""
    bids = posts.where(F.col("post_type") == "bid").select(F.col("ID").alias("bid"))
    current = postmeta.where(F.col("meta_key") == "bid_parts_0_price").groupBy(F.col("post_id").alias("bid")).agg(
        F.trim(F.max_by("meta_value", "meta_id")).try_cast("double").alias("price"))
    return current.where((F.col("price") > 0) & (F.col("price") < float("inf"))).join(bids, "bid", "left_semi")


def quote_price_competition(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Per quote, the range of its bids' prices and the rank of the cheapest chosen bid among them.

    The prices gathered per quote are never more than the bids its own row lists.
    """
    listed = quotes.select("post_id", "bids", "chosen_bids",
                           F.explode(F.array_union("bids", "chosen_bids")).alias("bid")).select(
        "post_id", "bid", F.array_contains("bids", F.col("bid")).alias("competes"),
        F.array_contains("chosen_bids", F.col("bid")).alias("chosen"))
    priced = listed.join(prices, "bid").groupBy("post_id").agg(
        F.collect_list(F.when(F.col("competes"), F.col("price"))).alias("prices"),
        F.min(F.when(F.col("chosen"), F.col("price"))).alias("winning_price"))
    cheaper = F.size(F.filter("prices", lambda p: p < F.col("winning_price")))
    return quotes.select("post_id").join(priced, "post_id", "left").select(
        "post_id",
        F.size(F.coalesce("prices", F.array().cast("array<double>"))).cast("bigint").alias("num_priced_bids"),
        F.array_min("prices").alias("lowest_price"), F.array_max("prices").alias("highest_price"),
        "winning_price",
        F.when(F.col("winning_price").isNotNull(), cheaper + 1).cast("bigint").alias("winning_rank"))
