"""Quote-by-manufacturer tables for bid-propensity training and agency reports.

The dense table is every (quote, manufacturer) pair, so its size is quotes
times manufacturers.  Manufacturer profiles are a small, slowly growing
table, so the product broadcasts them if the caller says, having counted
them, that they are few; else it is a shuffled Cartesian product.  Everything that
only needs the pairs labelled 1 (per-manufacturer bid sums, per-agency
counts) is computed from the sparse (quote, manufacturer) edges instead of
summing over the product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.functions.columns import country_iso

#: Manufacturers up to which callers should let them be broadcast.
MAX_BROADCAST_MANUFACTURERS = 200_000

PAIR_COLUMNS = ["post_id_quote", "post_id_project", "post_id_manuf", "agency", "country",
                "req_milling", "req_turning", "cnc_milling", "cnc_turning", "is_manuf_bid"]


def quoted_projects(quotes: DataFrame, projects: DataFrame) -> DataFrame:
    """Quotes joined to the project they name (quotes of unknown projects drop out)."""
    return quotes.select(F.col("post_id").alias("post_id_quote"), F.col("project").alias("post_id_project"),
                         "competing_manufacturers").join(
        projects.select(F.col("post_id").alias("post_id_project"), "agency", "req_milling", "req_turning"),
        "post_id_project", "inner")


def _manufacturer_side(manufacturers: DataFrame) -> DataFrame:
    return manufacturers.select(F.col("post_id").alias("post_id_manuf"),
                                country_iso("country").alias("country"), "cnc_milling", "cnc_turning")


def _product(left: DataFrame, manufacturers: DataFrame, few: bool) -> DataFrame:
    """Left rows times manufacturer rows, the manufacturers broadcast where they are few."""
    return left.crossJoin(F.broadcast(manufacturers) if few else manufacturers)


def manufacturer_edges(qp: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Sparse (quote, manufacturer) edges: a manufacturer competing on a quote, counted once."""
    known = manufacturers.select(F.col("post_id").alias("post_id_manuf"))
    return (qp.select("post_id_quote", "post_id_project", "agency",
                      F.explode(F.array_distinct("competing_manufacturers")).alias("post_id_manuf"))
            .join(known, "post_id_manuf", "left_semi"))


def project_manufacturer_pairs(quotes: DataFrame, projects: DataFrame, manufacturers: DataFrame,
                               few: bool) -> DataFrame:
    """Dense quote-by-manufacturer table; ``is_manuf_bid`` 1 where the manufacturer competed."""
    qp = quoted_projects(quotes, projects)
    pairs = _product(qp, _manufacturer_side(manufacturers), few)
    return pairs.select(
        *PAIR_COLUMNS[:-1],
        F.coalesce(F.array_contains("competing_manufacturers", F.col("post_id_manuf")), F.lit(False))
        .cast("int").alias("is_manuf_bid"))


def manufacturer_bid_sums(quotes: DataFrame, projects: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per manufacturer, the number of quoted projects' quotes it competed on (sparse count)."""
    edges = manufacturer_edges(quoted_projects(quotes, projects), manufacturers)
    return edges.groupBy("post_id_manuf").agg(F.count("*").alias("manuf_num_bids"))


def active_manufacturers(quotes: DataFrame, projects: DataFrame, manufacturers: DataFrame, threshold: int = 4) -> DataFrame:
    """The manufacturers whose bid sum reaches a threshold, with their capabilities."""
    sums = manufacturer_bid_sums(quotes, projects, manufacturers).where(F.col("manuf_num_bids") >= threshold)
    return _manufacturer_side(manufacturers).join(sums, "post_id_manuf", "left_semi")


def active_manufacturer_pairs(quotes: DataFrame, projects: DataFrame, manufacturers: DataFrame, few: bool,
                              thresholds: Sequence[int] = (4,)) -> DataFrame:
    """Pairs of manufacturers whose bid sum reaches a threshold, with that sum; once per threshold reached.

    The sums come from the sparse edges, and inactive manufacturers are
    removed before the product is formed.
    """
    reached = F.filter(F.array(*[F.lit(t).cast("bigint") for t in thresholds]), lambda t: t <= F.col("manuf_num_bids"))
    sums = manufacturer_bid_sums(quotes, projects, manufacturers).select(
        "post_id_manuf", "manuf_num_bids", F.explode(reached).alias("threshold"))
    active = _manufacturer_side(manufacturers).join(sums, "post_id_manuf", "inner")
    pairs = _product(quoted_projects(quotes, projects), active, few)
    return pairs.select(
        "threshold",
        *PAIR_COLUMNS[:-1],
        F.coalesce(F.array_contains("competing_manufacturers", F.col("post_id_manuf")), F.lit(False))
        .cast("int").alias("is_manuf_bid"),
        "manuf_num_bids")


def capability_labeled_pairs(active: DataFrame) -> DataFrame:
    """Zero the bid label where the manufacturer lacks a capability the project requires."""
    incapable = (F.col("cnc_milling") < F.col("req_milling")) | (F.col("cnc_turning") < F.col("req_turning"))
    return active.withColumn("is_manuf_bid",
                             F.when(incapable, F.lit(0)).otherwise(F.col("is_manuf_bid")))


def agency_manufacturer_bids(quotes: DataFrame, projects: DataFrame, manufacturers: DataFrame,
                             few: bool) -> DataFrame:
    """Per agency and manufacturer, quotes competed on; every pair present, zeros included.

    Counts come from the sparse edges; the agency-by-manufacturer grid is
    the product of the distinct agencies with the manufacturers.
    """
    qp = quoted_projects(quotes, projects).where(F.col("agency").isNotNull())
    counts = manufacturer_edges(qp, manufacturers).groupBy("agency", "post_id_manuf") \
        .agg(F.count("*").alias("num_bids"))
    grid = _product(qp.select("agency").distinct(),
                    manufacturers.select(F.col("post_id").alias("post_id_manuf")), few)
    return grid.join(counts, ["agency", "post_id_manuf"], "left").select(
        "agency", "post_id_manuf", F.coalesce("num_bids", F.lit(0)).cast("bigint").alias("num_bids"))
