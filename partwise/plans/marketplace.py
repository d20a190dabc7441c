"""The marketplace model over one folder of source tables.

``Marketplace`` builds each derived table as a lazy DataFrame the first time
it is asked for and reuses that plan afterwards, so a job asking for several
outputs shares their common subplans.  Little is computed before an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators import drawings, entities, pairs, parts, purchasing, reports
from partwise.operators.attributes import current_attributes
from partwise.sources.tables import TableSet


class Marketplace:
    def __init__(self, spark: SparkSession, root: str, summary: DataFrame | None = None):
        self.spark = spark
        self.t = TableSet(spark, root)
        self._summary = summary

    # -- drawings -------------------------------------------------------------
    @cached_property
    def flat_drawings(self) -> DataFrame:
        return drawings.flatten_drawings(self.t["drawing_files"])

    @cached_property
    def drawing_summary(self) -> DataFrame:
        if self._summary is not None:
            return self._summary
        return drawings.summarize_drawings(self.flat_drawings)

    @cached_property
    def drawing_names(self) -> DataFrame:
        if self._summary is not None:
            return self._summary.select("name")
        return drawings.drawing_names(self.t["drawing_files"])

    # -- posts ----------------------------------------------------------------
    @cached_property
    def posts(self) -> DataFrame:
        return self.t["wp_posts"]

    @cached_property
    def postmeta(self) -> DataFrame:
        return self.t["wp_postmeta"]

    @cached_property
    def current_attributes(self) -> DataFrame:
        return current_attributes(self.postmeta)

    # -- parts ------------------------------------------------------------------
    @cached_property
    def parts(self) -> DataFrame:
        return parts.part_table(self.posts, self.postmeta)

    @cached_property
    def enriched_parts(self) -> DataFrame:
        """Parts with their drawing features; the sorted drawing names are stored when this is first asked for."""
        return parts.part_features(self.parts, self.drawing_summary, self.part_names, self.drawing_names)

    @cached_property
    def matched_names(self) -> DataFrame:
        return parts.match_lists(self.part_names, self.drawing_names)

    @cached_property
    def matched_lists(self) -> DataFrame:
        return parts.match_lists(self.part_names, self.drawing_summary.select("name", "enclosing_cuboid_volumes_set"))

    @cached_property
    def part_names(self) -> DataFrame:
        return parts.part_names(self.posts, self.postmeta)

    @cached_property
    def price_training(self) -> DataFrame:
        return parts.price_training_table(self.enriched_parts)

    # -- entities -------------------------------------------------------------
    @cached_property
    def bids(self) -> DataFrame:
        return entities.bid_table(self.posts, self.postmeta)

    @cached_property
    def quotes(self) -> DataFrame:
        return entities.quote_table(self.posts, self.postmeta, self.bids)

    @cached_property
    def quote_bids(self) -> DataFrame:
        return entities.quote_bids(self.posts, self.postmeta)

    @cached_property
    def projects(self) -> DataFrame:
        return entities.project_table(self.t["wp_projects"], self.posts, self.t["wp_parts"], self.quotes)

    @cached_property
    def user_roles(self) -> DataFrame:
        return entities.user_entity_roles(self.t["wp_usermeta"])

    @cached_property
    def manufacturers(self) -> DataFrame:
        return entities.manufacturer_table(self.t["wp_manufacturers"], self.posts, self.quotes,
                                           self.user_roles)

    @cached_property
    def agencies(self) -> DataFrame:
        return entities.agency_table(self.posts, self.postmeta)

    # -- purchase orders ------------------------------------------------------
    @cached_property
    def po_by_memo(self) -> DataFrame:
        return purchasing.po_prices_by_memo(self.t["po_lines"])

    @cached_property
    def po_by_item(self) -> DataFrame:
        return purchasing.po_prices_by_item(self.t["po_lines_eur"])

    @cached_property
    def part_po_prices(self) -> DataFrame:
        return purchasing.part_po_prices(self.parts.select("post_id", "name", "unit_price"),
                                         self.po_by_memo, self.po_by_item)

    # -- pairs ------------------------------------------------------------------
    @cached_property
    def few_manufacturers(self) -> bool:
        """Whether the manufacturers may be broadcast, judged by the rows of their source table."""
        return self.t["wp_manufacturers"].count() <= pairs.MAX_BROADCAST_MANUFACTURERS

    def pairs(self) -> DataFrame:
        return pairs.project_manufacturer_pairs(self.quotes, self.projects, self.manufacturers,
                                                self.few_manufacturers)

    def active_pairs(self, *thresholds: int) -> DataFrame:
        return pairs.active_manufacturer_pairs(self.quotes, self.projects, self.manufacturers,
                                               self.few_manufacturers, thresholds or (4,))

    def agency_bids(self) -> DataFrame:
        return pairs.agency_manufacturer_bids(self.quotes, self.projects, self.manufacturers,
                                              self.few_manufacturers)

    # -- reports ----------------------------------------------------------------
    def reports(self) -> dict[str, DataFrame]:
        return {
            "monthly_bid_success": reports.monthly_bid_success(self.bids),
            "monthly_project_funnel": reports.monthly_project_funnel(self.projects),
            "monthly_new_manufacturers": reports.monthly_new_manufacturers(self.manufacturers),
            "success_by_candidates": reports.success_by_candidates(self.quotes),
        }


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c) for c in columns])
