"""Report and table jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``<name>.parquet`` each) and returns the job's result as a lazy DataFrame
with a fixed column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.columns import (
    PART_COUNT_EDGES, TOTAL_QUANTITY_EDGES, country_iso, interval_label,
)
from partwise.operators import attributes, drawings, entities, pairs, parts, purchasing, quality, reports
from partwise.plans.marketplace import Marketplace, select_columns

FLAT_COLUMNS = [c for c, _ in drawings.FLAT_COLUMNS]
SUMMARY_COLUMNS = ["name", "number_of_rows", "number_of_pages", "number_of_nominal_sizes",
                   "average_tolerance", "tolerance_01", "tolerance_001", "tolerance_0001",
                   "material_category_level_1_set", "material_category_level_2_set",
                   "material_category_level_3_set", "enclosing_cuboid_volumes_set"]
PART_COLUMNS = ["post_id", "name", "unit_price", "quantity", "coc", "material",
                "machining_process", "cad_name", "status", "type", "price_bucket",
                "quantity_bucket"]
QUOTE_COLUMNS = ["post_id", "agency", "project", "bids", "chosen_bids", "competing_manufacturers",
                 "winning_manufacturers", "num_candidates", "is_bid_chosen"]
BID_COLUMNS = ["post_id", "manufacturer", "is_chosen", "post_status", "post_date", "post_date_year",
               "post_date_month", "post_date_day", "post_date_year_month", "post_date_Ym"]
PROJECT_COLUMNS = ["post_id", "agency", "project_creation_date", "approval_date",
                   "num_days_from_creation_to_approval", "req_milling", "req_turning",
                   "one_manufacturer", "num_distinct_parts", "total_quantity_of_parts",
                   "is_quote_carried_out"]
MANUFACTURER_COLUMNS = ["post_id", "country", "vendors", "house", "cnc_milling", "cnc_turning",
                        "cnc_turning_notes", "conventional_milling", "conventional_turning",
                        "sheet_metal_press_break", "sheet_metal_punching", "sheet_metal_weldings",
                        "preffered_type_full_turnkey", "preffered_type_assemblies",
                        "manufacturer_name", "manufacturer_creation_date", "participation_count",
                        "vendor_status"]


def _m(spark: SparkSession, root: str) -> Marketplace:
    return Marketplace(spark, root)


# -- drawings ---------------------------------------------------------------------

def flat_drawings(spark: SparkSession, root: str) -> DataFrame:
    """Flat drawing rows: one per page, canvas and measure."""
    return select_columns(_m(spark, root).flat_drawings, FLAT_COLUMNS)


def drawing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per drawing name: counts, tolerance bands, mean tolerance, material and volume sets."""
    return select_columns(_m(spark, root).drawing_summary, SUMMARY_COLUMNS)


def drawing_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Drawing JSON files that do not parse or have the wrong top-level shape, with the reason."""
    return drawings.quarantine_files(_m(spark, root).t["drawing_files"])


def hidden_drawing_report(spark: SparkSession, root: str) -> DataFrame:
    """Drawings below a directory starting with '_', which file listing skips, with their file
    counts.
    """
    return drawings.hidden_drawings(_m(spark, root).t["drawing_files"]).select(
        "result_dir_full_path", "name", "file_count")


# -- parts ----------------------------------------------------------------------------

def part_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed part posts: price and quantity sentinels (-1), 'None' for a missing coc, price and
    quantity buckets.
    """
    return select_columns(_m(spark, root).parts, PART_COLUMNS)


def part_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per part: drawings its name prefixes (count, found flag, sorted names), first match's
    materials and a material consistency flag.
    """
    m = _m(spark, root)
    return select_columns(m.enriched_parts.join(m.matched_names, "name", "left"), ["post_id"] + parts.MATCH_COLUMNS)


def part_mean_features(spark: SparkSession, root: str) -> DataFrame:
    """Per part: unweighted means of the matched drawings' size counts, tolerances, band counts and
    pages, with exponential bucket labels.
    """
    return select_columns(_m(spark, root).enriched_parts, ["post_id"] + parts.MEAN_COLUMNS)


def part_volume_features(spark: SparkSession, root: str) -> DataFrame:
    """Per part: the largest enclosing-cuboid volume over matched drawings, its bucket, logarithm
    and cube root, and the volume sets.
    """
    m = _m(spark, root)
    return select_columns(m.enriched_parts.join(m.matched_lists, "name", "left"), ["post_id"] + parts.VOLUME_COLUMNS)


def price_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Parts with a matched drawing, positive volume and positive price, with model features."""
    return select_columns(_m(spark, root).price_training, parts.TRAINING_COLUMNS)


def part_prefix_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (part post, drawing name) pair where the drawing name starts with the part name
    (literal, case-sensitive).
    """
    m = _m(spark, root)
    return parts.prefix_pairs(m.parts, m.part_names, m.drawing_names)


def drawing_coverage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per part creation month: parts, parts with a matched drawing and the coverage percentage."""
    m = _m(spark, root)
    return reports.drawing_coverage_by_month(parts.covered_parts(m.parts, m.part_names, m.drawing_names), m.posts)


def price_by_material(spark: SparkSession, root: str) -> DataFrame:
    """Per first-match level-1 material set of the training table: part count and mean, minimum and
    maximum unit price.
    """
    return reports.price_by_material(_m(spark, root).price_training)


# -- posts and entities -----------------------------------------------------------

def quote_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed quotes with decoded bid lists, competing and winning manufacturers and candidate
    counts; test agencies removed.
    """
    return select_columns(_m(spark, root).quotes, QUOTE_COLUMNS)


def bid_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed bids with manufacturer, chosen flag, status and calendar parts of the bid date."""
    return select_columns(_m(spark, root).bids, BID_COLUMNS)


def project_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed projects: creation and approval dates, elapsed days, requirements, part count, total
    part quantity and quote flag.
    """
    return select_columns(_m(spark, root).projects, PROJECT_COLUMNS)


def project_bins(spark: SparkSession, root: str) -> DataFrame:
    """Per project, interval labels for its part count and total part quantity."""
    return _m(spark, root).projects.select(
        "post_id",
        interval_label("num_distinct_parts", PART_COUNT_EDGES).alias("num_distinct_parts_binned"),
        interval_label("total_quantity_of_parts", TOTAL_QUANTITY_EDGES)
        .alias("total_quantity_of_parts_binned"))


def manufacturer_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned manufacturer profiles with capability defaults, post name and date, participation
    count and vendor status; test accounts removed.
    """
    return select_columns(_m(spark, root).manufacturers, MANUFACTURER_COLUMNS)


def agency_table(spark: SparkSession, root: str) -> DataFrame:
    """Agency posts with their name and decoded engineer lists."""
    return _m(spark, root).agencies.select("post_id", "agency_name", "engineers")


def user_entity_roles(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the manufacturer and agency they belong to and whether they are a vendor, from
    user attributes.
    """
    return _m(spark, root).user_roles


def decoded_id_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every id-list attribute (bids, chosen bids, engineers, certifications) decoded into an
    integer list.
    """
    return attributes.decoded_id_lists(_m(spark, root).postmeta)


def repeated_attribute_keys(spark: SparkSession, root: str) -> DataFrame:
    """Post attribute keys that occur in more than one attribute row, with the count and the
    winning (latest) row.
    """
    return attributes.repeated_attribute_keys(_m(spark, root).postmeta)


def attribute_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per post type, the visible attribute keys and how many posts carry each; it fixes the wide
    tables' columns.
    """
    m = _m(spark, root)
    return attributes.attribute_key_inventory(m.posts, m.postmeta)


def manufacturer_country_iso(spark: SparkSession, root: str) -> DataFrame:
    """Each manufacturer's raw country text and its standardized two-letter code (null when
    unknown).
    """
    return _m(spark, root).t["wp_manufacturers"].select(
        "post_id", "country", country_iso("country").alias("country_iso"))


# -- pairs --------------------------------------------------------------------------

def project_manufacturer_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Dense quote-by-manufacturer table, labelled 1 where the manufacturer competed on the quote.
    """
    return _m(spark, root).pairs()


def active_manufacturer_pairs(spark: SparkSession, root: str, thresholds=(1, 4)) -> DataFrame:
    """Quote-manufacturer pairs of manufacturers whose bid count reaches each threshold, with that
    count.
    """
    return _m(spark, root).active_pairs(*thresholds).select(
        "threshold", "post_id_quote", "post_id_project", "post_id_manuf", "is_manuf_bid", "manuf_num_bids")


def capability_labeled_pairs(spark: SparkSession, root: str, threshold: int = 4) -> DataFrame:
    """Active pairs at one threshold, the bid label forced to 0 where the manufacturer lacks a
    required capability.
    """
    return pairs.capability_labeled_pairs(_m(spark, root).active_pairs(threshold)).select(
        "post_id_quote", "post_id_project", "post_id_manuf", "req_milling", "req_turning",
        "cnc_milling", "cnc_turning", "is_manuf_bid", "manuf_num_bids")


def agency_manufacturer_bids(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and manufacturer, quotes of the agency's projects the manufacturer competed on;
    zero pairs included.
    """
    return _m(spark, root).agency_bids()


# -- reports --------------------------------------------------------------------------

def monthly_bid_success(spark: SparkSession, root: str) -> DataFrame:
    """Per bid month and manufacturer: lost, won and total bids and the success percentage."""
    return reports.monthly_bid_success(_m(spark, root).bids)


def monthly_project_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per project creation month: projects, projects with a quote, approved projects and the
    conversion percentages.
    """
    return reports.monthly_project_funnel(_m(spark, root).projects)


def monthly_new_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    """Number of manufacturers per creation month; undated ones under '0-0'."""
    return reports.monthly_new_manufacturers(_m(spark, root).manufacturers)


def success_by_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per number of competing candidates: quotes with and without a chosen bid and the success
    percentage.
    """
    return reports.success_by_candidates(_m(spark, root).quotes)


def agency_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per agency: projects, projects with a quote, approved projects and conversion percentages."""
    return reports.agency_conversion(_m(spark, root).projects)


def manufacturer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per manufacturer: quotes competed on, quotes won, win percentage, country code and vendor
    status.
    """
    m = _m(spark, root)
    return reports.manufacturer_scorecard(m.manufacturers, m.quotes)


def quote_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Per quote: number of bid posts and hours from the quote's creation to its first bid."""
    m = _m(spark, root)
    return reports.quote_response_times(m.quotes, m.posts)


def referenced_bid_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bid ids named by any quote's bid or chosen-bid list."""
    return reports.referenced_bid_ids(_m(spark, root).quotes)


def duplicate_quote_check(spark: SparkSession, root: str) -> DataFrame:
    """Projects named by more than one quote, with the number of quotes."""
    return reports.duplicate_quote_check(_m(spark, root).quotes)


# -- purchase orders --------------------------------------------------------------

def po_prices_by_memo(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase-order memo: rate minimum, maximum, count and mean, quantity range and
    currencies in line order.
    """
    return _m(spark, root).po_by_memo.select("memo", *purchasing.STAT_COLUMNS, "Currencies")


def po_prices_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase-order item number: euro rate minimum, maximum, count and mean and quantity
    range.
    """
    return _m(spark, root).po_by_item.select("item_number", *purchasing.STAT_COLUMNS)


def main_spend_items(spark: SparkSession, root: str) -> DataFrame:
    """The purchased items that make up 80% of each currency's spend: where to negotiate."""
    return purchasing.main_spend_items(spark.read.parquet(f"{root}/po_lines.parquet"))


def po_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase-order line with its memo group's rate statistics and currency list."""
    m = _m(spark, root)
    return purchasing.po_group_stats(m.t["po_lines"], m.po_by_memo)


def part_po_prices(spark: SparkSession, root: str) -> DataFrame:
    """Parts with purchase-order price summaries attached by memo (= part name) and by item number
    (= part id).
    """
    return _m(spark, root).part_po_prices.select(
        "post_id", "name", "unit_price", "memo_average_Rate", "memo_min_Rate", "memo_max_Rate",
        "memo_num_duplicates", "item_average_Rate", "item_min_Rate", "item_max_Rate",
        "item_num_duplicates")


def po_price_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Matched parts with positive volume and a known mean purchase-order rate for their name."""
    m = _m(spark, root)
    return purchasing.po_price_training_table(m.enriched_parts, m.po_by_memo).select(
        "post_id", "name", "unit_price", "max_enclosing_cuboid_volume", "average_Rate", "min_Rate",
        "max_Rate", "num_duplicates")


def price_vs_po_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per part with a positive quoted price and a positive memo mean rate, the ratio of the two."""
    return purchasing.price_vs_po_rate(_m(spark, root).part_po_prices)


def quote_price_competition(spark: SparkSession, root: str) -> DataFrame:
    """Per quote, the range of bid prices and where the winning bid's price ranks among them."""
    m = _m(spark, root)
    return entities.quote_price_competition(m.quote_bids, entities.bid_prices(m.posts, m.postmeta))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """References between marketplace records whose target doesn't exist; joins would silently drop them."""
    m = _m(spark, root)
    return quality.dangling_references(m.posts, quality.marketplace_references(
        m.quote_bids, m.bids, m.t["wp_projects"], m.user_roles, m.t["po_lines_eur"], m.postmeta))
