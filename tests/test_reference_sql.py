"""Each table and report job equals its DuckDB reference SQL, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from compare import diff, duck

from partwise.plans import queries as q
from partwise.plans import reference_sql as r
from partwise.plans import sources_jobs as s

JOBS = {
    "flat_drawings": (q.flat_drawings, r.FLAT_DRAWINGS_SQL),
    "drawing_summary": (q.drawing_summary, r.DRAWING_SUMMARY_SQL),
    "drawing_file_quarantine": (q.drawing_file_quarantine, r.DRAWING_FILE_QUARANTINE_SQL),
    "hidden_drawing_report": (q.hidden_drawing_report, r.HIDDEN_DRAWING_REPORT_SQL),
    "part_table": (q.part_table, r.PART_TABLE_SQL),
    "part_match_summary": (q.part_match_summary, r.PART_MATCH_SUMMARY_SQL),
    "part_mean_features": (q.part_mean_features, r.PART_MEAN_FEATURES_SQL),
    "part_volume_features": (q.part_volume_features, r.PART_VOLUME_FEATURES_SQL),
    "price_training_table": (q.price_training_table, r.PRICE_TRAINING_TABLE_SQL),
    "part_prefix_matches": (q.part_prefix_matches, r.PART_PREFIX_MATCHES_SQL),
    "drawing_coverage_by_month": (q.drawing_coverage_by_month, r.DRAWING_COVERAGE_BY_MONTH_SQL),
    "price_by_material": (q.price_by_material, r.PRICE_BY_MATERIAL_SQL),
    "quote_table": (q.quote_table, r.QUOTE_TABLE_SQL),
    "bid_table": (q.bid_table, r.BID_TABLE_SQL),
    "project_table": (q.project_table, r.PROJECT_TABLE_SQL),
    "project_bins": (q.project_bins, r.PROJECT_BINS_SQL),
    "manufacturer_table": (q.manufacturer_table, r.MANUFACTURER_TABLE_SQL),
    "agency_table": (q.agency_table, r.AGENCY_TABLE_SQL),
    "user_entity_roles": (q.user_entity_roles, r.USER_ENTITY_ROLES_SQL),
    "decoded_id_lists": (q.decoded_id_lists, r.DECODED_ID_LISTS_SQL),
    "repeated_attribute_keys": (q.repeated_attribute_keys, r.REPEATED_ATTRIBUTE_KEYS_SQL),
    "attribute_key_inventory": (q.attribute_key_inventory, r.ATTRIBUTE_KEY_INVENTORY_SQL),
    "manufacturer_country_iso": (q.manufacturer_country_iso, r.MANUFACTURER_COUNTRY_ISO_SQL),
    "project_manufacturer_pairs": (q.project_manufacturer_pairs, r.PROJECT_MANUFACTURER_PAIRS_SQL),
    "active_manufacturer_pairs": (q.active_manufacturer_pairs, r.ACTIVE_MANUFACTURER_PAIRS_SQL),
    "capability_labeled_pairs": (q.capability_labeled_pairs, r.CAPABILITY_LABELED_PAIRS_SQL),
    "agency_manufacturer_bids": (q.agency_manufacturer_bids, r.AGENCY_MANUFACTURER_BIDS_SQL),
    "monthly_bid_success": (q.monthly_bid_success, r.MONTHLY_BID_SUCCESS_SQL),
    "monthly_project_funnel": (q.monthly_project_funnel, r.MONTHLY_PROJECT_FUNNEL_SQL),
    "monthly_new_manufacturers": (q.monthly_new_manufacturers, r.MONTHLY_NEW_MANUFACTURERS_SQL),
    "success_by_candidates": (q.success_by_candidates, r.SUCCESS_BY_CANDIDATES_SQL),
    "agency_conversion": (q.agency_conversion, r.AGENCY_CONVERSION_SQL),
    "manufacturer_scorecard": (q.manufacturer_scorecard, r.MANUFACTURER_SCORECARD_SQL),
    "quote_response_times": (q.quote_response_times, r.QUOTE_RESPONSE_TIMES_SQL),
    "referenced_bid_ids": (q.referenced_bid_ids, r.REFERENCED_BID_IDS_SQL),
    "duplicate_quote_check": (q.duplicate_quote_check, r.DUPLICATE_QUOTE_CHECK_SQL),
    "po_prices_by_memo": (q.po_prices_by_memo, r.PO_PRICES_BY_MEMO_SQL),
    "po_prices_by_item": (q.po_prices_by_item, r.PO_PRICES_BY_ITEM_SQL),
    "main_spend_items": (q.main_spend_items, r.MAIN_SPEND_ITEMS_SQL),
    "po_group_stats": (q.po_group_stats, r.PO_GROUP_STATS_SQL),
    "part_po_prices": (q.part_po_prices, r.PART_PO_PRICES_SQL),
    "po_price_training_table": (q.po_price_training_table, r.PO_PRICE_TRAINING_TABLE_SQL),
    "price_vs_po_rate": (q.price_vs_po_rate, r.PRICE_VS_PO_RATE_SQL),
    "delete_trash_posts": (s.delete_where, r.DELETE_TRASH_POSTS_SQL),
    "ingest_drawings_written": (s.ingest_drawings, r.FLAT_DRAWINGS_SQL),
    "summarize_drawings_written": (s.summarize_drawings, r.DRAWING_SUMMARY_SQL),
    "price_training_table_written": (s.price_training_table, r.PRICE_TRAINING_TABLE_SQL),
}


def _check(spark, root, name):
    job, sql = JOBS[name]
    n_spark, n_duck, only_spark, only_duck = diff(job(spark, root), duck(root), sql)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert n_spark == n_duck


@pytest.mark.parametrize("name", sorted(JOBS))
def test_smallest_tables(spark, smallest, name):
    _check(spark, smallest, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd, name):
    _check(spark, odd, name)
