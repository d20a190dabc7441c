"""Key appends, deletes, one-hot columns, audits and catalogs on hand-built tables."""

from __future__ import annotations

import logging

import pytest

from partwise.operators import maintenance, quality, reports
from partwise.plans import sources_jobs
from partwise.sources.tables import files_state

SCHEMA = "k bigint, v string"


def test_append_new_keys_is_idempotent(spark, tmp_path):
    target = f"{tmp_path}/target"
    spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA).write.parquet(target)
    batch = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c2"), (None, "n")], SCHEMA)
    assert maintenance.append_new_keys(spark, target, batch, ["k"]) == 3
    assert maintenance.append_new_keys(spark, target, batch, ["k"]) == 0
    rows = sorted((r.k if r.k is not None else -1, r.v) for r in spark.read.parquet(target).collect())
    assert rows == [(-1, "n"), (1, "a"), (2, "b"), (3, "c"), (3, "c2")]


def test_delete_where_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "trash"), (2, None), (3, "publish"), (4, "trash")], SCHEMA)
    assert sorted(r.k for r in maintenance.delete_where(df, "v", "trash").collect()) == [2, 3]


def test_one_hot_columns(spark):
    df = spark.createDataFrame([(1, "milling"), (2, "turning"), (3, None), (4, "k")], SCHEMA)
    out = maintenance.one_hot_columns(df, "v")
    assert out.columns == ["k", "v", "k_value", "milling", "turning"]
    got = {r.k: (r.k_value, r.milling, r.turning) for r in out.collect()}
    assert got == {1: (False, True, False), 2: (False, False, True), 3: (False, False, False),
                   4: (True, False, False)}
    assert maintenance.one_hot_columns(df, "v", values=["turning"]).columns == ["k", "v", "turning"]
    many = spark.createDataFrame([(i, f"v{i}") for i in range(1001)], SCHEMA)
    assert len(maintenance.one_hot_columns(many, "v").columns) == 1003


def test_a_warning_for_each_project_with_several_quotes(spark, caplog):
    quotes = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (5, 9), (6, 9), (7, None)], "post_id long, project long")
    found = reports.warn_duplicate_quotes(reports.duplicate_quote_check(quotes), logging.getLogger("quotes"))
    assert found == 2
    assert sorted(r.getMessage() for r in caplog.records) == ["project 7 has 2 quotes", "project 9 has 3 quotes"]


def test_rewritten_tables_are_noticed(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "wp_posts.parquet"))
    before = files_state(spark, str(tmp_path))
    assert before == files_state(spark, str(tmp_path))
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "wp_posts.parquet"))
    assert before != files_state(spark, str(tmp_path))


def test_audit_counts_violations(spark):
    bad = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "meta_id bigint, post_id string")
    out = quality.audit_tables(spark, {"wp_postmeta": bad}, {"wp_postmeta": ["meta_id", "post_id", "meta_key"]})
    got = {r["check"]: r["violations"] for r in out.collect()}
    assert got == {"missing_columns": 1, "extra_columns": 0, "empty": 0, "null_key": 1,
                   "duplicate_key": 1, "uncastable": 0}
    with pytest.raises(quality.AuditFailed):
        quality.audit_tables(spark, {"wp_postmeta": bad}, {"wp_postmeta": ["meta_id", "post_id", "meta_key"]},
                             strict=True)


def test_search_id_and_text(spark):
    quotes = spark.createDataFrame(
        [(5, "7", 9, [7, None], []), (6, None, 7, None, [7]), (7, "x", 1, [1], [2]), (8, "8", 8, [], [])],
        "post_id bigint, agency string, project bigint, bids array<bigint>, chosen_bids array<bigint>")
    parts = spark.createDataFrame([(7, "P7"), (9, None)], "post_id bigint, name string")
    found = quality.search_id({"quotes": quotes, "parts": parts}, 7)
    got = sorted(tuple(r) for r in found.collect())
    want = sorted([("quotes", "agency", 5), ("quotes", "bids", 5), ("quotes", "project", 6),
                   ("quotes", "chosen_bids", 6), ("quotes", "post_id", 7), ("parts", "post_id", 7)])
    assert got == want
    text = {(r.table_name, r.column_name, r.value): r.row_count
            for r in quality.search_text({"parts": parts, "quotes": quotes}, "7").collect()}
    assert text == {("parts", "post_id", "7"): 1, ("parts", "name", "P7"): 1, ("quotes", "post_id", "7"): 1,
                    ("quotes", "agency", "7"): 1, ("quotes", "project", "7"): 1,
                    ("quotes", "bids", "[7, null]"): 1, ("quotes", "chosen_bids", "[7]"): 1}


def test_audit_reports_absent_tables(spark, tmp_path):
    spark.createDataFrame([(1, "part")], "ID bigint, post_type string").write.parquet(f"{tmp_path}/wp_posts.parquet")
    found = {(r.table_name, r.check): r.violations for r in sources_jobs.table_contract_audit(spark, str(tmp_path)).collect()}
    assert found["wp_postmeta", "missing_columns"] == len(quality.DECLARED_COLUMNS["wp_postmeta"])
    assert found["wp_posts", "empty"] == 0
    with pytest.raises(quality.AuditFailed, match="wp_postmeta: absent"):
        sources_jobs.table_contract_audit(spark, str(tmp_path), strict=True)
