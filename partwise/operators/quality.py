"""Data-quality audits and table search."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.functions.columns import decode_id_list, to_int_or

log = logging.getLogger(__name__)

# Declared source columns; the first column of each table is its key.
DECLARED_COLUMNS = {
    "wp_posts": ["ID", "post_author", "post_type", "post_title", "post_status", "post_date",
                 "post_date_gmt", "post_modified_gmt"],
    "wp_postmeta": ["meta_id", "post_id", "meta_key", "meta_value"],
    "wp_usermeta": ["umeta_id", "user_id", "meta_key", "meta_value"],
    "wp_parts": ["post_id", "quantity", "machining_process"],
    "wp_projects": ["post_id", "agency", "parts", "approval_date", "req_milling", "req_turning",
                    "one_manufacturer"],
    "wp_manufacturers": ["post_id", "country", "vendors", "house", "cnc_milling", "cnc_turning",
                         "cnc_turning_notes", "conventional_milling", "conventional_turning",
                         "sheet_metal_press_break", "sheet_metal_punching", "sheet_metal_weldings",
                         "preffered_type_full_turnkey", "preffered_type_assemblies"],
    "po_lines": ["line_id", "memo", "rate", "quantity", "currency"],
    "po_lines_eur": ["line_id", "memo", "item_number", "rate_eur", "quantity"],
    "drawing_files": ["path", "body", "modified_at"],
}

# Text columns that must hold integers: (table, column, only for these meta keys).
INTEGER_TEXT = {
    "wp_projects": ("agency", None),
    "wp_postmeta": ("meta_value", ("agency", "project", "manufacturer")),
}


class AuditFailed(RuntimeError):
    pass


def _uncastable(table: str, df: DataFrame):
    if table not in INTEGER_TEXT:
        return F.lit(0).cast("bigint")
    column, keys = INTEGER_TEXT[table]
    if column not in df.columns or (keys is not None and "meta_key" not in df.columns):
        return F.lit(0).cast("bigint")
    cond = F.col(column).isNotNull() & F.trim(F.col(column)).try_cast("bigint").isNull()
    if keys is not None:
        cond = cond & F.col("meta_key").isin(list(keys))
    return F.count_if(cond)


def audit_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                 declared: Mapping[str, Sequence[str]] = DECLARED_COLUMNS, strict: bool = False) -> DataFrame:
    """Rows (table_name, check, violations) per declared table, from one aggregation per table.

    Checks: missing_columns, extra_columns, empty, null_key, duplicate_key and
    uncastable.  ``strict`` raises when a table is absent, misses declared
    columns or is empty.
    """
    frames = []
    problems = []
    for name, cols in declared.items():
        if name not in tables:
            frames.append(spark.createDataFrame([(name, "missing_columns", len(cols))],
                                                "table_name string, check string, violations bigint"))
            problems.append(f"{name}: absent")
            continue
        df = tables[name]
        missing = [c for c in cols if c not in df.columns]
        extra = [c for c in df.columns if c not in cols]
        key = cols[0]
        stats = df.agg(
            F.count("*").alias("n"),
            (F.count_if(F.col(key).isNull()) if key in df.columns else F.lit(0)).alias("null_key"),
            (F.count(key) - F.countDistinct(key) if key in df.columns else F.lit(0)).alias("dup"),
            _uncastable(name, df).alias("uncastable"),
        )

        def check(label, value):
            return F.struct(F.lit(label).alias("check"), value.cast("bigint").alias("violations"))

        frames.append(stats.select(F.lit(name).alias("table_name"), F.inline(F.array(
            check("missing_columns", F.lit(len(missing))),
            check("extra_columns", F.lit(len(extra))),
            check("empty", F.when(F.col("n") == 0, 1).otherwise(0)),
            check("null_key", F.col("null_key")),
            check("duplicate_key", F.col("dup")),
            check("uncastable", F.col("uncastable")),
        ))))
        if missing:
            problems.append(f"{name}: missing {missing}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if strict:
        empty = [r["table_name"] for r in out.where((F.col("check") == "empty") & (F.col("violations") > 0)).collect()]
        problems += [f"{t}: empty" for t in empty]
        if problems:
            raise AuditFailed("; ".join(problems))
    return out


#: Columns that hold an id, and columns that hold lists of ids.
ID_COLUMNS = ("post_id", "agency", "project", "ID")
ID_LISTS = ("competing_manufacturers", "bids", "chosen_bids")


def search_id(tables: Mapping[str, DataFrame], value: int, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows mentioning an id: key columns equal to it (text compared as integers) or id lists containing it.

    Each table is read once: every row gets the names of the columns that
    mention the id, and only rows with at least one are kept.
    """
    frames = []
    for name, df in tables.items():
        if name in ignore:
            continue
        checks = [F.when(F.col(c).cast("string").try_cast("bigint") == value, F.lit(c))
                  for c in ID_COLUMNS if c in df.columns]
        checks += [F.when(F.array_contains(F.array_compact(c), F.lit(value)), F.lit(c))
                   for c in ID_LISTS if c in df.columns]
        if not checks:
            continue
        hits = df.select(F.col("post_id").cast("bigint").alias("post_id"),
                         F.explode(F.array_compact(F.array(*checks))).alias("column_name"))
        frames.append(hits.select(F.lit(name).alias("table_name"), "column_name", "post_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def search_text(tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Distinct values containing ``text`` (literal, case-sensitive) per table and column, with row counts.

    Each table is read once: its columns are cast to text, unpivoted, and
    filtered with ``contains`` before the grouping shuffle.
    """
    frames = []
    for name, df in tables.items():
        cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in df.columns]
        long = df.select(F.explode(F.array(*cols)).alias("kv")).select("kv.column_name", "kv.value")
        hits = long.where(F.col("value").contains(text))
        frames.append(hits.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "column_name", "value", "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_required_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                          required: Mapping[str, Sequence[str]] = DECLARED_COLUMNS, strict: bool = False) -> DataFrame:
    """Whether each required table is there, has exactly its columns (in any order) and holds a row.

    Logs an error for each table that isn't valid; ``strict`` raises then.
    For an absent table the column lists and the row count are null.
    """
    rows = []
    for name, columns in required.items():
        if name not in tables:
            rows.append((name, False, None, None, None, False))
            log.error("required table %s is absent", name)
            continue
        held, count = set(tables[name].columns), tables[name].count()
        missing, extra = sorted(set(columns) - held), sorted(held - set(columns))
        valid = not missing and not extra and count > 0
        rows.append((name, True, missing, extra, count, valid))
        if not valid:
            log.error("table %s: missing columns %s, extra columns %s, %d rows", name, missing, extra, count)
    invalid = [r[0] for r in rows if not r[-1]]
    if strict and invalid:
        raise AuditFailed(f"invalid tables: {', '.join(invalid)}")
    return spark.createDataFrame(rows, "table_name string, is_present boolean, missing_columns array<string>, "
                                       "extra_columns array<string>, row_count bigint, is_valid boolean")


def dangling_references(posts: DataFrame, references: Mapping[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Distinct references whose target isn't a post of the named type (any type where that is None).

    ``references`` maps a relation's name to its (source id, target id) rows
    and the type.  All relations are checked in one anti-join with the posts.
    """
    stacked = None
    for relation, (rows, post_type) in references.items():
        part = rows.toDF("source_id", "target_id").where(F.col("target_id").isNotNull()).select(
            F.lit(relation).alias("relation"), "source_id", "target_id", F.lit(post_type).cast("string").alias("wanted"))
        stacked = part if stacked is None else stacked.unionByName(part)
    there = posts.select("ID", "post_type")
    found = (F.col("target_id") == F.col("ID")) & (F.col("wanted").isNull() | (F.col("wanted") == F.col("post_type")))
    return stacked.join(there, found, "left_anti").select("relation", "source_id", "target_id").distinct()


def marketplace_references(quotes: DataFrame, bids: DataFrame, projects: DataFrame, roles: DataFrame,
                           po_lines_eur: DataFrame, postmeta: DataFrame) -> dict[str, tuple[DataFrame, str | None]]:
    """The references between marketplace records, for ``dangling_references``."""
    def of_user(kind: str) -> DataFrame:
        return roles.where(F.col("user_type") == kind).select("user_id", "user_type_post_id")

    return {
        "quote_project": (quotes.select("post_id", "project"), "project"),
        "quote_bid": (quotes.select("post_id", F.explode(F.array_union("bids", "chosen_bids"))), "bid"),
        "bid_manufacturer": (bids.select("post_id", "manufacturer"), "manufacturer"),
        "project_agency": (projects.select("post_id", to_int_or("agency", None, "bigint")), "agency"),
        "project_part": (projects.select("post_id", F.explode(decode_id_list("parts"))), "part"),
        "user_manufacturer": (of_user("manufacturer"), "manufacturer"),
        "user_agency": (of_user("agency"), "agency"),
        "po_item": (po_lines_eur.select("line_id", "item_number"), "part"),
        "attribute_post": (postmeta.select("meta_id", "post_id"), None),
    }
