"""Jobs that read or write stored tables: ingest, snapshot, publish, audit, search, maintenance.

Each takes a session and the folder of source tables.  Outputs go to a new
folder below the session's shared folder (``spark.checkpoint.dir``) unless a
caller names one, and the returned DataFrame reads what was written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators import attributes, drawings, maintenance, pairs, parts, quality, reports, search_index
from partwise.plans.marketplace import Marketplace, select_columns
from partwise.plans.queries import FLAT_COLUMNS, SUMMARY_COLUMNS
from partwise.session import run_dir
from partwise.sources import catalog, database, purchase_orders
from partwise.sources.catalog import REPEATING, write_counted
from partwise.sources.tables import SOURCE_TABLES, TableSet
from partwise.sources.versioned import VersionedTable

log = logging.getLogger("partwise")

DB_SOURCE_TABLES = ("wp_posts", "wp_postmeta", "wp_usermeta", "wp_parts", "wp_projects", "wp_manufacturers")


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return (output or run_dir(spark, label)).rstrip("/")


# -- drawings ---------------------------------------------------------------------

def ingest_drawings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Flatten every drawing file, write the flat table (replacing an older copy) and side tables.

    Also writes the quarantined files and the drawings below '_' directories,
    and logs how many of each were found.
    """
    out = _out(spark, output, "drawings")
    files = TableSet(spark, root)["drawing_files"]
    drawings.flatten_drawings(files).write.mode("overwrite").parquet(f"{out}/werk.parquet")
    bad = write_counted(drawings.quarantine_files(files), f"{out}/werk_quarantine.parquet")["rows"]
    hidden = write_counted(drawings.hidden_drawings(files), f"{out}/werk_hidden.parquet")["rows"]
    if bad:
        log.warning("%d drawing files are unparsable or misshapen; see %s", bad, f"{out}/werk_quarantine.parquet")
    if hidden:
        log.warning("%d drawings lie below directories starting with '_'", hidden)
    return spark.read.parquet(f"{out}/werk.parquet").select(*FLAT_COLUMNS)


def summarize_drawings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The per-name drawing summary, written (overwriting) next to the flat table."""
    out = _out(spark, output, "drawings")
    flat = ingest_drawings(spark, root, out)
    drawings.summarize_drawings(flat).write.mode("overwrite").parquet(f"{out}/werk_by_name.parquet")
    return spark.read.parquet(f"{out}/werk_by_name.parquet").select(*SUMMARY_COLUMNS)


def drawing_file_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Drawing files set aside because their content is not valid JSON of their kind, written next
    to the flat table.
    """
    out = _out(spark, output, "drawings")
    drawings.quarantine_files(TableSet(spark, root)["drawing_files"]) \
        .write.mode("overwrite").parquet(f"{out}/werk_quarantine.parquet")
    return spark.read.parquet(f"{out}/werk_quarantine.parquet")


# -- training table and publishing --------------------------------------------

def _with_stored_summary(spark: SparkSession, root: str) -> Marketplace:
    """The marketplace with its drawings summarized once, as the features and the lists of matches both read them."""
    return Marketplace(spark, root, Marketplace(spark, root).drawing_summary.checkpoint())


def _publishable_parts(m: Marketplace) -> DataFrame:
    """Enriched parts with every declared part attribute and post column."""
    typed = parts.part_table(m.posts, m.postmeta, [c for c, _ in database.PART_ATTRIBUTE_COLUMNS])
    posts = database.null_zero_dates(m.posts).select(
        F.col("ID").alias("post_id"), "post_author", "post_date", "post_date_gmt", "post_title",
        "post_status", "post_modified_gmt")
    # The posts' columns come first, as the lists would make a later shuffle large.
    enriched = parts.part_features(typed.join(posts, "post_id", "left"), m.drawing_summary, m.part_names, m.drawing_names)
    full, last = parts.with_match_lists(enriched, m.matched_lists), posts.columns[1:]
    return full.select("post_id", "name", *[c for c in full.columns if c not in ("post_id", "name", *last)], *last)


def price_training_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the part price training table, publish it to its declared columns, return it."""
    out = _out(spark, output, "training")
    m = _with_stored_summary(spark, root)
    full = _publishable_parts(m)
    parts.price_training_table(full).write.options(**REPEATING).mode("overwrite").parquet(f"{out}/part_price_training_table.parquet")
    written = spark.read.parquet(f"{out}/part_price_training_table.parquet")
    database.publish(written, database.TRAINING_TABLE_COLUMNS, "part_price_training_table",
                     output=f"{out}/published")
    return select_columns(written, parts.TRAINING_COLUMNS)


def publish_declared_tables(spark: SparkSession, root: str, output: str | None = None,
                            url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Publish the training table (36 columns) and the parts table (85 columns); list them."""
    out = _out(spark, output, "published")
    m = _with_stored_summary(spark, root)
    full = _publishable_parts(m)
    full.write.options(**REPEATING).mode("overwrite").parquet(f"{out}/_enriched_parts.parquet")
    full = spark.read.parquet(f"{out}/_enriched_parts.parquet")
    targets = {
        "part_price_training_table": (parts.price_training_table(full), database.TRAINING_TABLE_COLUMNS),
        "wp_type_part": (full, database.PARTS_TABLE_COLUMNS),
    }
    rows = []
    for name, (df, cols) in targets.items():
        database.publish(df, cols, name, output=out, url=url, properties=properties)
        stored = database.scan_jdbc_table(spark, url, name, properties) if url else \
            spark.read.parquet(f"{out}/{name}.parquet")
        rows.append((name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def entity_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one wide typed table per post type (``wp_type_<type>``); list them with rows and columns.

    The attributes are read and shuffled once, into a table that holds them
    as maps; each post type's table is cut from its part of that.
    """
    out = _out(spark, output, "entities")
    t = TableSet(spark, root)
    typed = attributes.posts_with_attributes(database.null_zero_dates(t["wp_posts"]), t["wp_postmeta"])
    typed.write.mode("overwrite").partitionBy("post_type").parquet(f"{out}/posts_with_attributes")
    # The schema is given, as types that look like numbers would be read as such.
    typed = spark.read.schema(typed.schema).parquet(f"{out}/posts_with_attributes")
    keys = typed.select("post_type", F.explode(F.map_keys("attributes")).alias("key")) \
        .groupBy("post_type").agg(F.collect_set("key").alias("keys")).orderBy("post_type").collect()
    rows = []
    for post_type, names in keys:
        table = attributes.entity_table(typed, post_type, names)
        counts = write_counted(table, f"{out}/wp_type_{post_type}.parquet")
        rows.append((f"wp_type_{post_type}", counts["rows"], table.columns))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, columns array<string>")


# -- sources ----------------------------------------------------------------------

def snapshot_source_tables(spark: SparkSession, root: str, output: str | None = None,
                           tables=DB_SOURCE_TABLES, skip=database.DEFAULT_SKIP) -> DataFrame:
    """Copy every source table except the skip list to Parquet; row count per copied table."""
    out = _out(spark, output, "snapshot")
    source = TableSet(spark, root)
    wanted = [t for t in tables if t not in set(skip)]
    rows = database.snapshot_tables({t: source[t] for t in wanted}, out, skip)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def ingest_po_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store both purchase-order exports with their declared schemas; counts per table."""
    out = _out(spark, output, "po")
    exports = {name: f"{root.rstrip('/')}/{name}.parquet" for name in purchase_orders.DECLARED}
    return purchase_orders.ingest_exports(spark, exports, out)


def ingest_csv_exports(spark: SparkSession, exports: str, output: str | None = None) -> DataFrame:
    """Store each CSV export of a directory as a table of its own; returns all their lines with the table's name."""
    return purchase_orders.stored_lines(
        spark, purchase_orders.csv_directory_to_parquet(spark, exports, _out(spark, output, "csv-exports")))


def scan_parquet_catalog(spark: SparkSession, root: str, extra_roots: tuple[str, ...] = ()) -> DataFrame:
    """Catalog of every Parquet table below the roots (later roots win), with row counts."""
    tables, origin = catalog.scan_parquet_catalog(spark, (root, *extra_roots))
    return catalog.catalog_listing(spark, tables, origin)


def _source_database(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    source = TableSet(spark, root)
    return {t: source[t] for t in SOURCE_TABLES}


def scan_source_table(spark: SparkSession, root: str, table: str = "wp_posts",
                      url: str | None = None, properties: dict | None = None) -> DataFrame:
    """A whole source table: over JDBC when a URL is given, else from the folder standing in for
    it.
    """
    if url:
        return database.scan_jdbc_table(spark, url, table, properties)
    return _source_database(spark, root)[table]


def run_source_query(spark: SparkSession, root: str,
                     sql: str = "SELECT post_type, post_status, count(*) AS num_posts FROM wp_posts "
                                "GROUP BY post_type, post_status",
                     url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Caller SQL against the source database (JDBC), or Spark SQL over the folder's tables."""
    if url:
        return database.scan_jdbc_query(spark, url, sql, properties)
    return database.run_query(spark, _source_database(spark, root), sql)


# -- checks -------------------------------------------------------------------------

def duplicate_quote_check(spark: SparkSession, root: str) -> DataFrame:
    """Projects with more than one quote; logs a warning for each."""
    path = run_dir(spark, "duplicate-quotes")
    reports.duplicate_quote_check(Marketplace(spark, root).quotes).write.parquet(path)
    out = spark.read.parquet(path)
    reports.warn_duplicate_quotes(out, log)
    return out


def table_contract_audit(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Audit each source table: declared columns present, row count, null and repeated keys, non-
    numeric ids.  An absent table misses all its columns.
    """
    source = TableSet(spark, root)
    stored = catalog.list_parquet_tables(spark, root)
    return quality.audit_tables(spark, {t: source[t] for t in quality.DECLARED_COLUMNS if t in stored}, strict=strict)


def required_tables_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Check a folder of tables against the required ones before a run; ``strict`` aborts it if any is invalid."""
    stored = catalog.list_parquet_tables(spark, root)
    tables = {t: spark.read.parquet(stored[t]) for t in quality.DECLARED_COLUMNS if t in stored}
    return quality.check_required_tables(spark, tables, strict=strict)


def distinct_keys(spark: SparkSession, root: str, table: str = "wp_postmeta",
                  columns: tuple[str, ...] = ("meta_key",), date_column: str | None = None,
                  date: str | None = None) -> DataFrame:
    """Distinct values (null kept) of a column tuple, optionally for one date.

    Text that is no date, such as the zero date, belongs to none.
    """
    df = TableSet(spark, root)[table]
    if date_column and date is not None:
        df = df.where(F.col(date_column).try_cast("date") == F.lit(date).cast("date"))
    return df.select(*columns).distinct()


def one_hot_parts(spark: SparkSession, root: str) -> DataFrame:
    """Raw part rows with one boolean column per distinct machining process."""
    return maintenance.one_hot_columns(TableSet(spark, root)["wp_parts"], "machining_process")


def delete_where(spark: SparkSession, root: str, table: str = "wp_posts", column: str = "post_status",
                 value: str = "trash", output: str | None = None) -> DataFrame:
    """Rows kept after deleting column = value, written as the new version of the table stored at ``output``.

    Whoever reads that table meanwhile gets its old version (see ``VersionedTable``).
    """
    rows = TableSet(spark, root)[table]
    stored = VersionedTable(spark, _out(spark, output, f"{table}-versions"), rows.schema, rows.columns[:1])
    stored.overwrite(maintenance.delete_where(rows, column, value))
    return stored.read()


def _entity_tables(m: Marketplace) -> dict[str, DataFrame]:
    return {"quote_table": m.quotes, "bid_table": m.bids, "part_table": m.parts,
            "project_table": m.projects, "manufacturer_table": m.manufacturers,
            "agency_table": m.agencies}


def search_id(spark: SparkSession, root: str, value: int | None = None, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Entity-table rows mentioning an id (default: the smallest quote id)."""
    m = Marketplace(spark, root)
    if value is None:
        value = m.quotes.agg(F.min("post_id")).collect()[0][0]
    return quality.search_id(_entity_tables(m), int(value), ignore)


def search_text(spark: SparkSession, root: str, text: str = "BUSHING") -> DataFrame:
    """Distinct values holding ``text`` in any column of any source table, with row counts."""
    return quality.search_text(_source_database(spark, root), text)


def indexed_text_search(spark: SparkSession, root: str, text: str = "BUSHING", output: str | None = None) -> DataFrame:
    """Index the text of all source tables below ``output``, then find ``text`` there.

    Later searches need only ``search_index.find_text``.
    """
    path = _out(spark, output, "text-index")
    search_index.index_texts(_source_database(spark, root), path)
    return search_index.find_text(spark, path, text)


def indexed_id_search(spark: SparkSession, root: str, value: int | None = None, output: str | None = None) -> DataFrame:
    """Index all ids that the entity tables mention below ``output``, then find one there (default: the smallest quote id)."""
    path, m = _out(spark, output, "id-index"), Marketplace(spark, root)
    search_index.index_ids(_entity_tables(m), path)
    if value is None:
        value = m.quotes.agg(F.min("post_id")).first()[0]
    return search_index.find_id(spark, path, int(value))


# -- the whole preparation --------------------------------------------------------

def prepare_marketplace_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Snapshot the sources, build and write every marketplace table; list what was written.

    Entity tables are written first and read back, so the pair tables,
    reports and training tables start from stored tables instead of
    recomputing the attribute pivots.
    """
    out = _out(spark, output, "marketplace")
    snapshot_source_tables(spark, root, f"{out}/snapshot")
    for name in ("po_lines", "po_lines_eur", "drawing_files"):
        TableSet(spark, root)[name].write.mode("overwrite").parquet(f"{out}/snapshot/{name}.parquet")
    m = Marketplace(spark, f"{out}/snapshot")
    m.t["wp_posts"] = TableSet(spark, root)["wp_posts"]
    written: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_counted(df, f"{out}/{name}.parquet")["rows"]
        return spark.read.parquet(f"{out}/{name}.parquet")

    m.__dict__["flat_drawings"] = store("werk", m.flat_drawings)
    m.__dict__["drawing_summary"] = store("werk_by_name", m.drawing_summary)
    m.__dict__["bids"] = store("wp_type_bid", m.bids)
    m.__dict__["quotes"] = store("wp_type_quote", m.quotes)
    m.__dict__["user_roles"] = store("user_to_entity_rel", m.user_roles)
    m.__dict__["projects"] = store("wp_projects", m.projects)
    m.__dict__["manufacturers"] = store("wp_manufacturers", m.manufacturers)
    store("wp_type_agency", m.agencies)
    full = store("wp_type_part", _publishable_parts(m))
    training = store("part_price_training_table", parts.price_training_table(full))
    database.publish(training, database.TRAINING_TABLE_COLUMNS, "part_price_training_table",
                     output=f"{out}/published")
    database.publish(full, database.PARTS_TABLE_COLUMNS, "wp_type_part", output=f"{out}/published")
    store("pm_project_manufacturer", m.pairs())
    for t in (1, 4):
        store(f"pam_project_active_manufacturer_th_{t}", m.active_pairs(t))
    store("pam_project_active_manufacturer_th_4_label_reqs",
          pairs.capability_labeled_pairs(spark.read.parquet(f"{out}/pam_project_active_manufacturer_th_4.parquet")))
    store("ac_agency_manufacturer", m.agency_bids())
    for name, df in m.reports().items():
        store(name, df)
    duplicates = store("duplicate_quote_check", reports.duplicate_quote_check(m.quotes))
    reports.warn_duplicate_quotes(duplicates, log)
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")
