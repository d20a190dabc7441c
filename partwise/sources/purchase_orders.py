"""Purchase-order line exports: read with their declared schema and store one table each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from partwise.sources.catalog import _hadoop_fs, write_counted

PO_LINES_SCHEMA = "line_id bigint, memo string, rate double, quantity bigint, currency string"
PO_LINES_EUR_SCHEMA = "line_id bigint, memo string, item_number bigint, rate_eur double, quantity bigint"
DECLARED = {"po_lines": PO_LINES_SCHEMA, "po_lines_eur": PO_LINES_EUR_SCHEMA}
RATE_COLUMN = {"po_lines": "rate", "po_lines_eur": "rate_eur"}


def read_csv_export(spark: SparkSession, path: str | list[str], schema: str | None) -> DataFrame:
    """One CSV export, of one or several files with a header row, text kept exactly and empty fields null.

    Columns are matched to the declared ones by name; what isn't a number in
    a number column gives null.  Without a schema every column stays text.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    types = {f.name: f.dataType for f in StructType.fromDDL(schema)} if schema else {}
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).try_cast(types.get(c, StringType())).alias(c)
                         for c in text.columns])


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One export, CSV or Parquet, with the declared schema."""
    if path.endswith(".csv") or path.endswith("/csv"):
        return read_csv_export(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def ingest_exports(spark: SparkSession, exports: Mapping[str, str], output: str) -> DataFrame:
    """Store each export as its own table (overwriting); one row of counts per stored table."""
    rows = []
    for name, path in exports.items():
        df = read_export(spark, path, DECLARED[name])
        target = f"{output.rstrip('/')}/{name}.parquet"
        counts = write_counted(df, target, nulls=F.count_if(F.col(RATE_COLUMN[name]).isNull()))
        rows.append((name, counts["rows"], counts["nulls"]))
    return spark.createDataFrame(rows, "table_name string, line_count bigint, null_rate_count bigint")


def csv_directory_to_parquet(spark: SparkSession, input_dir: str, output: str,
                             schemas: Mapping[str, str] = DECLARED) -> dict[str, str]:
    """Each ``.csv`` export directly in ``input_dir`` to ``<stem>.parquet``, replacing an older one; name to path.

    An export is a file, which one task parses, or a directory of ``part-*`` files as Spark writes
    them, which as many tasks parse.  Other directories are left alone.
    """
    fs, base = _hadoop_fs(spark, input_dir)
    written = {}
    for status in fs.listStatus(base):
        p = status.getPath()
        parts = [] if status.isFile() else [f.getPath().toString() for f in fs.listStatus(p) if f.getPath().getName().startswith("part-")]
        if p.getName().endswith(".csv") and (status.isFile() or parts):
            stem = p.getName()[:-4]
            written[stem] = f"{output.rstrip('/')}/{stem}.parquet"
            read_csv_export(spark, parts or p.toString(), schemas.get(stem)).write.mode("overwrite").parquet(written[stem])
    return written


def stored_lines(spark: SparkSession, stored: Mapping[str, str]) -> DataFrame:
    """All lines of stored exports with their table's name; columns that a table lacks are null."""
    lines = spark.createDataFrame([], "table_name string")
    for name, path in stored.items():
        lines = lines.unionByName(spark.read.parquet(path).select(F.lit(name).alias("table_name"), "*"),
                                  allowMissingColumns=True)
    return lines
