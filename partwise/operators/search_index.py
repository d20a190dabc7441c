"""A stored index for finding texts and ids again without reading every table.

Distinct values are kept in blocks, each filed under every piece of three letters that stands in it, and every
mention of an id is filed under that id.  A search reads only the parts of the index that its pieces or its id fall into, and then
checks each value it has found, so it returns what a search of all tables would.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.operators.numbering import PLACE_BITS
from partwise.operators.quality import ID_COLUMNS, ID_LISTS, search_text

PIECE = 3
#: Folders that each table of the index is dealt to.
PARTS = 64
#: Neighbouring values in a block, as a power of two.
BLOCK_BITS = 10


def _write(rows: DataFrame, path: str, *order: str) -> None:
    """Sorted, so that Parquet's statistics narrow a search further."""
    rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order).write.partitionBy("part").parquet(path)


def index_texts(tables: Mapping[str, DataFrame], path: str) -> None:
    """Store the distinct values of all columns of all tables, and the pieces they are made of, below ``path``.

    The values are sorted and cut into blocks of neighbours, which have most pieces in common.  A piece is
    filed once for each block, so the index stays small beside the values.
    """
    order = ("table_name", "column_name", "value")
    values = search_text(tables, "").repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)).withColumn("part", _range_of("block"))
    values.write.partitionBy("part").parquet(f"{path}/values")
    stored = values.sparkSession.read.schema(values.schema).parquet(f"{path}/values").where(F.length("value") >= PIECE)
    # A regular expression finds them in one pass; cutting at each letter would count letters from the start each time.
    pieces = F.regexp_extract_all("value", F.lit(f"(?s)(?=(.{{{PIECE}}}))"), F.lit(1))
    # Blocks of long values are dealt out, each as a whole, so a piece's repeats meet without another shuffle.
    filed = stored.repartition("block").select("block", F.explode(pieces).alias("piece")).distinct()
    _write(filed.withColumn("part", F.crc32("piece") % PARTS), f"{path}/pieces", "piece")


def _range_of(block: str) -> Column:
    """The sorted range that a block lies in, which is the folder of its values."""
    return F.shiftright(block, PLACE_BITS - BLOCK_BITS).cast("int")


def find_text(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Distinct values that contain ``text``, as ``search_text`` finds them in the indexed tables.

    Only blocks that hold all pieces of the text are looked through; for texts shorter than a piece, all are.
    """
    values = spark.read.parquet(f"{path}/values")
    pieces = sorted({text[i:i + PIECE] for i in range(len(text) - PIECE + 1)})
    if pieces:
        parts = {zlib.crc32(piece.encode()) % PARTS for piece in pieces}
        filed = spark.read.parquet(f"{path}/pieces").where(F.col("part").isin(*parts) & F.col("piece").isin(*pieces))
        holders = filed.groupBy("block").agg(F.count("*").alias("held")).where(F.col("held") >= len(pieces))
        values = values.join(holders.select("block", _range_of("block").alias("part")), ["part", "block"], "left_semi")
    return values.where(F.col("value").contains(text)).select("table_name", "column_name", "value", "row_count")


def index_ids(tables: Mapping[str, DataFrame], path: str) -> None:
    """Store every mention of an id in a key column or an id list below ``path``."""
    found = None
    for name, df in tables.items():
        held = [F.struct(F.lit(c).alias("column_name"), F.array(F.col(c).cast("string").try_cast("bigint")).alias("ids"))
                for c in ID_COLUMNS if c in df.columns]
        held += [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("array<bigint>").alias("ids")) for c in ID_LISTS if c in df.columns]
        if held:
            rows = df.select(F.col("post_id").cast("bigint").alias("post_id"), F.inline(F.array(*held))).select(
                F.lit(name).alias("table_name"), "column_name", "post_id", F.explode("ids").alias("id"))
            found = rows if found is None else found.unionByName(rows)
    _write(found.where(F.col("id").isNotNull()).distinct().withColumn("part", F.pmod("id", F.lit(PARTS))), f"{path}/ids", "id")


def find_id(spark: SparkSession, path: str, value: int) -> DataFrame:
    """Rows that mention the id, as ``search_id`` finds them in the indexed tables."""
    return spark.read.parquet(f"{path}/ids").where((F.col("part") == value % PARTS) & (F.col("id") == value)).select(
        "table_name", "column_name", "post_id")
