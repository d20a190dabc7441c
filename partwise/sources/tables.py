"""Lazy access to a folder of source tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "wp_posts", "wp_postmeta", "wp_usermeta", "wp_parts", "wp_projects",
    "wp_manufacturers", "po_lines", "po_lines_eur", "drawing_files", "price_requests",
)


class TableSet:
    """Name-to-DataFrame access over a folder; each read is lazy and cached per name.

    Reading is lazy, so a job pays only for the columns and rows its plan
    uses: Catalyst prunes the Parquet read schema and pushes filters into
    the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df

    def __contains__(self, name: str) -> bool:
        return name in self._frames


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a scan by a hash of a unique key, before a CPU-heavy step such as JSON parsing.

    The work is then even whether the input came as one unsplittable file or as many.
    """
    return df.repartition(key)


def files_state(spark: SparkSession, root: str) -> int:
    """A number that changes when a file of any table below ``root`` is added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    state = []
    for table in SOURCE_TABLES:
        folder = path(f"{root.rstrip('/')}/{table}.parquet")
        fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(folder):
            state += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(folder)]
    return hash(tuple(sorted(state)))
