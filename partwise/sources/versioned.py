"""Stored tables that change in place: readers see the old rows or the new ones, never a mix.

Rows lie in buckets by a hash of their key, each bucket in a folder that is never written again.  One
small file, ``current.json``, names the valid folder of every bucket.  A change writes new folders for the
buckets it touches and then replaces that file in one step, so a change that stops halfway leaves the
table as it was, and a reader that has begun keeps its rows.  Folders that are no longer named
stay until the owner of the storage removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTER = "current.json"


class VersionedTable:
    """A table below ``root`` with the given columns, dealt to ``buckets`` by ``key``.

    A table has one writer at a time; readers need no lock.  ``buckets`` counts when the table is first written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, key: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), list(key), buckets
        self.schema = spark.createDataFrame([], schema).schema

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _state(self) -> dict:
        """Number of buckets and the valid folder of each that has rows."""
        path, fs = self._file(POINTER)
        if not fs.exists(path):
            return {"buckets": self.buckets, "folders": {}}
        return json.loads(self.spark.read.text(path.toString(), wholetext=True).first()[0])

    def _switch(self, state: dict) -> None:
        """Make ``state`` the current one by renaming a finished file over the old."""
        fresh, fs = self._file(f"{POINTER}.{uuid.uuid4().hex}")
        out = fs.create(fresh, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration())
        context.rename(fresh, self._file(POINTER)[0], options)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The table as it is now; later changes don't reach this result."""
        return self._read(list(self._state()["folders"].values()))

    def _dealt(self, rows: DataFrame, state: dict) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(state["buckets"])).cast("int")
        return rows.select(*self.schema.names, bucket.alias("bucket"))

    def _replace(self, rows: DataFrame, state: dict, touched: list[int]) -> None:
        """Let ``rows`` be all that the ``touched`` buckets hold."""
        folder = f"data/{uuid.uuid4().hex}"
        # Ranges keep a bucket's rows in few files, and split a large bucket over tasks.
        self._dealt(rows, state).repartitionByRange("bucket", *self.key).write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        path, fs = self._file(folder)
        written = {f.getPath().getName().removeprefix("bucket=") for f in fs.listStatus(path) if f.isDirectory()}
        kept = {b: f for b, f in state["folders"].items() if int(b) not in touched}
        self._switch(state | {"folders": kept | {b: f"{folder}/bucket={b}" for b in written}})

    def overwrite(self, rows: DataFrame) -> None:
        """Let the table hold just ``rows``."""
        state = self._state()
        self._replace(rows, state, list(range(state["buckets"])))

    def _touched(self, rows: DataFrame, state: dict) -> list[int]:
        return [r[0] for r in self._dealt(rows, state).select("bucket").distinct().collect()]

    def upsert(self, rows: DataFrame, newest: str) -> None:
        """Keep one row for each key, of those stored and those given: that with the largest ``newest``.

        Only buckets with keys of ``rows`` are read and written.  Doing it again changes nothing.
        """
        state = self._state()
        touched = self._touched(rows, state)
        if touched:
            stored = self._read([f for b, f in state["folders"].items() if int(b) in touched])
            others = [c for c in self.schema.names if c not in self.key]
            latest = stored.unionByName(rows.select(*self.schema.names)).groupBy(*self.key).agg(
                F.max_by(F.struct(*others), newest).alias("latest"))
            self._replace(latest.select(*self.key, "latest.*"), state, touched)

    def delete_where(self, column: str, value) -> None:
        """Remove the rows whose ``column`` equals ``value``; only buckets that hold such rows are written."""
        state = self._state()
        gone = F.col(column).eqNullSafe(F.lit(value))
        touched = self._touched(self.read().where(gone), state)
        if touched:
            stored = self._read([f for b, f in state["folders"].items() if int(b) in touched])
            self._replace(stored.where(~gone), state, touched)
