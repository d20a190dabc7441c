"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from partwise.session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_blocks(df: DataFrame, rows: int) -> Iterator[list[Row]]:
    """The rows of ``df`` in lists of at most ``rows``, fetched one partition at a time."""
    block: list[Row] = []
    for row in df.toLocalIterator():
        block.append(row)
        if len(block) == rows:
            yield block
            block = []
    if block:
        yield block
