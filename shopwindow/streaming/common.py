"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopwindow.sources import fs
from shopwindow.sources.store import TableStore


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Materialise a micro-batch result once (overwrite: a replay writes the same rows again).

    Upserts read the partitions they rewrite, so the merged rows are written to a staging
    folder first, which also cuts the lineage back to the stream.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values in a micro-batch (bounded by the table's partition count)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def run_stream(writer, available_now: bool = True, timeout_s: float | None = None):
    """Start a stream; with ``available_now`` process everything present, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def default_locations(spark: SparkSession, store: TableStore | None, purpose: str,
                      checkpoint: str | None) -> tuple[TableStore, str]:
    from shopwindow.session import scratch_folder
    if store is None:
        store = TableStore(spark, scratch_folder(spark, purpose))
    return store, checkpoint or os.path.join(store.root, "_checkpoint")


def drop_staging(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder this job wrote itself in this run."""
    fs.delete_tree(spark, folder)
