"""Keep each rental's current state up to date while the rental feed arrives as a stream.

The state table is partitioned into blocks of consecutive rental_ids (``block_ids`` ids per
block).  Each micro-batch rewrites only the blocks it touches: the old rows of those blocks and
the new feed rows are reduced to one row per rental_id by the greatest last_update.  That
reduction is idempotent and order-free, so late versions never overwrite newer ones and a
replayed batch changes nothing.

The block depends on rental_id alone, so every version of a rental lands in the same block
whatever its dates.  Ranges rather than hash buckets keep the rewrite small: rental ids are
normally issued in sequence, so new rentals and their returns touch the latest few blocks and
a late version touches one old block, while hash buckets would make every batch rewrite the
whole table.  With ids in no order a batch touches at most as many blocks as it has rentals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators.changefeed import current_state
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import read_table_stream
from shopwindow.streaming.common import default_locations, drop_staging, run_stream, stage, touched_values

BLOCK = "_block"
DEFAULT_BLOCK_IDS = 1 << 22  # about 4 million rentals, a few hundred MB of Parquet per block


def _block(block_ids: int):
    return F.floor(F.col("rental_id") / F.lit(block_ids)).cast("bigint")


def upsert_rental_batch(store: TableStore, batch: DataFrame, epoch: int, table: str,
                        block_ids: int = DEFAULT_BLOCK_IDS) -> None:
    spark = batch.sparkSession
    rows = batch.where(F.col("rental_id").isNotNull()).withColumn(BLOCK, _block(block_ids))
    touched = touched_values(rows, BLOCK)
    if not touched:
        return
    if store.exists(table):
        old = store.read(table).where(F.col(BLOCK).isin(touched))
        rows = old.unionByName(rows.select(*old.columns))
    merged = current_state(rows, "rental_id", "last_update")
    staging = os.path.join(store.root, "_staging", table, f"epoch={epoch}")
    store.replace_partitions(table, stage(merged, staging), [BLOCK])
    drop_staging(spark, staging)


def start_rental_state_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                              table: str = "rental_state", block_ids: int = DEFAULT_BLOCK_IDS,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    feed = read_table_stream(spark, source, "rental", max_files_per_trigger)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: upsert_rental_batch(store, df, epoch, table, block_ids)))
    return run_stream(writer, available_now)


def rental_state_stream(spark: SparkSession, source: str, store: TableStore | None = None,
                        checkpoint: str | None = None, block_ids: int = DEFAULT_BLOCK_IDS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every rental file present as a stream and return the resulting state table."""
    store, checkpoint = default_locations(spark, store, "rental_state_stream", checkpoint)
    start_rental_state_stream(spark, source, store, checkpoint, block_ids=block_ids,
                              max_files_per_trigger=max_files_per_trigger)
    return store.read("rental_state").drop(BLOCK)
