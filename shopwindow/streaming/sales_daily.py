"""Daily sales totals per channel, maintained while sale lines arrive as a stream.

A streaming aggregation keeps the running totals per (time_id, channel_desc) in Spark's
checkpointed state store; the state holds one row per day and channel, so it stays small
without a watermark, and no row is dropped however late it arrives.  Each micro-batch emits
the changed totals (absolute values), which are upserted into a table partitioned by year:
writing an absolute total twice gives the same table, so a replay cannot double count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables, read_table_stream
from shopwindow.streaming.common import default_locations, drop_staging, run_stream, stage, touched_values

KEYS = ["time_id", "channel_desc"]


def upsert_totals(store: TableStore, batch: DataFrame, epoch: int, table: str) -> None:
    spark = batch.sparkSession
    rows = batch.withColumn("sales_year", F.year("time_id"))
    years = touched_values(rows, "sales_year")
    if not years:
        return
    if store.exists(table):
        year = F.col("sales_year")  # sales without a date have none
        old = store.read(table).where(year.isin([y for y in years if y is not None]) | (year.isNull() & F.lit(None in years)))
        keep = old.join(rows.select(*KEYS), [old[k].eqNullSafe(rows[k]) for k in KEYS], "left_anti")
        rows = keep.unionByName(rows.select(*old.columns))
    staging = os.path.join(store.root, "_staging", table, f"epoch={epoch}")
    store.replace_partitions(table, stage(rows, staging), ["sales_year"])
    drop_staging(spark, staging)


def start_sales_daily_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                             table: str = "sales_daily", max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    channels = Tables(spark, source).dimension("channels").select("channel_id", "channel_desc")
    lines = read_table_stream(spark, source, "sales_fact", max_files_per_trigger)
    totals = (lines.join(channels, "channel_id", "left")
              .groupBy("time_id", "channel_desc")
              .agg(F.count(F.lit(1)).alias("sales_lines"), F.sum("quantity_sold").alias("quantity"),
                   F.sum("amount_sold").cast("decimal(28,2)").alias("amount")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: upsert_totals(store, df, epoch, table)))
    return run_stream(writer, available_now)


def sales_daily_stream(spark: SparkSession, source: str, store: TableStore | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every sales_fact file present as a stream and return the totals table."""
    store, checkpoint = default_locations(spark, store, "sales_daily_stream", checkpoint)
    start_sales_daily_stream(spark, source, store, checkpoint, max_files_per_trigger=max_files_per_trigger)
    return store.read("sales_daily").select("time_id", "channel_desc", "sales_lines", "quantity", "amount")


SALES_DAILY_STREAM_SQL = """
SELECT s.time_id, c.channel_desc, COUNT(*) AS sales_lines, SUM(s.quantity_sold) AS quantity,
  CAST(SUM(s.amount_sold) AS DECIMAL(28,2)) AS amount
FROM sales_fact s LEFT JOIN channels c ON c.channel_id = s.channel_id GROUP BY 1, 2
"""
