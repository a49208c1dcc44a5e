"""Dense global row numbers without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single task.  Instead the
rows are range-partitioned on the order, each task numbers its own rows, and a table with one
row per partition supplies the offset to add.  Only that small table (one row per shuffle
partition) is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.session import staged

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its partition in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_num",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``; equal rows are numbered in any order.

    Range bounds come from a sample, so planning the same partitioning twice can cut it
    differently.  The partitioned rows are therefore written once to the shared checkpoint
    folder, and both the partition sizes and the numbers come from those files.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = staged(tagged, "numbered-rows")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per shuffle partition: bounded by the partition count, safe to broadcast
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1) \
        .drop("_mid", "_part", "_local", "_offset")
