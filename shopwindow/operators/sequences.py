"""Per-key sequences without gathering a key's rows into one task.

``lag`` over a window partitioned by a key moves every row of that key into one task, which
fails or crawls when one key holds a large share of the rows.  Here the rows are range
partitioned on (key, order) instead, so a heavy key is spread over several consecutive
partitions; the window runs within each (key, partition) piece, and what the key's earlier pieces
hold is added from a small table with at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.session import staged


def previous_in_key(df: DataFrame, key: str, order: str, out: str, partitions: int | None = None,
                    value: str | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the earlier rows of the same ``key`` (NULL for the first).

    Rows are ordered by ``order`` within a key, and by ``value`` where that is equal.  ``value``
    is ``order`` itself unless named, which gives the previous row's; rows with equal ``order``
    then see each other, so their difference is 0.  Rows with a NULL key or order are returned
    with a NULL ``out``.

    The piece of a row is its range partition.  Range bounds come from a sample, so the pieces
    are written once to the shared checkpoint folder; the window and the piece ends both read
    those files.  Pass only the columns needed.
    """
    value = value or order
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid = df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    rest = df.where(F.col(key).isNull() | F.col(order).isNull()).withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    by = list(dict.fromkeys([order, value]))
    pieces = staged(valid.repartitionByRange(n, key, *by).withColumn("_piece", F.spark_partition_id()), "sequence-pieces")
    in_piece = Window.partitionBy(key, "_piece").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    earlier_pieces = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # a range partition holds the end of at most one key that began before it: one row per partition
    carried = (pieces.groupBy(key, "_piece").agg(F.max(value).alias("_greatest"))
               .withColumn("_carry", F.max("_greatest").over(earlier_pieces))
               .where(F.col("_carry").isNotNull()).select(key, "_piece", "_carry"))
    return (pieces.withColumn(out, F.max(value).over(in_piece))
            .join(F.broadcast(carried), [key, "_piece"], "left")
            .withColumn(out, F.greatest(out, "_carry"))
            .select(*df.columns, out).unionByName(rest))


def running(df: DataFrame, key: str, order: Sequence[str], totals: Mapping[str, str] = MappingProxyType({}),
            latest: Mapping[str, str] = MappingProxyType({}), partitions: int | None = None) -> DataFrame:
    """Running sums and latest values per ``key``, in ``order``, up to and including each row.

    ``totals`` maps a new column to the number it sums, ``latest`` one to the column whose last
    non-NULL value it takes.  Rows equal in ``order`` see each other.  NULL keys form a group of
    their own.  A key's rows are spread over consecutive range partitions, like in
    ``previous_in_key``, and each piece adds what the earlier ones end with.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = staged(df.repartitionByRange(n, key, *order).withColumn("_piece", F.spark_partition_id()), "sequence-pieces")
    so_far = Window.partitionBy(key, "_piece").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    ends = pieces.groupBy(key, "_piece").agg(
        *[F.sum(v).alias(f"_end_{out}") for out, v in totals.items()],
        *[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(f"_end_{out}") for out, v in latest.items()])
    # a range partition holds the end of at most one key that began before it: one row per partition
    carried = ends.withColumn("_before", F.count(F.lit(1)).over(earlier)).select(
        F.col(key).alias("_key"), F.col("_piece").alias("_at"), "_before",
        *[F.sum(f"_end_{out}").over(earlier).alias(f"_from_{out}") for out in totals],
        *[F.last(f"_end_{out}", ignorenulls=True).over(earlier).alias(f"_from_{out}") for out in latest]).where("_before > 0")
    joined = pieces.join(F.broadcast(carried), (F.col("_piece") == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return joined.select(
        *df.columns, *[(zero(F.sum(v).over(so_far)) + zero(F.col(f"_from_{out}"))).alias(out) for out, v in totals.items()],
        *[F.coalesce(F.last(v, ignorenulls=True).over(so_far), F.col(f"_from_{out}")).alias(out) for out, v in latest.items()])
