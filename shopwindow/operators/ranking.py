"""Top-n per group, global top-k and arg-max with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    method: str = "dense_rank", rank_col: str = "rnk") -> DataFrame:
    """Rows whose rank within ``group`` is at most ``n``; ties may give more than n rows.

    The filter sits directly on the ranking window, so Spark plans a partial per-task limit
    (``WindowGroupLimit``) before the shuffle: each task sends at most ~n rows per group, and a
    group with a third of all rows never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, _RANKERS[method]().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of a total order (``TakeOrderedAndProject``: per-task top-k, then merge)."""
    return df.orderBy(*order).limit(k)


def max_with_ties(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose non-NULL ``value`` equals its group's maximum."""
    return top_n_per_group(df.where(F.col(value).isNotNull()), group, [F.col(value).desc()], 1,
                           method="rank").drop("rnk")


def global_max_rows(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the overall maximum (a scalar subquery, no cross join)."""
    return df.where(F.col(value) == df.agg(F.max(value)).scalar())
