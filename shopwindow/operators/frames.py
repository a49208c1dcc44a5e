"""Window frames Spark lacks or that need care at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def groups_frame_sum(df: DataFrame, order_col: str, value_col: str, preceding: int,
                     out_col: str) -> DataFrame:
    """SQL ``SUM(v) OVER (ORDER BY k GROUPS BETWEEN p PRECEDING AND CURRENT ROW)`` on every row.

    Spark has no GROUPS frame.  Rows are first summed per distinct order key (one row per
    key, combined map-side), a ROWS frame runs over those sums, and the result is joined back.
    Only the per-key table is ordered in one task; fact rows never are.  When the key is a
    date the per-key table has at most one row per calendar day (under 37,000 rows for a
    century), which proves it small enough to broadcast; any other key type is left to the
    planner, which broadcasts only what it measures as small.
    """
    per_key = df.groupBy(order_col).agg(F.sum(value_col).alias("_key_sum"))
    w = Window.orderBy(order_col).rowsBetween(-preceding, 0)
    framed = per_key.select(order_col, F.sum("_key_sum").over(w).alias(out_col))
    if isinstance(df.schema[order_col].dataType, T.DateType):
        framed = F.broadcast(framed)
    return df.join(framed, order_col, "inner")


def daily_totals(df: DataFrame, date_col: str, value_col: str, out_col: str) -> DataFrame:
    """One row per date with rows: the sum of ``value_col`` (partial aggregation per task)."""
    return df.groupBy(date_col).agg(F.sum(value_col).alias(out_col))
