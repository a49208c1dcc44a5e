"""Current state of a change feed.

A feed holds versions of entities; the current state of an entity is its version with the
greatest version column.  The reduction is an aggregation (``max_by``), so each map task first
collapses the versions it holds and only one row per key and task crosses the shuffle.  It is
idempotent and order-free: reordering or repeating feed rows does not change the result, and
merging a later slice into an earlier state equals one run over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_state(feed: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: all columns of the row with the greatest ``version``.

    Each column is reduced by itself, so columns that a report does not use are never read.
    Rows of one key and version must be copies of each other.
    """
    others = [c for c in feed.columns if c != key]
    latest = (feed.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(*[(F.max(c) if c == version else F.max_by(c, version)).alias(c) for c in others]))
    return latest.select(key, *others)


def merge_state(state: DataFrame, feed_slice: DataFrame, key: str, version: str) -> DataFrame:
    """Fold a slice of the feed into an existing state (same columns as the feed)."""
    return current_state(state.unionByName(feed_slice.select(*state.columns)), key, version)
