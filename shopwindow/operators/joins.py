"""Joins that Spark would plan as a comparison of every pair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_any(left: DataFrame, right: DataFrame, conditions: Mapping[str, Sequence[tuple[str, str]]], time: str,
                since: str, within_seconds: int) -> DataFrame:
    """Pairs that fulfil at least one of several conditions, each pair once.

    A condition is a name and pairs of columns (left, right) that must all be equal; the result
    has a boolean column of that name, which is never NULL.  In addition ``time`` of the left row
    must lie between ``since`` of the right row and ``within_seconds`` later, both included.

    An OR of equalities has no key to join on.  Here every condition is an equi join of its own
    that leaves out the pairs found by an earlier one, so nothing has to be made distinct.  The
    time is part of the key, cut into periods of the allowed length: a key with very many rows
    on both sides is spread over its periods.  The column names of both sides must differ.
    """
    period = lambda c: F.floor(F.unix_micros(F.col(c).cast("timestamp")) / F.lit(within_seconds * 1_000_000)).cast("long")
    near = (F.col(time) >= F.col(since)) & (F.col(time) <= F.col(since) + F.make_dt_interval(secs=F.lit(within_seconds)))
    left = left.withColumn("_period", period(time))
    # what is allowed after a moment lies in its own period and the next
    right = right.withColumn("_in_period", F.explode(F.array(period(since), period(since) + 1)))
    holds = {name: F.coalesce(reduce(Column.__and__, [F.col(a) == F.col(b) for a, b in keys]), F.lit(False))
             for name, keys in conditions.items()}
    found, earlier = [], F.lit(False)
    for name, keys in conditions.items():
        equal = reduce(Column.__and__, [F.col(a) == F.col(b) for a, b in keys], F.col("_period") == F.col("_in_period"))
        found.append(left.join(right, equal & near & ~earlier).select("*", *[c.alias(n) for n, c in holds.items()]))
        earlier = earlier | holds[name]
    return reduce(DataFrame.unionByName, found).drop("_period", "_in_period")
