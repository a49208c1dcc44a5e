"""The previous value within a key, computed in range pieces, equals a plain per-key lag."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopwindow.operators.sequences import previous_in_key
from shopwindow.sources.tables import Tables


def _plain_lag(df, key, order, out):
    return df.withColumn(out, F.lag(order).over(Window.partitionBy(key).orderBy(order)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_matches_plain_lag_on_the_rental_feed(spark, sf01):
    # every feed row (versions and exact copies included) is a deterministic input
    rentals = Tables(spark, sf01).rental.select("customer_id", "rental_id", "rental_date")
    got = previous_in_key(rentals, "customer_id", "rental_date", "prev", partitions=7)
    want = _plain_lag(rentals, "customer_id", "rental_date", "prev")
    assert got.count() == want.count()
    assert _rows(got.select("customer_id", "rental_date", "prev")) == _rows(want.select("customer_id", "rental_date", "prev"))


def test_one_key_holding_every_row_is_split_and_stitched(spark):
    # a single hot key with repeated order values, plus NULL keys and orders (invented rows)
    rows = [(1, v) for v in [5, 1, 3, 3, 9, 2, 8, 7, 6, 4, 10, 11]] + [(None, 1), (2, None), (2, 4)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = previous_in_key(df, "k", "v", "prev", partitions=4)
    hot = sorted((r.v, r.prev) for r in got.where("k = 1").collect())
    assert hot == [(1, None), (2, 1), (3, 2), (3, 3), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9), (11, 10)]
    assert sorted(((r.k, r.v, r.prev) for r in got.where("k IS NULL OR k = 2").collect()), key=repr) == \
        sorted([(None, 1, None), (2, None, None), (2, 4, None)], key=repr)


def test_customer_gaps_equal_a_direct_computation(spark, sf01):
    """Lower median and longest gap per customer, against pandas on the whole sf0.01 feed."""
    from decimal import ROUND_HALF_UP, Decimal

    import pandas as pd

    from shopwindow.plans import rental

    feed = pd.read_parquet(f"{sf01}/rental.parquet")
    current = (feed.sort_values("last_update").groupby("rental_id").tail(1)
               .dropna(subset=["customer_id", "rental_date"]))
    want = {}
    for customer, dates in current.groupby("customer_id")["rental_date"]:
        ordered = sorted(dates)
        gaps = sorted((b - a).total_seconds() * 1_000_000 for a, b in zip(ordered, ordered[1:]))

        def days(micros):
            return (Decimal(int(micros)) / Decimal(86_400_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[int(customer)] = (len(ordered), days(gaps[(len(gaps) - 1) // 2]) if gaps else None,
                               days(gaps[-1]) if gaps else None)
    got = {r.customer_id: (r.rentals, r.median_gap_days, r.longest_gap_days)
           for r in rental.customer_rental_gaps(spark, sf01).collect()}
    assert got == want


def test_random_inputs_match_plain_lag(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.one_of(st.none(), st.sampled_from([1, 1, 1, 1, 2, 3])),   # key 1 dominates
                    st.one_of(st.none(), st.integers(-5, 20)))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=40), st.integers(1, 6))
    def check(rows, pieces):
        df = spark.createDataFrame(rows, "k long, v long")
        got = previous_in_key(df, "k", "v", "prev", partitions=pieces)
        valid = df.where("k IS NOT NULL AND v IS NOT NULL")
        want = _plain_lag(valid, "k", "v", "prev").unionByName(
            df.where("k IS NULL OR v IS NULL").withColumn("prev", F.lit(None).cast("long")))
        assert _rows(got) == _rows(want)

    check()
