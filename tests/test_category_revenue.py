"""Revenue kept by streams equals revenue computed at once, whatever the order, the batches and the stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables
from shopwindow.streaming import category_revenue as cr
from tests.builders import frame, money, ts
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_whole_tables_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_matches_sql(cr.category_revenue_stream(spark, root, block_ids=2000), root, cr.CATEGORY_REVENUE_STREAM_SQL) > 0


def test_many_files_with_a_stop_and_late_files(spark, sf01, scratch):
    t = Tables(spark, sf01)
    for name in ("inventory", "film"):
        t[name].write.parquet(f"{scratch}/{name}.parquet")
    store = TableStore(spark, f"{scratch}/store")
    halves = {"rental": "xxhash64(last_update) % 2 = 0", "payment": "payment_id % 2 = 0"}
    for later in (False, True):  # the rest, and all rental rows once more, arrive after the first run has ended
        for name, half in halves.items():
            rows = t[name].where("true" if later and name == "rental" else f"NOT ({half})" if later else half)
            rows.repartition(3).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        got = cr.category_revenue_stream(spark, scratch, store, f"{scratch}/checkpoint", 2000, max_files_per_trigger=1)
    assert_matches_sql(got, sf01, cr.CATEGORY_REVENUE_STREAM_SQL)


def test_money_moves_with_the_copy_and_waits_for_the_rental(spark, scratch):
    categories = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "inventory_id long, category_name string")
    store = TableStore(spark, scratch)

    def send(rentals=(), payments=()):
        r = frame(spark, "rental", [{"rental_id": i, "inventory_id": copy, "last_update": ts(at)} for i, copy, at in rentals])
        p = frame(spark, "payment", [{"payment_id": i, "rental_id": rental, "amount": money(5), "payment_date": ts("2018-05-01")} for i, rental in payments])
        none = lambda df: F.lit(None).cast(df.schema)
        batch = r.select(F.struct("*").alias("rental"), none(p).alias("payment")).unionByName(p.select(none(r).alias("rental"), F.struct("*").alias("payment")))
        cr.apply_batch(store, categories, batch, 10)
        return {x.category_name: int(x.revenue) for x in store.read(cr.REVENUE).collect()}

    assert send(payments=[(1, 7), (2, None), (3, 55)]) == {}
    assert send(rentals=[(7, 1, "2018-05-01")]) == {"Drama": 5}
    assert send(rentals=[(55, 1, "2018-05-01")], payments=[(1, 7)]) == {"Drama": 10}
    assert send(rentals=[(7, 2, "2018-05-03"), (7, 1, "2018-05-02")]) == {"Drama": 5, "Comedy": 5}
    assert send(rentals=[(7, 9, "2018-05-04"), (55, 9, "2018-05-04")]) == {}
