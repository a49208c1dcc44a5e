"""Differences between table versions, on rows invented for the tests and on the rental feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopwindow.plans import versions
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables

SCHEMA = "id long, name string, price int, at timestamp_ntz, change string"  # the last clashes with a column of the result


def test_changed_cells_and_rows(spark, scratch):
    store, noon = TableStore(spark, scratch), dt.datetime(2020, 1, 1, 12)
    old = [(1, "a", 1, noon, "x"), (2, "b", 2, noon, None), (3, None, None, None, None), (-5, "e", 5, noon, "x")]
    new = [(1, "a", 1, noon, "x"), (2, "B", 2, noon + dt.timedelta(microseconds=5), None), (3, "", None, None, "y"), (9, "z", 9, noon, "x")]
    for name, rows in (("old", old), ("new", new)):
        versions.save_version(store, name, spark.createDataFrame(rows, SCHEMA), "id", 2)
    got = {tuple(r)[:5] for r in versions.table_version_changes(store, "old", "new", "id").collect()}
    assert got == {(2, "updated", "name", "b", "B"), (2, "updated", "at", "2020-01-01 12:00:00.000000", "2020-01-01 12:00:00.000005"),
                   (3, "updated", "name", None, ""), (3, "updated", "change", None, "y"), (-5, "deleted", None, None, None), (9, "inserted", None, None, None)}
    back = {tuple(r)[:5] for r in versions.table_version_changes(store, "new", "old", "id").collect()}
    swap = {"inserted": "deleted", "deleted": "inserted", "updated": "updated"}
    assert back == {(k, swap[c], col, b, a) for k, c, col, a, b in got}
    assert versions.table_version_changes(store, "old", "old", "id").count() == 0


def test_only_blocks_that_differ_are_read(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    rows = Tables(spark, sf01).payment
    block = 500
    versions.save_version(store, "old", rows, "payment_id", block)
    versions.save_version(store, "new", rows.withColumn("amount", F.when(F.col("payment_id") == 1234, F.lit("0.07").cast("decimal(18,2)")).otherwise(F.col("amount"))),
                          "payment_id", block)
    assert versions.changed_blocks(store, "old", "new") == [1234 // block]
    changes = versions.table_version_changes(store, "old", "new", "payment_id")
    assert [(r.payment_id, r.column_name, r.new_value) for r in changes.collect()] == [(1234, "amount", "0.07")]
