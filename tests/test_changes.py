"""Laws of the table-change jobs (invented rows unless the sf0.01 tables are named)."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopwindow.operators.changefeed import current_state, merge_state
from shopwindow.operators.changes import delete_where, insert_skip_conflicts
from shopwindow.plans import changes
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables
from tests.builders import frame, money, ts


def test_insert_skips_existing_and_repeated_keys_but_not_nulls(spark):
    table = spark.createDataFrame([("a", 0)], "k string, seq int")
    batch = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)], "k string, seq int")
    out = insert_skip_conflicts(table, batch, "k", [F.col("seq")]).collect()
    assert sorted((r.k or "", r.seq) for r in out) == [("", 4), ("", 5), ("b", 2)]


def test_bulk_delete_keeps_null_predicates(spark):
    df = spark.range(1, 100_001).select(F.concat(F.lit("row "), F.col("id").cast("string")).alias("col"))
    kept, deleted = delete_where(df, F.split("col", " ")[1].cast("int") % 3 == 0)
    assert (kept.count(), deleted.count()) == (66_667, 33_333)
    nulls = spark.createDataFrame([(None,), (3,)], "x int")
    kept, deleted = delete_where(nulls, F.col("x") % 3 == 0)
    assert (kept.count(), deleted.count()) == (1, 1)


def test_current_state_ignores_order_and_repeats(spark, sf01):
    feed = Tables(spark, sf01).rental
    base = current_state(feed, "rental_id", "last_update")
    shuffled = current_state(feed.unionByName(feed.sample(0.3, seed=7)).repartition(5), "rental_id", "last_update")
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    early, late = feed.where(F.col("rental_id") % 2 == 0), feed.where(F.col("rental_id") % 2 == 1)
    merged = merge_state(current_state(late.unionByName(early.limit(500)), "rental_id", "last_update"), early,
                         "rental_id", "last_update")
    assert merged.exceptAll(base).count() == 0 and base.exceptAll(merged).count() == 0


def test_merge_feed_slice_into_stored_state(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    feed = Tables(spark, sf01).rental
    changes.merge_rental_feed(store, feed.where(F.col("last_update") < F.lit("2018-01-01").cast("timestamp_ntz")))
    merged = changes.merge_rental_feed(store, feed.where(F.col("last_update") >= F.lit("2018-01-01").cast("timestamp_ntz")))
    whole = current_state(feed, "rental_id", "last_update")
    assert merged.exceptAll(whole).count() == 0 and merged.count() == whole.count()


def test_sales_load_partitions_accepted_rows_and_reruns_once(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    first = changes.load_sales_fact(spark, sf01, store)
    again = changes.load_sales_fact(spark, sf01, store)
    total = Tables(spark, sf01).sales_fact.count()
    assert first.count() == total and again.count() == total
    assert store.partition_columns("sales") == ["sales_year"]
    assert sorted(n for n in os.listdir(store.path("sales")) if n.startswith("sales_year=")) == [
        "sales_year=1998", "sales_year=1999", "sales_year=2000", "sales_year=2001"]


def test_intake_rerun_never_appends_twice(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    first = changes.payment_intake_load(spark, sf01, store)
    paid = store.read("payment").count()
    again = changes.payment_intake_load(spark, sf01, store)
    assert store.read("payment").count() == paid
    assert again.count() == first.count() == first.select("intake_id").distinct().count()
    accepted = first.where(F.col("status") == "accepted")
    assert paid == Tables(spark, sf01).payment.count() + accepted.count()
    assert store.read("payment").groupBy("payment_id").count().where(F.col("count") > 1).count() == 0


def test_strict_intake_refuses_a_batch_with_rejections(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError):
        changes.payment_intake_load(spark, sf01, store, strict=True)
    assert store.read("payment").count() == Tables(spark, sf01).payment.count()
    assert not store.exists("payment_intake_outcome") and not store.exists("payment_intake_quarantine")


def test_intake_reasons(spark):
    # made-up payment requests and customers
    customers = frame(spark, "customers", [{"cust_id": 5, "cust_first_name": "Ann", "cust_last_name": "Lee"},
                                           {"cust_id": 3, "cust_first_name": "Ann", "cust_last_name": "Lee"}])
    intake = frame(spark, "payment_intake", [
        {"intake_id": 1, "payer_name": "Ann Lee", "amount_text": " 12.5 ", "method": "Cash", "paid_on": None},
        {"intake_id": 2, "payer_name": "ann lee", "amount_text": "12", "method": "Cash"},
        {"intake_id": 3, "payer_name": "Ann Lee", "amount_text": "12,50", "method": "Cash"},
        {"intake_id": 4, "payer_name": "Ann Lee", "amount_text": "1", "method": "cash"},
        {"intake_id": 5, "payer_name": "Ann Lee", "amount_text": "0", "method": "Credit Card"},
        {"intake_id": 6, "payer_name": "Ann Lee", "amount_text": "7.25", "method": "Mobile Payment",
         "paid_on": ts("2020-01-01 00:00:00").date()}])
    out = {r.intake_id: (r.reason, r.customer_id) for r in changes.validate_intake(intake, customers).collect()}
    assert out == {1: ("missing_date", 3), 2: ("unknown_payer", None), 3: ("bad_amount", 3), 4: ("bad_method", 3),
                   5: ("bad_amount", 3), 6: (None, 3)}


def test_add_films_requires_a_known_language(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError):
        changes.add_films(spark, sf01, ["X"], language="Klingon", store=store)
    assert not store.exists("film")
    added = changes.add_films(spark, sf01, ["NEW DAWN", "NEW DAWN", "Quiet Harbor"], 2024, "English", store)
    top = Tables(spark, sf01).film.agg(F.max("film_id")).first()[0]
    assert [(r.film_id, r.title, r.rental_rate) for r in added.orderBy("film_id").collect()] == [
        (top + 1, "NEW DAWN", Decimal("4.99")), (top + 2, "NEW DAWN", Decimal("4.99")), (top + 3, "Quiet Harbor", Decimal("4.99"))]


def test_purge_leaves_no_orphans(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    t = Tables(spark, sf01)
    doomed = t.customers.where(F.col("cust_id") % 50 == 0).select("cust_id")
    report = changes.customer_purge_cascade(spark, sf01, doomed, store)
    removed = report.groupBy("table_name").agg(F.sum("rows_removed").alias("n"))
    counts = {r.table_name: r.n for r in removed.collect()}
    for name in ("customers", "rental", "payment"):
        assert store.read(name).count() + counts.get(name, 0) == t[name].count()
    gone = report.where(F.col("table_name") == "rental").select(F.col("id").alias("rental_id"))
    assert store.read("payment").join(gone, "rental_id", "left_semi").count() == 0


def test_profile_update_stamps_only_changed_rows(spark):
    customers = frame(spark, "customers", [
        {"cust_id": 1, "cust_first_name": " Ann", "cust_last_name": "Lee", "last_update": ts("2019-01-01 00:00:00")},
        {"cust_id": 2, "cust_first_name": "Bo", "cust_last_name": "Ng", "cust_email": None,
         "last_update": ts("2019-01-01 00:00:00")},
        {"cust_id": 3, "cust_first_name": "Cy", "cust_last_name": "Oz", "last_update": ts("2019-01-01 00:00:00")}])
    updates = spark.createDataFrame([(1, "Ann", "Lee", None), (2, "Bo", "Ng", None), (9, "Zed", "Q", None)],
                                    "cust_id long, cust_first_name string, cust_last_name string, cust_email string")
    from shopwindow.operators.changes import update_with_stamp
    out = {r.cust_id: r for r in update_with_stamp(customers, updates, "cust_id",
                                                   ["cust_first_name", "cust_last_name", "cust_email"], "last_update",
                                                   F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")).collect()}
    assert out[1].cust_first_name == "Ann" and out[1].last_update == ts("2020-01-01 00:00:00")
    assert out[2].last_update == ts("2019-01-01 00:00:00") and out[3].last_update == ts("2019-01-01 00:00:00")
    assert sorted(out) == [1, 2, 3]


def test_patches_cast_and_reject(spark):
    film = frame(spark, "film", [{"film_id": 1, "title": "A", "length": 90, "release_year": 2000,
                                  "rental_rate": money("0.99")}])
    patches = spark.createDataFrame(
        [(1, 1, "length", "100"), (2, 1, "length", "120"), (3, 1, "release_year", "unknown"), (4, 2, "title", "X"),
         (5, 1, "budget", "5"), (6, 1, "film_id", "7"), (7, 1, "rental_rate", "2.99")],
        "seq long, film_id long, column_name string, value_text string")
    patched, rejected = changes.patch_cells(film, patches, "film_id")
    row = patched.first()
    assert (row.length, row.release_year, row.rental_rate, row.title) == (120, 2000, Decimal("2.99"), "A")
    assert {r.seq: r.reason for r in rejected.collect()} == {3: "bad_value", 4: "unknown_row", 5: "unknown_column",
                                                             6: "unknown_column"}


def test_entitlements_only_show_granted_customers(spark, sf01, scratch):
    grants = spark.createDataFrame([("p1", 1), ("p1", 1), ("p2", 2)], "principal string, customer_id long")
    out = changes.extract_entitled_rows(spark, sf01, grants, TableStore(spark, scratch))
    by = {r.principal: r.n for r in out.groupBy("principal").agg(F.count(F.lit(1)).alias("n")).collect()}
    pay = Tables(spark, sf01).payment
    assert by.get("p1", 0) == pay.where(F.col("customer_id") == 1).count()
    assert by.get("p2", 0) == pay.where(F.col("customer_id") == 2).count()
    with pytest.raises(ValueError):
        changes.extract_entitled_columns(spark, sf01, "customers", ["cust_id", "salary"])


def test_principals_that_look_like_numbers_stay_apart(spark, sf01, scratch):
    grants = spark.createDataFrame([("007", 1), ("7", 2), ("2020-01-01", 2)], "principal string, customer_id long")
    out = changes.extract_entitled_rows(spark, sf01, grants, TableStore(spark, scratch))
    assert {tuple(r) for r in out.select("principal", "customer_id").distinct().collect()} == {("007", 1), ("7", 2), ("2020-01-01", 2)}


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 4000, 1, 2).selectExpr("id", "id % 40 AS part")
    store.overwrite("t", rows, partition_by=["part"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if str(tmp_path) in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert written and not any("Sort" in p for p in written)
    assert sorted(map(tuple, store.read("t").collect())) == [(n, n % 40) for n in range(4000)]
