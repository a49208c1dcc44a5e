"""Jobs that share a store build on each other, and numbering holds for rows with further columns."""

import pytest
from pyspark.sql import functions as F

from shopwindow.operators.numbering import global_row_number
from shopwindow.operators.sequences import previous_in_key
from shopwindow.plans import changes
from shopwindow.sources.store import TableStore
from tests.builders import frame, ts


@pytest.mark.parametrize("partitions", [8, 40])
def test_numbers_are_dense_with_further_columns(spark, partitions):
    rows = spark.range(400_000).select(F.hash("id").alias("k"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    got = global_row_number(rows, [F.col("k"), F.col("id")], "n", partitions).agg(F.count("n"), F.countDistinct("n"), F.max("n")).first()
    assert tuple(got) == (400_000,) * 3


def test_previous_value_with_further_columns(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("k"), F.col("id").alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    wrong = previous_in_key(rows, "k", "at", "before", 16).where(~F.col("before").eqNullSafe(F.when(F.col("at") > 2, F.col("at") - 3)))
    assert wrong.count() == 0


def _customers(spark, ids):
    return frame(spark, "customers", [{"cust_id": i, "cust_first_name": f"n{i}", "cust_last_name": "x", "last_update": ts("2020-01-01")} for i in ids])


def test_insert_rerun_update_and_purge_keep_each_other(spark, scratch):
    source = {"customers": _customers(spark, [1, 2]), "rental": frame(spark, "rental", []), "payment": frame(spark, "payment", [])}
    store = TableStore(spark, scratch + "/store")
    batch = _customers(spark, [2, 3, 4]).withColumn("seq", F.lit(1))
    assert changes.customer_batch_insert(spark, source, batch, store).count() == 2
    assert changes.customer_batch_insert(spark, source, batch, store).count() == 0
    updates = spark.createDataFrame([(3, "new", "x", "e@example.org")], "cust_id long, cust_first_name string, cust_last_name string, cust_email string")
    changes.update_customer_profile(spark, source, updates, "2021-01-01 00:00:00", store)
    changes.customer_purge_cascade(spark, source, spark.createDataFrame([(1,)], "cust_id long"), store)
    assert sorted((r.cust_id, r.cust_first_name) for r in store.read("customers").collect()) == [(2, "n2"), (3, "new"), (4, "n4")]


def test_a_stopped_publication_leaves_the_table(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch + "/store")
    store.overwrite("t", spark.range(3))
    monkeypatch.setattr("shopwindow.sources.fs.publish_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        store.overwrite("t", spark.range(5))
    assert TableStore(spark, scratch + "/store").read("t").count() == 3


def test_quarantine_is_completed_after_a_stop(spark, scratch, monkeypatch):
    # payment requests made up for the test; the second ends in a line break
    intake = frame(spark, "payment_intake", [{"intake_id": 1, "payer_name": "nobody", "amount_text": "1", "method": "Cash", "received_at": ts("2020-01-01")},
                                             {"intake_id": 2, "payer_name": "n1 x", "amount_text": "12\n", "method": "Cash", "received_at": ts("2020-01-01")}])
    source = {"customers": _customers(spark, [1]), "payment": frame(spark, "payment", []), "payment_intake": intake}
    store, append = TableStore(spark, scratch + "/store"), TableStore.append

    def stop(self, name, df):
        if name == "payment_intake_quarantine":
            raise OSError("stopped")
        append(self, name, df)

    monkeypatch.setattr(TableStore, "append", stop)
    with pytest.raises(OSError):
        changes.payment_intake_load(spark, source, store)
    monkeypatch.setattr(TableStore, "append", append)
    changes.payment_intake_load(spark, source, store)
    assert sorted((r.intake_id, r.reason) for r in store.read("payment_intake_quarantine").collect()) == [(1, "unknown_payer"), (2, "bad_amount")]


def test_current_state_reads_only_used_columns(spark, sf001):
    from shopwindow.plans import rental
    plan = rental.inventory_in_stock(spark, sf001)._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan"):]
    assert "SortAggregate" not in physical and "staff_id" not in physical


def test_retired_lines_and_partial_batches(spark, scratch):
    rows = [(1, "A.", "A. Kits"), (2, "A.", "AB Kits"), (3, "A.", None), (4, "B", "B B Kits"), (5, "B", "kits")]
    products = spark.createDataFrame(rows, "prod_id long, prod_category string, prod_subcategory string")
    source = {"products": products, "sales_fact": frame(spark, "sales_fact", [{"prod_id": i, "cust_id": 1} for i in (1, 1, 2, 3, 4, 5, 99)])}
    store = TableStore(spark, scratch + "/store")
    assert sorted(r.prod_id for r in changes.retire_product_line(spark, source, "Kits", store).collect()) == [2, 3, 5, 99]
    assert sorted(r.prod_id for r in store.read("products").collect()) == [2, 3, 5]
    assert {r.table_name: r.rows_removed for r in store.read("retired_rows").collect()} == {"products": 2, "sales_fact": 3}
    changes.retire_product_line(spark, source, "Kits", store)
    assert {r.table_name: r.rows_removed for r in store.read("retired_rows").collect()} == {"products": 0, "sales_fact": 0}
    batches = [spark.createDataFrame([(7, None)], "prod_id long, quantity_sold long"), spark.createDataFrame([(8,)], "prod_id long")]
    added = {r.prod_id: r for r in changes.load_partial_sales(spark, batches, "2002-01-01", store).collect()}
    assert added[7].quantity_sold is None and added[8].quantity_sold == 1 and str(added[8].time_id) == "2002-01-01" and added[8].amount_sold == 0
    assert store.read("sales_fact").count() == 6
