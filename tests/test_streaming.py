"""Streams over several files with a stop and restart equal the batch result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shopwindow.operators.changefeed import current_state
from shopwindow.plans import changes
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables
from shopwindow.streaming import payment_intake, rental_state, sales_daily


def _split(df, folder, name, parts):
    """Write a table as several files in arrival order: part 0 first."""
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    for i, chunk in enumerate(parts):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp_{name}_{i}"))
        [f] = [x for x in os.listdir(os.path.join(folder, f"_tmp_{name}_{i}")) if x.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_tmp_{name}_{i}", f), os.path.join(path, f"part-{i:03d}.parquet"))
    return path


def _copy_dims(spark, sf01, folder, names):
    for name in names:
        Tables(spark, sf01)[name].write.parquet(os.path.join(folder, name))


def test_rental_stream_with_late_versions_and_restart(spark, sf01, scratch):
    feed = Tables(spark, sf01).rental
    # late closing versions arrive first, then the rest in two files
    late = feed.where(F.col("return_date").isNotNull() & (F.col("rental_id") % 3 == 0))
    rest = feed.exceptAll(late)
    src = os.path.join(scratch, "src")
    _split(spark, src, "rental", [late, rest.where(F.col("rental_id") % 2 == 0)])
    store = TableStore(spark, os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    rental_state.start_rental_state_stream(spark, src, store, ckpt, block_ids=500, max_files_per_trigger=1)
    _split(spark, src, "rental", [late, rest.where(F.col("rental_id") % 2 == 0), rest.where(F.col("rental_id") % 2 == 1),
                                  feed.limit(300)])
    rental_state.start_rental_state_stream(spark, src, store, ckpt, block_ids=500, max_files_per_trigger=1)
    got = store.read("rental_state").drop(rental_state.BLOCK)
    want = current_state(feed, "rental_id", "last_update")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_rental_stream_rewrites_only_touched_blocks(spark, sf01, scratch):
    feed = Tables(spark, sf01).rental.where(F.col("rental_id") < 1000)
    src = os.path.join(scratch, "src")
    _split(spark, src, "rental", [feed.where(F.col("rental_id") < 900)])
    store = TableStore(spark, os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    rental_state.start_rental_state_stream(spark, src, store, ckpt, block_ids=100)

    def files_by_block():
        root = store.path("rental_state")
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("_block=")}

    before = files_by_block()
    assert len(before) == 9
    _split(spark, src, "rental", [feed.where(F.col("rental_id") < 900), feed.where(F.col("rental_id") >= 900)])
    rental_state.start_rental_state_stream(spark, src, store, ckpt, block_ids=100)
    after = files_by_block()
    assert {d: after[d] for d in before} == before
    assert set(after) - set(before) == {"_block=9"}
    got = store.read("rental_state").drop(rental_state.BLOCK)
    want = current_state(feed, "rental_id", "last_update")
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == want.count()


def test_sales_stream_counts_copies_and_late_days_once(spark, sf01, scratch):
    sales = Tables(spark, sf01).sales_fact
    src = os.path.join(scratch, "src")
    _copy_dims(spark, sf01, src, ["channels"])
    recent = sales.where(F.col("time_id") >= F.lit("2000-01-01").cast("date"))
    older = sales.where(F.col("time_id") < F.lit("2000-01-01").cast("date"))
    _split(spark, src, "sales_fact", [recent, older])
    store = TableStore(spark, os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    sales_daily.start_sales_daily_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    sales_daily.start_sales_daily_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    got = store.read("sales_daily").drop("sales_year")
    want = (sales.join(Tables(spark, sf01).channels, "channel_id", "left").groupBy("time_id", "channel_desc")
            .agg(F.count(F.lit(1)).alias("sales_lines"), F.sum("quantity_sold").alias("quantity"),
                 F.sum("amount_sold").cast("decimal(28,2)").alias("amount")))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_intake_stream_applies_each_intake_once(spark, sf01, scratch):
    t = Tables(spark, sf01)
    src = os.path.join(scratch, "src")
    _copy_dims(spark, sf01, src, ["customers", "payment"])
    intake = t.payment_intake
    first, second = intake.where(F.col("intake_id") % 2 == 0), intake.where(F.col("intake_id") % 2 == 1)
    _split(spark, src, "payment_intake", [first, first.limit(50)])   # the second file re-sends requests
    store = TableStore(spark, os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    payment_intake.start_payment_intake_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    # stop, then restart from the checkpoint with more files, one of them re-sending again
    _split(spark, src, "payment_intake", [first, first.limit(50), second, second.limit(30)])
    payment_intake.start_payment_intake_stream(spark, src, store, ckpt, max_files_per_trigger=1)
    out = store.read(payment_intake.LEDGER)
    assert out.count() == intake.select("intake_id").distinct().count()
    batch = changes.intake_outcomes(changes.validate_intake(intake, t.customers), F.lit(0))
    assert (out.select("intake_id", "status", "reason", "customer_id", "amount")
            .exceptAll(batch.select("intake_id", "status", "reason", "customer_id", "amount")).count()) == 0
    pay = store.read("payment")
    accepted = out.where(F.col("status") == "accepted").count()
    assert pay.count() == t.payment.count() + accepted
    assert pay.select("payment_id").distinct().count() == pay.count()
    assert out.where(F.col("status") == "accepted").agg(F.min("payment_id")).first()[0] > \
        t.payment.agg(F.max("payment_id")).first()[0]


def test_sales_without_a_date_survive_later_batches(spark, scratch):
    store = TableStore(spark, scratch)
    total = "time_id date, channel_desc string, sales_lines long"
    for epoch, row in enumerate([(None, "Web", 1), (None, "Shop", 2), (None, "Web", 3), (dt.date(2000, 1, 1), "Web", 4)]):
        sales_daily.upsert_totals(store, spark.createDataFrame([row], total), epoch, "totals")
    assert {(r.time_id, r.channel_desc, r.sales_lines) for r in store.read("totals").collect()} == {
        (None, "Shop", 2), (None, "Web", 3), (dt.date(2000, 1, 1), "Web", 4)}
