"""Validate payment requests continuously and append accepted ones to payment.

Every micro-batch records its outcomes in a ledger partitioned by batch id.  A replayed batch
finds its ledger partition and reuses those outcomes instead of deciding again, and ledger
payments already present in payment (by payment_id) are not appended again.  Re-sent
intake_ids are dropped by the stream's own de-duplication state, which is keyed, kept in the
checkpoint and restored with it, so no batch scans the growing ledger for earlier ids (for a
large state, use the RocksDB state store provider).  New payment_ids are always above every
earlier one: the highest id assigned so far is read from the latest ledger batch that accepted
a request, and only payments above it are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.plans.changes import (OUTCOME_COLUMNS, intake_outcomes, payer_lookup, payments_from_outcomes,
                                     validate_intake)
from shopwindow.sources import fs
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import read_table, read_table_stream
from shopwindow.streaming.common import default_locations, run_stream

LEDGER = "payment_intake_outcome"
QUARANTINE = "payment_intake_quarantine"


def assigned_high_water(store: TableStore):
    """The highest payment_id the ledger assigned, from the latest batch with an accepted request.

    Ids grow with the batch id, so only that batch's folder is read; batch folders are found
    by listing the ledger, not by scanning it.
    """
    names = fs.list_names(store.spark, store.path(LEDGER))
    batches = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)
    ledger = store.read(LEDGER)
    for batch_id in batches:
        top = ledger.where(F.col("batch_id") == batch_id).agg(F.max("payment_id")).first()[0]
        if top is not None:
            return top
    return None


def apply_intake_batch(store: TableStore, payers: DataFrame, batch: DataFrame, epoch: int,
                       staff_id: int | None) -> None:
    """Decide one micro-batch (or reuse its ledger on replay) and append its accepted payments.

    ``payers`` is the staged name-to-customer lookup (see ``payer_lookup``).
    """
    ledger_exists = store.exists(LEDGER)
    ledger = store.read(LEDGER) if ledger_exists else None
    replay = ledger_exists and ledger.where(F.col("batch_id") == epoch).limit(1).count() > 0
    if not replay:
        fresh = batch.dropDuplicates(["intake_id"])
        payments = store.read("payment")
        if ledger_exists:
            # Only payments above the highest id this stream assigned can raise the floor; as a
            # literal the bound reaches the Parquet scan, which skips row groups by statistics
            # instead of reading every payment_id in every micro-batch.
            assigned = assigned_high_water(store)
            if assigned is not None:
                payments = payments.where(F.col("payment_id") > F.lit(assigned))
            floor = F.greatest(F.lit(assigned).cast("bigint"), payments.agg(F.max("payment_id")).scalar())
        else:
            floor = payments.agg(F.max("payment_id")).scalar()
        outcomes = intake_outcomes(validate_intake(fresh, lookup=payers), floor).withColumn("batch_id", F.lit(epoch))
        store.replace_partitions(LEDGER, outcomes, ["batch_id"])
    decided = store.read(LEDGER).where(F.col("batch_id") == epoch)
    store.replace_partitions(QUARANTINE, decided.where(F.col("status") == "rejected")
                             .select("intake_id", "reason", "batch_id"), ["batch_id"])
    pending = payments_from_outcomes(decided, staff_id)
    bounds = pending.agg(F.min("payment_id"), F.max("payment_id")).first()
    if bounds[0] is None:
        return
    existing = store.read("payment").where(F.col("payment_id").between(bounds[0], bounds[1])).select("payment_id")
    store.append("payment", pending.join(existing, "payment_id", "left_anti"))


def start_payment_intake_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                                staff_id: int | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = True):
    if not store.exists("payment"):
        store.overwrite("payment", read_table(spark, source, "payment"))
    # the payer lookup is built once per start and staged, not re-aggregated in every batch;
    # a run that processes what is present and stops removes its staged copy afterwards
    payers, staged = store.staged(payer_lookup(read_table(spark, source, "customers")), "payer_lookup")
    intake = read_table_stream(spark, source, "payment_intake", max_files_per_trigger).dropDuplicates(["intake_id"])
    writer = (intake.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: apply_intake_batch(store, payers, df, epoch, staff_id)))
    query = run_stream(writer, available_now)
    if available_now:
        store.drop_staged(staged)
    return query


def payment_intake_stream(spark: SparkSession, source: str, store: TableStore | None = None,
                          checkpoint: str | None = None, staff_id: int | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every payment_intake file present as a stream and return one outcome per intake_id."""
    store, checkpoint = default_locations(spark, store, "payment_intake_stream", checkpoint)
    start_payment_intake_stream(spark, source, store, checkpoint, staff_id, max_files_per_trigger)
    return store.read(LEDGER).select(*OUTCOME_COLUMNS)
