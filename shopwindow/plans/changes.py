"""Table changes and loads as set-based Spark jobs.

Each job computes its result as a DataFrame, then writes through a ``TableStore``: the new
version is published only after Spark has committed every file, so a stopped run leaves the
previous version in place and a rerun publishes the same rows once.  When no store is given,
the job uses a fresh folder under the session's checkpoint root.  Jobs return what they
wrote, read back from the store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.dates import as_date, today, ts_literal
from shopwindow.operators.changefeed import current_state, merge_state
from shopwindow.operators.changes import assign_ids, delete_where, insert_skip_conflicts, update_with_stamp, with_defaults
from shopwindow.operators.quality import first_failure, flag_known, flag_membership
from shopwindow.session import scratch_folder
from shopwindow.sources.schemas import schema_of
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables


def _store(spark: SparkSession, store: TableStore | None, purpose: str) -> TableStore:
    return store if store is not None else TableStore(spark, scratch_folder(spark, purpose))


def _seed(store: TableStore, name: str, t: Tables) -> None:
    """Give the store its own copy of a source table the first time a job changes it."""
    if not store.exists(name):
        store.overwrite(name, t[name])


def _clustered(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by key so each file holds a disjoint key range (min/max pruning)."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key).sortWithinPartitions(key)


# -- load with quarantine --------------------------------------------------------------------
SALE_REASONS = ["unknown_product", "unknown_channel", "unknown_customer", "missing_amount", "bad_quantity"]


def validate_sales(t: Tables) -> DataFrame:
    """Every raw sale line (copies kept) with the first failing reason, NULL when valid."""
    raw = t.sales_fact
    products = (t.dimension("products").select("prod_id").distinct().withColumn("_prod_ok", F.lit(True)))
    channels = (t.dimension("channels").select("channel_id").distinct().withColumn("_chan_ok", F.lit(True)))
    flagged = (raw.join(products, "prod_id", "left").join(channels, "channel_id", "left"))
    flagged = flag_known(flagged, "cust_id", t.customers, "cust_id", "_cust_ok", values=raw)
    reason = first_failure([
        ("unknown_product", F.col("_prod_ok").isNull()),
        ("unknown_channel", F.col("_chan_ok").isNull()),
        ("unknown_customer", ~F.col("_cust_ok")),
        ("missing_amount", F.col("amount_sold").isNull()),
        ("bad_quantity", F.coalesce(F.col("quantity_sold") < 1, F.lit(True))),
    ])
    return flagged.select(*raw.columns, reason.alias("reason"))


def load_sales_fact(spark: SparkSession, source, store: TableStore | None = None,
                    table: str = "sales", quarantine: str = "sales_quarantine") -> DataFrame:
    """Load raw sale lines: valid rows to a table partitioned by year, the rest to quarantine.

    The sale lines never cross the network: products and channels are bounded dimensions
    (broadcast), and the customer check joins the lines only to the set of customer ids that
    are missing from customers (see ``flag_known``).  Each of the two writes is therefore a
    map-only pass over the lines.
    """
    t = Tables.of(spark, source)
    store = _store(spark, store, "load_sales_fact")
    checked = validate_sales(t)
    store.overwrite(table, checked.where(F.col("reason").isNull()).drop("reason")
                    .withColumn("sales_year", F.year("time_id")), partition_by=["sales_year"])
    store.overwrite(quarantine, checked.where(F.col("reason").isNotNull()))
    columns = schema_of("sales_fact").fieldNames()
    accepted = store.read(table).select(*columns).withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(store.read(quarantine).select(*columns, "reason"))


LOAD_SALES_FACT_SQL = """
SELECT s.*, CASE
  WHEN s.prod_id NOT IN (SELECT prod_id FROM products) THEN 'unknown_product'
  WHEN s.channel_id NOT IN (SELECT channel_id FROM channels) THEN 'unknown_channel'
  WHEN s.cust_id NOT IN (SELECT cust_id FROM customers) THEN 'unknown_customer'
  WHEN s.amount_sold IS NULL THEN 'missing_amount'
  WHEN s.quantity_sold IS NULL OR s.quantity_sold < 1 THEN 'bad_quantity' END AS reason
FROM sales_fact s
"""


# -- rental change feed -----------------------------------------------------------------------
def rental_current_state(spark: SparkSession, source, store: TableStore | None = None,
                         table: str = "rental_state") -> DataFrame:
    """Write each rental's current state as a table keyed (range-clustered) by rental_id."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "rental_current_state")
    state = current_state(t.rental, "rental_id", "last_update")
    store.overwrite(table, _clustered(state, "rental_id"))
    return store.read(table)


def merge_rental_feed(store: TableStore, feed_slice: DataFrame, table: str = "rental_state") -> DataFrame:
    """Fold a later slice of the feed into the stored state; equal to one run over the whole feed."""
    if not store.exists(table):
        merged = current_state(feed_slice, "rental_id", "last_update")
    else:
        merged = merge_state(store.read(table), feed_slice, "rental_id", "last_update")
    store.overwrite(table, _clustered(merged, "rental_id"))
    return store.read(table)


RENTAL_CURRENT_STATE_SQL = """
SELECT DISTINCT * FROM rental QUALIFY ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""


# -- payment intake -----------------------------------------------------------------------------
# accepted payment methods, exact text
PAYMENT_METHODS = ["Credit Card", "Cash", "Mobile Payment"]
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
INTAKE_REASONS = ["bad_method", "unknown_payer", "bad_amount", "missing_date"]


def payer_lookup(customers: DataFrame) -> DataFrame:
    """(full_name, customer_id): exact 'first last' names, the smallest cust_id per name."""
    return (customers.select(F.concat(F.col("cust_first_name"), F.lit(" "), F.col("cust_last_name")).alias("payer_name"),
                             "cust_id")
            .groupBy("payer_name").agg(F.min("cust_id").alias("customer_id")))


def validate_intake(intake: DataFrame, customers: DataFrame | None = None,
                    lookup: DataFrame | None = None) -> DataFrame:
    """(intake_id, reason, customer_id, amount, paid_on) per distinct intake_id; reason NULL when valid.

    Payers are resolved through ``payer_lookup(customers)``, or through an already built
    ``lookup`` (a job validating many batches builds it once).
    """
    names = lookup if lookup is not None else payer_lookup(customers)
    rows = intake.dropDuplicates(["intake_id"]).join(names, "payer_name", "left")
    text = F.trim(F.col("amount_text"))
    amount = text.try_cast("decimal(18,2)")
    amount_ok = text.rlike(AMOUNT_PATTERN) & (amount > 0)
    reason = first_failure([
        ("bad_method", ~F.coalesce(F.col("method").isin(PAYMENT_METHODS), F.lit(False))),
        ("unknown_payer", F.col("customer_id").isNull()),
        ("bad_amount", ~F.coalesce(amount_ok, F.lit(False))),
        ("missing_date", F.col("paid_on").isNull()),
    ])
    return rows.select("intake_id", reason.alias("reason"), "customer_id", amount.alias("amount"), "paid_on")


def intake_outcomes(checked: DataFrame, id_floor) -> DataFrame:
    """Outcome rows; accepted intakes get payment_id = floor + rank of intake_id among them."""
    accepted = assign_ids(checked.where(F.col("reason").isNull()), id_floor, [F.col("intake_id")], "payment_id")
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("payment_id", F.lit(None).cast("bigint"))
    both = accepted.unionByName(rejected)
    ok = F.col("reason").isNull()
    return both.select("intake_id", F.when(ok, "accepted").otherwise("rejected").alias("status"), "reason",
                       F.when(ok, F.col("customer_id")).alias("customer_id"),
                       F.when(ok, F.col("amount")).cast("decimal(18,2)").alias("amount"), "payment_id", "paid_on")


def payments_from_outcomes(outcomes: DataFrame, staff_id: int | None) -> DataFrame:
    """Accepted outcomes as payment rows (payment_date is midnight of paid_on; no rental)."""
    return outcomes.where(F.col("status") == "accepted").select(
        "payment_id", "customer_id", F.lit(staff_id).cast("bigint").alias("staff_id"),
        F.lit(None).cast("bigint").alias("rental_id"), "amount",
        F.col("paid_on").cast("timestamp_ntz").alias("payment_date"))


OUTCOME_COLUMNS = ["intake_id", "status", "reason", "customer_id", "amount", "payment_id"]


def payment_intake_load(spark: SparkSession, source, store: TableStore | None = None, staff_id: int | None = None,
                        outcomes_table: str = "payment_intake_outcome",
                        quarantine: str = "payment_intake_quarantine", strict: bool = False) -> DataFrame:
    """Validate payment requests, append accepted ones to payment with new ids, quarantine the rest.

    Idempotent: intake_ids already in the outcome ledger are not decided again, and the ledger's
    refusals and payments are appended only where quarantine and payment lack them, so a rerun
    after a stop between the writes completes the work without duplicates.  With
    ``strict`` any rejected request refuses the whole batch: no payment, outcome or quarantine
    row is written, and the first reasons are raised.
    """
    t = Tables.of(spark, source)
    store = _store(spark, store, "payment_intake_load")
    t = t.updated_by(store)
    _seed(store, "payment", t)
    intake = t.payment_intake
    floor = store.read("payment").agg(F.max("payment_id")).scalar()
    if store.exists(outcomes_table):
        ledger = store.read(outcomes_table)
        intake = intake.join(ledger.select("intake_id"), "intake_id", "left_anti")
        floor = F.greatest(floor, ledger.agg(F.max("payment_id")).scalar())
    fresh, staging = store.staged(intake_outcomes(validate_intake(intake, t.customers), floor), "payment_intake")
    if strict:
        rejected = fresh.where(F.col("status") == "rejected").select("intake_id", "reason").orderBy("intake_id").limit(5)
        sample = [(r.intake_id, r.reason) for r in rejected.collect()]
        if sample:
            store.drop_staged(staging)
            raise ValueError(f"payment batch refused; first rejected requests: {sample}")
    store.append(outcomes_table, fresh)
    ledger = store.read(outcomes_table)
    refused = ledger.where(F.col("status") == "rejected").drop("payment_id", "customer_id", "amount")
    if store.exists(quarantine):
        refused = refused.join(store.read(quarantine).select("intake_id"), "intake_id", "left_anti").select(*refused.columns)
    store.append(quarantine, refused)
    store.drop_staged(staging)
    pending = payments_from_outcomes(ledger, staff_id).join(store.read("payment").select("payment_id"),
                                                            "payment_id", "left_anti")
    store.append("payment", pending)
    return store.read(outcomes_table).select(*OUTCOME_COLUMNS)


PAYMENT_INTAKE_LOAD_SQL = """
WITH i AS (SELECT DISTINCT ON (intake_id) * FROM payment_intake),
n AS (SELECT cust_first_name || ' ' || cust_last_name AS payer_name, MIN(cust_id) AS customer_id FROM customers GROUP BY 1),
c AS (SELECT i.intake_id, n.customer_id, TRY_CAST(trim(i.amount_text, ' ') AS DECIMAL(18,2)) AS amount,
        CASE WHEN i.method IS NULL OR i.method NOT IN ('Credit Card', 'Cash', 'Mobile Payment') THEN 'bad_method'
             WHEN n.customer_id IS NULL THEN 'unknown_payer'
             WHEN NOT coalesce(regexp_full_match(trim(i.amount_text, ' '), '[0-9]+(\\.[0-9]{1,2})?'), false)
                  OR TRY_CAST(trim(i.amount_text, ' ') AS DECIMAL(18,2)) <= 0 THEN 'bad_amount'
             WHEN i.paid_on IS NULL THEN 'missing_date' END AS reason
      FROM i LEFT JOIN n ON n.payer_name = i.payer_name)
SELECT intake_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN customer_id END AS customer_id,
  CASE WHEN reason IS NULL THEN amount END AS amount,
  CASE WHEN reason IS NULL THEN (SELECT MAX(payment_id) FROM payment)
       + ROW_NUMBER() OVER (PARTITION BY reason IS NULL ORDER BY intake_id) END AS payment_id
FROM c
"""


# -- film additions ------------------------------------------------------------------------------
FILM_COLUMNS_OUT = ["film_id", "title", "release_year", "language_name", "rental_duration", "rental_rate",
                    "replacement_cost", "description", "category_name", "length", "rating", "last_update"]


def new_film_rows(spark: SparkSession, film: DataFrame, titles, release_year: int | None = None,
                  language: str = "Klingon") -> DataFrame:
    """New film rows for a batch of titles (a list, or a DataFrame of (pos, title))."""
    if film.where(F.col("language_name") == language).limit(1).count() == 0:
        raise ValueError(f"language {language!r} is not used by any film; nothing was added")
    if not isinstance(titles, DataFrame):
        titles = spark.createDataFrame([(i + 1, str(x)) for i, x in enumerate(titles)], "pos long, title string")
    year = release_year if release_year is not None else today().year
    top = film.agg(F.max("film_id")).scalar()
    return titles.select(
        (F.coalesce(top, F.lit(0)) + F.col("pos")).cast("bigint").alias("film_id"), "title",
        F.lit(year).cast("int").alias("release_year"), F.lit(language).alias("language_name"),
        F.lit(3).alias("rental_duration"), F.lit(4.99).cast("decimal(18,2)").alias("rental_rate"),
        F.lit(19.99).cast("decimal(18,2)").alias("replacement_cost"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("category_name"),
        F.lit(None).cast("int").alias("length"), F.lit(None).cast("string").alias("rating"),
        F.localtimestamp().alias("last_update"))


def add_films(spark: SparkSession, source, titles, release_year: int | None = None, language: str = "Klingon",
              store: TableStore | None = None) -> DataFrame:
    """Append new titles to film with generated ids and the standard new-release terms."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "add_films")
    t = t.updated_by(store)
    rows = new_film_rows(spark, t.film, titles, release_year, language)
    _seed(store, "film", t)
    top = t.film.agg(F.max("film_id")).scalar()
    store.append("film", rows.select(*t.film.columns))
    return store.read("film").where(F.col("film_id") > top).select(*FILM_COLUMNS_OUT)


# -- sales changes -------------------------------------------------------------------------------
def retire_product_line(spark: SparkSession, source, line: str, store: TableStore | None = None) -> DataFrame:
    """Delete a product line: its products, and every sale line that names one; returns the sales that stay.

    A product belongs to ``line`` when that is what remains of its subcategory without the
    category's name and a space (taken literally, every occurrence).  Products without a
    subcategory and sales of unknown products stay.  The table ``retired_rows`` reports how many
    rows each table lost.
    """
    t = Tables.of(spark, source)
    store = _store(spark, store, "retire_product_line")
    t = t.updated_by(store)
    own_name = F.replace(F.col("prod_subcategory"), F.concat("prod_category", F.lit(" ")), F.lit(""))
    kept, retired = delete_where(t.products, own_name == line)
    retired, _ = store.staged(retired, "retired_products")
    ids = retired.select("prod_id").distinct()
    lost = t.sales_fact.join(ids, "prod_id", "left_semi")
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias("rows_removed")).select(F.lit(name).alias("table_name"), "rows_removed")
    store.overwrite("retired_rows", count(retired, "products").unionByName(count(lost, "sales_fact")))
    # sales first: a rerun after a stop in between still finds the products that name them
    store.overwrite("sales_fact", t.sales_fact.join(ids, "prod_id", "left_anti").select(*t.sales_fact.columns))
    store.overwrite("products", kept)
    return store.read("sales_fact")


RETIRE_PRODUCT_LINE_SQL = """
SELECT * FROM sales_fact WHERE prod_id NOT IN (
  SELECT prod_id FROM products WHERE replace(prod_subcategory, prod_category || ' ', '') = 'Kits')
"""


def load_partial_sales(spark: SparkSession, batches: Sequence[DataFrame], as_of=None,
                       store: TableStore | None = None) -> DataFrame:
    """Append sales batches that may lack columns; returns the appended rows.

    Columns match by name.  A missing quantity is 1, a missing date ``as_of`` (default: the
    session's current date), a missing amount 0.00 and any other missing column NULL; a NULL
    that a batch delivers stays NULL.
    """
    store = _store(spark, store, "load_partial_sales")
    defaults = {"quantity_sold": F.lit(1), "time_id": F.lit(as_date(as_of)) if as_of else F.current_date(), "amount_sold": F.lit("0.00")}
    columns = [(f.name, f.dataType.simpleString()) for f in schema_of("sales_fact").fields]
    rows = reduce(DataFrame.unionByName, [with_defaults(b, columns, defaults) for b in batches])
    added, _ = store.staged(rows, "partial_sales")
    store.append("sales_fact", added)
    return added


# -- customer changes ------------------------------------------------------------------------------
def purge_plan(t: Tables, doomed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customer ids, rental ids, payment ids) to remove, all computed from the same input."""
    doomed = doomed.select("cust_id").distinct()
    customers = t.customers.select("cust_id").join(doomed, "cust_id", "left_semi")
    rentals = (current_state(t.rental, "rental_id", "last_update").select("rental_id", F.col("customer_id").alias("cust_id"))
               .join(doomed, "cust_id", "left_semi").select("rental_id"))
    pay = flag_membership(t.payment.select("payment_id", "customer_id", "rental_id"),
                          doomed, "customer_id", "cust_id", "_by_customer")
    pay = flag_membership(pay, rentals, "rental_id", "rental_id", "_by_rental")
    payments = pay.where(F.col("_by_customer") | F.col("_by_rental")).select("payment_id")
    return customers, rentals, payments


def customer_purge_cascade(spark: SparkSession, source, doomed: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Remove customers with their rentals (every version) and payments; report removed rows per key.

    ``doomed`` holds the cust_ids to remove.  All removals are computed from the same input
    before anything is written; afterwards no remaining payment may name a removed customer
    or rental, which is checked.
    """
    t = Tables.of(spark, source)
    store = _store(spark, store, "customer_purge_cascade")
    t = t.updated_by(store)
    customers, rentals, payments = purge_plan(t, doomed)
    report = (t.customers.join(customers, "cust_id", "left_semi").groupBy(F.col("cust_id").alias("id")).count()
              .select(F.lit("customers").alias("table_name"), "id", F.col("count").alias("rows_removed"))
              .unionByName(t.rental.join(rentals, "rental_id", "left_semi").groupBy(F.col("rental_id").alias("id"))
                           .count().select(F.lit("rental").alias("table_name"), "id", F.col("count").alias("rows_removed")))
              .unionByName(t.payment.join(payments, "payment_id", "left_semi").groupBy(F.col("payment_id").alias("id"))
                           .count().select(F.lit("payment").alias("table_name"), "id", F.col("count").alias("rows_removed"))))
    report_path = store.overwrite("purge_report", report)
    # The written report holds every removed id, so the three rewrites join to it instead of
    # recomputing the plan (and the rental feed's current state) once per table.
    removed = store.read("purge_report")

    def removed_ids(table: str, column: str) -> DataFrame:
        return removed.where(F.col("table_name") == table).select(F.col("id").alias(column))

    store.overwrite("customers", t.customers.join(removed_ids("customers", "cust_id"), "cust_id", "left_anti"))
    store.overwrite("rental", t.rental.join(removed_ids("rental", "rental_id"), "rental_id", "left_anti"))
    store.overwrite("payment", t.payment.join(removed_ids("payment", "payment_id"), "payment_id", "left_anti"))
    left = store.read("payment")
    dangling = (left.join(store.read("purge_report").where(F.col("table_name") == "rental")
                          .select(F.col("id").alias("rental_id")), "rental_id", "left_semi")
                .unionByName(left.join(doomed.select(F.col("cust_id").alias("customer_id")), "customer_id", "left_semi")))
    if dangling.limit(1).count():
        raise RuntimeError("purge left payments that point to removed rentals or customers")
    return spark.read.parquet(report_path)


def customer_batch_insert(spark: SparkSession, source, batch: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Append batch rows whose cust_id is NULL or new and first (lowest seq) in the batch."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "customer_batch_insert")
    t = t.updated_by(store)
    columns = t.customers.columns
    added = insert_skip_conflicts(t.customers, batch, "cust_id", [F.col("seq")] + [F.col(c) for c in columns])
    _seed(store, "customers", t)
    added = added.select(*columns)
    store.overwrite("customers_added", added)
    store.append("customers", store.read("customers_added"))
    return store.read("customers_added")


def update_customer_profile(spark: SparkSession, source, updates: DataFrame, as_of,
                            store: TableStore | None = None) -> DataFrame:
    """Apply name and email updates; stamp last_update = as_of only on rows that really changed."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "update_customer_profile")
    t = t.updated_by(store)
    updated = update_with_stamp(t.customers, updates, "cust_id", ["cust_first_name", "cust_last_name", "cust_email"],
                                "last_update", ts_literal(as_of))
    store.overwrite("customers", _clustered(updated, "cust_id"))
    return store.read("customers")


PATCH_REASONS = ["unknown_row", "unknown_column", "bad_value"]


def patch_cells(table: DataFrame, patches: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Apply (seq, key, column_name, value_text) patches; return (patched table, rejected patches).

    A value is converted to its column's type with ``try_cast``; the highest seq wins per cell.
    """
    types = {f.name: f.dataType for f in table.schema.fields if f.name != key}
    known_rows = flag_membership(patches, table, key, key, "_row_ok")
    known_column = F.col("column_name").isin(list(types))
    unusable = None
    for name, dtype in types.items():
        bad = (F.col("column_name") == name) & F.col("value_text").isNotNull() & \
            F.col("value_text").try_cast(dtype).isNull()
        unusable = bad if unusable is None else unusable | bad
    reason = first_failure([("unknown_row", ~F.col("_row_ok")), ("unknown_column", ~F.coalesce(known_column, F.lit(False))),
                            ("bad_value", unusable)])
    checked = known_rows.withColumn("reason", reason).drop("_row_ok")
    valid = checked.where(F.col("reason").isNull())
    latest = valid.groupBy(key).agg(*[
        F.max(F.when(F.col("column_name") == name, F.struct("seq", "value_text"))).alias(f"_p_{name}")
        for name in types])
    joined = table.join(latest, key, "left")
    out = [F.col(key)]
    for f in table.schema.fields:
        if f.name == key:
            continue
        patch = F.col(f"_p_{f.name}")
        out.append(F.when(patch.isNotNull(), patch["value_text"].try_cast(f.dataType))
                   .otherwise(F.col(f.name)).alias(f.name))
    patched = joined.select(*out).select(*table.columns)
    return patched, checked.where(F.col("reason").isNotNull())


def patch_film_cells(spark: SparkSession, source, patches: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Apply single-cell text patches to film; writes the patched film and the rejected patches."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "patch_film_cells")
    t = t.updated_by(store)
    patched, rejected = patch_cells(t.film, patches, "film_id")
    store.overwrite("film", _clustered(patched, "film_id"))
    store.overwrite("film_patch_rejects", rejected)
    return store.read("film")


def add_record_ts(spark: SparkSession, source, table: str = "customers", as_of=None,
                  store: TableStore | None = None) -> DataFrame:
    """Add a required record_ts date column, filled with ``as_of`` (default today) on every row."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "add_record_ts")
    t = t.updated_by(store)
    day = as_date(as_of or today())
    store.overwrite(table, t[table].withColumn("record_ts", F.lit(day)))
    written = store.read(table)
    if written.where(F.col("record_ts").isNull()).limit(1).count():
        raise RuntimeError("record_ts must never be NULL")
    return written


# -- extracts ------------------------------------------------------------------------------------
def extract_entitled_rows(spark: SparkSession, source, entitlements: DataFrame,
                          store: TableStore | None = None) -> DataFrame:
    """Per principal, the payments of the customers it is entitled to; one extract per principal."""
    t = Tables.of(spark, source)
    store = _store(spark, store, "extract_entitled_rows")
    grants = entitlements.select("principal", "customer_id").distinct()
    rows = t.payment.join(grants, "customer_id").select("principal", *t.payment.columns)
    store.overwrite("payment_extract", rows, partition_by=["principal"])
    return store.read("payment_extract").select("principal", *t.payment.columns)


def extract_entitled_columns(spark: SparkSession, source, table: str = "customers",
                             columns: Sequence[str] = ("cust_id", "country_id", "last_update")) -> DataFrame:
    """A copy of a table cut down to the allowed columns, in the given order."""
    df = Tables.of(spark, source)[table]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} has no column(s) {missing}")
    return df.select(*columns)


ADD_RECORD_TS_SQL = "SELECT *, DATE '2020-01-01' AS record_ts FROM customers"

EXTRACT_ENTITLED_COLUMNS_SQL = "SELECT cust_id, country_id, last_update FROM customers"
