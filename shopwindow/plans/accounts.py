"""Customers' accounts: statements, what their payments paid for, and payments that need a second look.

One wholesale customer can hold a large share of all rentals and payments.  Running balances and
queues are therefore computed with ``operators.sequences.running``, which spreads a customer's
entries over tasks, and no report gathers the entries of one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.dates import micros_between, ts_literal
from shopwindow.operators.joins import join_on_any
from shopwindow.operators.sequences import running
from shopwindow.plans.rental import CURRENT_RENTALS_CTE, DAY_MICROS, DEC28, current_rentals
from shopwindow.sources.tables import Tables


def _rental_terms(t: Tables) -> DataFrame:
    """Current rentals of known copies and films, without returns that precede their rental."""
    films = t.dimension("film").select("film_id", "rental_rate", "rental_duration", "replacement_cost")
    return (current_rentals(t).where(F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True)))
            .select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id").join(films, "film_id"))


def _overdue_fee(charged_until: Column, kept_until: Column, per_day: float) -> Column:
    """The late fee per whole 24 hours beyond the duration, and the replacement cost beyond twice the duration."""
    allowed = F.col("rental_duration").cast("bigint") * F.lit(DAY_MICROS)
    late = F.greatest(micros_between(F.col("rental_date"), charged_until) - allowed, F.lit(0))
    days = ((late - late % DAY_MICROS) / DAY_MICROS).cast("decimal(12,0)")
    lost = micros_between(F.col("rental_date"), kept_until) > allowed * 2
    return days * F.lit(per_day).cast("decimal(8,2)") + F.when(lost, F.col("replacement_cost")).otherwise(F.lit(0))


# -- statements -----------------------------------------------------------------------------------
ENTRY_KINDS = ["rental", "overdue", "payment"]  # in the order in which entries of one moment are listed


def customer_ledger(spark: SparkSession, source, as_of, late_fee_per_day: float = 1.00) -> DataFrame:
    """Every charge and payment of every customer up to ``as_of``, with the balance after it.

    A rental charges its rate when it starts.  At its end (or ``as_of``, if earlier) it charges
    what is overdue.  The last balance of a customer is what ``customer_balance`` reports.
    """
    t = Tables.of(spark, source)
    cutoff = ts_literal(as_of)
    rentals = _rental_terms(t).where(F.col("rental_date") <= cutoff)
    end = F.least(F.coalesce("return_date", cutoff), cutoff)
    entry = lambda at, kind, amount: F.struct(at.alias("entry_time"), F.lit(ENTRY_KINDS.index(kind)).alias("_kind"), amount.cast(DEC28).alias("amount"))
    both = F.array(entry(F.col("rental_date"), "rental", F.col("rental_rate")),
                   entry(end, "overdue", _overdue_fee(end, F.coalesce("return_date", cutoff), late_fee_per_day)))
    charges = (rentals.select("customer_id", F.col("rental_id").alias("source_id"), F.explode(both).alias("e"))
               .select("customer_id", "source_id", "e.*").where((F.col("_kind") == 0) | (F.col("amount") != 0)))
    payments = t.payment.where(F.col("payment_date") <= cutoff).select(
        "customer_id", F.col("payment_id").alias("source_id"), entry(F.col("payment_date"), "payment", -F.col("amount")).alias("e"))
    entries = charges.unionByName(payments.select("customer_id", "source_id", "e.*"))
    kinds = F.array(*map(F.lit, ENTRY_KINDS))
    return running(entries, "customer_id", ["entry_time", "_kind", "source_id"], totals={"balance": "amount"}).select(
        "customer_id", "entry_time", F.get(kinds, F.col("_kind")).alias("kind"), "source_id", "amount", F.col("balance").cast(DEC28).alias("balance"))


CUSTOMER_LEDGER_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
x AS (SELECT r.customer_id, r.rental_id, r.rental_date, f.rental_rate, f.replacement_cost, f.rental_duration * 86400000000 AS allowed,
             least(coalesce(r.return_date, TIMESTAMP '2021-01-01'), TIMESTAMP '2021-01-01') AS ended,
             epoch_us(coalesce(r.return_date, TIMESTAMP '2021-01-01')) - epoch_us(r.rental_date) AS kept
      FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.rental_date <= TIMESTAMP '2021-01-01' AND (r.return_date IS NULL OR r.return_date >= r.rental_date)),
e AS (SELECT customer_id, rental_date AS entry_time, 0 AS k, 'rental' AS kind, rental_id AS source_id, rental_rate AS amount FROM x
      UNION ALL
      SELECT customer_id, ended, 1, 'overdue', rental_id,
             greatest(epoch_us(ended) - epoch_us(rental_date) - allowed, 0) // 86400000000
             + CASE WHEN kept > 2 * allowed THEN replacement_cost ELSE 0 END AS fee FROM x WHERE fee <> 0
      UNION ALL
      SELECT customer_id, payment_date, 2, 'payment', payment_id, -amount FROM payment WHERE payment_date <= TIMESTAMP '2021-01-01')
SELECT customer_id, entry_time, kind, source_id, CAST(amount AS DECIMAL(28,2)) AS amount,
  CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY entry_time, k, source_id) AS DECIMAL(28,2)) AS balance
FROM e
"""


# -- what payments paid for -------------------------------------------------------------------------
def payment_allocation(spark: SparkSession, source, late_fee_per_day: float = 1.00) -> DataFrame:
    """Each customer's payments applied to their oldest charges first.

    Charges of returned rentals and payments each queue up along a line of money: every one
    covers the stretch from what came before it to its own end.  Where a charge and a payment
    cover the same stretch, they share that money.  The line is cut wherever one of them begins
    or ends, and each cut takes the last charge and the last payment that began there or before.
    """
    t = Tables.of(spark, source)
    returned = _rental_terms(t).where(F.col("return_date").isNotNull())
    fee = F.col("rental_rate") + _overdue_fee(F.col("return_date"), F.col("return_date"), late_fee_per_day)
    item = lambda side, at, id_, amount: (F.lit(side).alias("side"), F.col(at).alias("at"), F.col(id_).alias("id"), amount.cast(DEC28).alias("amount"))
    items = (returned.select("customer_id", *item(0, "rental_date", "rental_id", fee))
             .unionByName(t.payment.select("customer_id", *item(1, "payment_date", "payment_id", F.col("amount")))).where("amount > 0"))
    # both queues at once: each side's total grows only with its own items
    for side, name in enumerate(["charged", "paid"]):
        items = items.withColumn(name, F.when(F.col("side") == side, F.col("amount")).otherwise(F.lit(0).cast(DEC28)))
    queued = running(items, "customer_id", ["side", "at", "id"], totals={"charged_to": "charged", "paid_to": "paid"})
    end = F.when(F.col("side") == 0, F.col("charged_to")).otherwise(F.col("paid_to")).cast(DEC28)
    stretch = F.struct("id", end.alias("end"))
    starts = queued.select("customer_id", (end - F.col("amount")).cast(DEC28).alias("cut"), F.when(F.col("side") == 0, stretch).alias("charge"),
                           F.when(F.col("side") == 1, stretch).alias("payment"))
    nothing = lambda name: F.lit(None).cast(starts.schema[name].dataType).alias(name)
    ends = queued.select("customer_id", end.alias("cut"), nothing("charge"), nothing("payment"))
    cuts = starts.unionByName(ends).groupBy("customer_id", "cut").agg(F.max("charge").alias("charge"), F.max("payment").alias("payment"))
    on_line = running(cuts, "customer_id", ["cut"], latest={"owed": "charge", "given": "payment"})
    still = lambda c: F.when(F.col(f"{c}.end") > F.col("cut"), F.col(c))
    return (on_line.select("customer_id", "cut", still("owed").alias("owed"), still("given").alias("given"))
            .where("owed IS NOT NULL OR given IS NOT NULL")
            .select("customer_id", F.col("owed.id").alias("rental_id"), F.col("given.id").alias("payment_id"),
                    (F.least("owed.end", "given.end") - F.col("cut")).cast(DEC28).alias("amount")))


PAYMENT_ALLOCATION_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
f AS (SELECT r.customer_id, r.rental_id AS id, r.rental_date AS started, rental_rate
        + greatest(epoch_us(return_date) - epoch_us(rental_date) - rental_duration * 86400000000, 0) // 86400000000
        + CASE WHEN epoch_us(return_date) - epoch_us(rental_date) > 2 * rental_duration * 86400000000 THEN replacement_cost ELSE 0 END AS amount
      FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id WHERE return_date >= rental_date),
c AS (SELECT *, SUM(amount) OVER (PARTITION BY customer_id ORDER BY started, id) AS hi FROM f WHERE amount > 0),
p AS (SELECT customer_id, payment_id AS id, amount, SUM(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS hi
      FROM payment WHERE amount > 0),
s AS (SELECT c.customer_id, c.id AS rental_id, p.id AS payment_id, least(c.hi, p.hi) - greatest(c.hi - c.amount, p.hi - p.amount) AS amount
      FROM c JOIN p ON p.customer_id = c.customer_id AND p.hi > c.hi - c.amount AND p.hi - p.amount < c.hi),
a AS (SELECT * FROM s
      UNION ALL SELECT c.customer_id, c.id, NULL, c.amount - coalesce(x.amount, 0) FROM c
        LEFT JOIN (SELECT rental_id, SUM(amount) AS amount FROM s GROUP BY 1) x ON x.rental_id = c.id
      UNION ALL SELECT p.customer_id, NULL, p.id, p.amount - coalesce(x.amount, 0) FROM p
        LEFT JOIN (SELECT payment_id, SUM(amount) AS amount FROM s GROUP BY 1) x ON x.payment_id = p.id)
SELECT customer_id, rental_id, payment_id, CAST(amount AS DECIMAL(28,2)) AS amount FROM a WHERE amount > 0
"""


# -- payments that need a second look -----------------------------------------------------------------
def payment_trailing_spend(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Each payment with the number and sum of its customer's payments in the ``days`` up to it.

    A payment adds to its customer's running totals when it is made and is taken back just after
    it has fallen out of the period, so the totals at any moment are those of the period.  No
    payment is compared with others, however many a customer makes within the period.
    """
    t = Tables.of(spark, source)
    paid = t.payment.select("payment_id", "customer_id", "payment_date", "amount")
    gone = F.col("payment_date") + F.make_dt_interval(days=F.lit(days)) + F.expr("INTERVAL '0.000001' SECOND")
    made = paid.withColumn("at", F.col("payment_date")).withColumn("_n", F.lit(1)).withColumn("_amount", F.col("amount"))
    lapsed = paid.withColumn("at", gone).withColumn("_n", F.lit(-1)).withColumn("_amount", -F.col("amount"))
    totals = running(made.unionByName(lapsed), "customer_id", ["at"], totals={"trailing_payments": "_n", "trailing_amount": "_amount"})
    return totals.where("_n = 1").select(*paid.columns, F.col("trailing_payments").cast("bigint").alias("trailing_payments"),
                                         F.col("trailing_amount").cast(DEC28).alias("trailing_amount"))


PAYMENT_TRAILING_SPEND_SQL = """
SELECT payment_id, customer_id, payment_date, amount, COUNT(*) OVER w AS trailing_payments,
  CAST(SUM(amount) OVER w AS DECIMAL(28,2)) AS trailing_amount
FROM payment
WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)
"""


def unlinked_payment_matches(spark: SparkSession, source, within_hours: int = 72) -> DataFrame:
    """For payments that name no existing rental, the unpaid rentals they may belong to.

    A payment made within ``within_hours`` of a rental's start may belong to it if the customer is
    the same, or if the same staff member took exactly the film's rate.
    """
    t = Tables.of(spark, source)
    rentals = current_rentals(t)
    unlinked = t.payment.join(rentals.select("rental_id"), "rental_id", "left_anti").select(
        "payment_id", "payment_date", "amount", F.col("customer_id").alias("payer"), F.col("staff_id").alias("taken_by"))
    rates = t.inventory.select("inventory_id", "film_id").join(t.dimension("film").select("film_id", "rental_rate"), "film_id")
    unpaid = (rentals.join(t.payment.select("rental_id"), "rental_id", "left_anti").join(rates, "inventory_id", "left")
              .select("rental_id", "rental_date", "customer_id", "staff_id", "rental_rate"))
    either = {"same_customer": [("payer", "customer_id")], "same_staff_and_price": [("taken_by", "staff_id"), ("amount", "rental_rate")]}
    return join_on_any(unlinked, unpaid, either, "payment_date", "rental_date", within_hours * 3600).select("payment_id", "rental_id", *either)


UNLINKED_PAYMENT_MATCHES_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
u AS (SELECT * FROM payment p WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.rental_id = p.rental_id)),
r AS (SELECT cur.*, f.rental_rate FROM cur LEFT JOIN inventory i ON i.inventory_id = cur.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
      WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = cur.rental_id)),
m AS (SELECT u.payment_id, r.rental_id, coalesce(u.customer_id = r.customer_id, false) AS same_customer,
             coalesce(u.staff_id = r.staff_id AND u.amount = r.rental_rate, false) AS same_staff_and_price
      FROM u JOIN r ON u.payment_date BETWEEN r.rental_date AND r.rental_date + INTERVAL 72 HOURS)
SELECT * FROM m WHERE same_customer OR same_staff_and_price
"""
