"""The scripted rental change scenario, run as set-based steps on whole tables.

Steps: add favourite films with the standard new-release terms, add their actors and credits,
add a copy of each film to a store, rewrite the profile of one active customer, remove that
customer's rental history (every version of their rentals and every payment that points to
them or to those rentals), then record a rental and a payment of each new copy for them.
Every step is a join, union or aggregation over the full tables.  The few single values the
steps share (the chosen customer, the store and clerk, the current largest ids) are each
computed once, in one Spark action, and used as literals, so the six table rewrites neither
repeat those aggregations nor lose filter pushdown to subqueries.  The rental feed is reduced
to its current state once: who holds each rental is staged and read by every later step.  The
result summarises rows before, added, removed and after for each changed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.dates import ts_literal
from shopwindow.operators.changefeed import current_state
from shopwindow.plans.changes import new_film_rows
from shopwindow.session import scratch_folder
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables


@dataclass
class ChangeScenario:
    favourite_titles: list[str]
    actors: list[tuple[str, str]]
    language: str
    customer_first_name: str
    customer_last_name: str
    customer_email: str
    rental_date: str
    min_activity: int = 10
    release_year: int | None = None
    extra: dict = field(default_factory=dict)


def _positions(spark: SparkSession, values: list, schema: str) -> DataFrame:
    return spark.createDataFrame([(i + 1, *v) if isinstance(v, tuple) else (i + 1, v) for i, v in enumerate(values)],
                                 schema)


def rental_change_script(spark: SparkSession, source, plan: ChangeScenario,
                         store: TableStore | None = None) -> DataFrame:
    t = Tables.of(spark, source)
    store = store if store is not None else TableStore(spark, scratch_folder(spark, "rental_change_script"))
    t = t.updated_by(store)
    when = ts_literal(plan.rental_date)

    # the lowest-numbered customer with at least min_activity rentals and payments
    # who holds each rental now: the feed is reduced once, and only these two columns are kept
    # (in the store's staging area; the returned summary reads them when it runs)
    owners, _ = store.staged(current_state(t.rental, "rental_id", "last_update").select("rental_id", "customer_id"),
                             "rental_owners")
    rental_counts = owners.groupBy(F.col("customer_id").alias("cust_id")).count().where(F.col("count") >= plan.min_activity)
    payment_counts = t.payment.groupBy(F.col("customer_id").alias("cust_id")).count().where(F.col("count") >= plan.min_activity)
    chosen = (t.customers.select("cust_id").join(rental_counts.select("cust_id"), "cust_id", "left_semi")
              .join(payment_counts.select("cust_id"), "cust_id", "left_semi")
              .agg(F.min("cust_id").alias("cust_id")))
    # the lowest-numbered store with staff, and its lowest-numbered staff member as the clerk
    staffed = t.staff.where(F.col("store_id").isNotNull() & F.col("staff_id").isNotNull())
    # one action runs every lookup (Spark runs the subqueries concurrently), each exactly once
    known = spark.range(1).select(
        t.film.agg(F.max("film_id")).scalar().alias("top_film"),
        t.film_actor.agg(F.max("actor_id")).scalar().alias("top_actor"),
        t.inventory.agg(F.max("inventory_id")).scalar().alias("top_copy"),
        t.rental.agg(F.max("rental_id")).scalar().alias("top_rental"),
        t.payment.agg(F.max("payment_id")).scalar().alias("top_payment"),
        staffed.agg(F.min("store_id")).scalar().alias("store_id"),
        staffed.agg(F.min_by("staff_id", F.struct("store_id", "staff_id"))).scalar().alias("clerk"),
        chosen.scalar().alias("chosen")).first()
    chosen_id = F.lit(known["chosen"]).cast("bigint")

    # 1. favourite films
    films_new = new_film_rows(spark, t.film, plan.favourite_titles, plan.release_year, plan.language) \
        .select(*t.film.columns)
    films_new_pos = films_new.withColumn("pos", F.col("film_id") - F.lit(known["top_film"] or 0))

    # 2. actors, each credited in the film at the same list position (wrapping round the films)
    n_films = len(plan.favourite_titles)
    actors = _positions(spark, plan.actors, "pos long, actor_first_name string, actor_last_name string")
    credits_new = (actors.withColumn("actor_id", (F.lit(known["top_actor"] or 0) + F.col("pos")).cast("bigint"))
                   .withColumn("pos", (F.col("pos") - 1) % n_films + 1)
                   .join(films_new_pos.select("pos", "film_id"), "pos")
                   .select(*t.film_actor.columns))

    # 3. one copy of each new film in the chosen store
    copies_new = films_new_pos.select(
        (F.lit(known["top_copy"] or 0) + F.col("pos")).cast("bigint").alias("inventory_id"), "film_id",
        F.lit(known["store_id"]).cast("bigint").alias("store_id"), F.localtimestamp().alias("last_update"), "pos")

    # 4. the chosen customer's new profile
    is_chosen = F.col("cust_id") == chosen_id
    customers_new = t.customers.select(
        "cust_id",
        F.when(is_chosen, F.lit(plan.customer_first_name)).otherwise(F.col("cust_first_name")).alias("cust_first_name"),
        F.when(is_chosen, F.lit(plan.customer_last_name)).otherwise(F.col("cust_last_name")).alias("cust_last_name"),
        "country_id",
        F.when(is_chosen, F.lit(plan.customer_email)).otherwise(F.col("cust_email")).alias("cust_email"),
        F.when(is_chosen, F.localtimestamp()).otherwise(F.col("last_update")).alias("last_update"))

    # 5. their history: every version of their rentals, and payments naming them or those rentals
    gone_rentals = owners.where(F.col("customer_id") == chosen_id).select("rental_id")
    rental_kept = t.rental.join(gone_rentals, "rental_id", "left_anti")
    payment_kept = (t.payment.where(~F.coalesce(F.col("customer_id") == chosen_id, F.lit(False)))
                    .join(gone_rentals, "rental_id", "left_anti"))

    # 6. a rental and a payment of each new copy
    top_rental, top_payment, clerk = known["top_rental"] or 0, known["top_payment"] or 0, known["clerk"]
    rentals_new = copies_new.select(
        (F.lit(top_rental) + F.col("pos")).cast("bigint").alias("rental_id"), when.alias("rental_date"),
        "inventory_id", chosen_id.alias("customer_id"),
        F.lit(None).cast("timestamp_ntz").alias("return_date"), F.lit(clerk).cast("bigint").alias("staff_id"),
        when.alias("last_update"), "pos")
    payments_new = rentals_new.join(copies_new.select("pos", "film_id"), "pos").join(
        films_new.select("film_id", "rental_rate"), "film_id").select(
        (F.lit(top_payment) + F.col("pos")).cast("bigint").alias("payment_id"), "customer_id",
        "staff_id", "rental_id", F.col("rental_rate").alias("amount"), when.alias("payment_date"))

    changed = {
        "film": t.film.unionByName(films_new),
        "film_actor": t.film_actor.unionByName(credits_new),
        "inventory": t.inventory.unionByName(copies_new.drop("pos")),
        "customers": customers_new,
        "rental": rental_kept.unionByName(rentals_new.drop("pos")),
        "payment": payment_kept.unionByName(payments_new),
    }
    added = {"film": films_new, "film_actor": credits_new, "inventory": copies_new, "customers": None,
             "rental": rentals_new, "payment": payments_new}
    removed = {"rental": t.rental.join(gone_rentals, "rental_id", "left_semi"),
               "payment": t.payment.join(payment_kept.select("payment_id"), "payment_id", "left_anti")}
    for name, df in changed.items():
        store.overwrite(name, df)

    def count_of(df: DataFrame | None):
        if df is None:
            return F.lit(0).cast("bigint")
        return df.agg(F.count(F.lit(1)).cast("bigint")).scalar()

    rows = [spark.range(1).select(F.lit(name).alias("table_name"), count_of(t[name]).alias("rows_before"),
                                  count_of(added[name]).alias("rows_added"),
                                  count_of(removed.get(name)).alias("rows_removed"),
                                  count_of(store.read(name)).alias("rows_after"))
            for name in changed]
    return reduce(DataFrame.unionByName, rows)
