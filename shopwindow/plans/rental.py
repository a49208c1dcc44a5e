"""Film-rental reports and the rental database's stock functions, answered for every id at once.

The rental table is a change feed, so every report that speaks of "a rental" first reduces it
to the current state of each rental_id (``current_state``: a per-key ``max_by`` aggregation).
Where a report only needs counts or sums per copy or per customer, those are aggregated on the
feed side first, so the joins to inventory, film and customers move one row per key instead
of one row per rental.  ``film`` has a stated bound of 10,000 rows and is broadcast; customers,
inventory, staff and payments are left to the planner, which measures sizes at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.functions.dates import (as_date, in_range, micros_between, month_bounds,
                                        quarter_bounds, today, ts_literal, year_bounds)
from shopwindow.functions.numeric import round_ratio
from shopwindow.operators.changefeed import current_state
from shopwindow.operators.numbering import global_row_number
from shopwindow.operators.sequences import previous_in_key
from shopwindow.operators.ranking import global_max_rows, max_with_ties, top_k
from shopwindow.sources.tables import Tables

DEC28 = "decimal(28,2)"
DAY_MICROS = 86_400_000_000

# DuckDB form of the current state of every rental, shared by the reference queries below.
CURRENT_RENTALS_CTE = """cur AS (
  SELECT DISTINCT * FROM rental
  QUALIFY ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""


def current_rentals(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """Each rental_id in its latest version; ``only`` (a frame with rental_id) restricts the ids first."""
    feed = t.rental
    if only is not None:
        feed = feed.join(only.select("rental_id").distinct(), "rental_id", "left_semi")
    return current_state(feed, "rental_id", "last_update")


def _open_rentals(t: Tables) -> DataFrame:
    return current_rentals(t).where(F.col("return_date").isNull())


def _customer_names(t: Tables) -> DataFrame:
    return t.customers.select(F.col("cust_id").alias("customer_id"),
                              F.col("cust_first_name").alias("first_name"),
                              F.col("cust_last_name").alias("last_name"))


# -- simple film and payment reports ------------------------------------------------------
def films_by_category(spark: SparkSession, source, category: str = "Animation", first_year: int = 2017,
                      last_year: int = 2019, rate_above: float = 1.00) -> DataFrame:
    """Films of one category released within a year range whose rental rate exceeds a floor."""
    f = Tables.of(spark, source).film
    return (f.where((F.col("category_name") == category)
                    & F.col("release_year").between(first_year, last_year)
                    & (F.col("rental_rate") > F.lit(rate_above).cast("decimal(18,2)")))
            .select("film_id", "title").orderBy("title", "film_id"))


FILMS_BY_CATEGORY_SQL = """
SELECT film_id, title FROM film
WHERE category_name = 'Animation' AND release_year BETWEEN 2017 AND 2019 AND rental_rate > 1.00
"""


def store_revenue(spark: SparkSession, source, after="2017-03-31 00:00:00") -> DataFrame:
    """Payment revenue after a cutoff, credited to the store of the staff member who took it."""
    t = Tables.of(spark, source)
    per_staff = (t.payment.where(F.col("payment_date") > ts_literal(after))
                 .groupBy("staff_id").agg(F.sum("amount").alias("amount")))
    return (per_staff.join(t.staff.select("staff_id", "store_id"), "staff_id")
            .groupBy("store_id").agg(F.sum("amount").cast(DEC28).alias("revenue"))
            .orderBy(F.col("revenue").desc(), "store_id"))


STORE_REVENUE_SQL = """
SELECT st.store_id, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS revenue
FROM payment p JOIN staff st ON st.staff_id = p.staff_id
WHERE p.payment_date > TIMESTAMP '2017-03-31 00:00:00' GROUP BY 1
"""


def top_actors(spark: SparkSession, source, after_year: int = 2015, k: int = 5,
               include_empty: bool = False) -> DataFrame:
    """The k actors credited in the most distinct films released after ``after_year``.

    With ``include_empty`` every credited actor competes, those without a recent film counting 0
    (as a per-actor count would); by default only actors with a recent film are ranked.
    """
    t = Tables.of(spark, source)
    recent = (t.dimension("film").where(F.col("release_year") > after_year).select("film_id"))
    counts = (t.film_actor.join(recent, "film_id", "left_semi")
              .groupBy("actor_id")
              .agg(F.min("actor_first_name").alias("first_name"), F.min("actor_last_name").alias("last_name"),
                   F.count_distinct("film_id").alias("number_of_movies")))
    if include_empty:
        actors = (t.film_actor.where(F.col("actor_id").isNotNull()).groupBy("actor_id")
                  .agg(F.min("actor_first_name").alias("first_name"), F.min("actor_last_name").alias("last_name")))
        counts = (actors.join(counts.select("actor_id", "number_of_movies"), "actor_id", "left")
                  .withColumn("number_of_movies", F.coalesce(F.col("number_of_movies"), F.lit(0)).cast("bigint")))
    return top_k(counts, [F.col("number_of_movies").desc(), F.col("actor_id")], k) \
        .select("actor_id", "first_name", "last_name", "number_of_movies")


TOP_ACTORS_SQL = """
SELECT fa.actor_id, MIN(fa.actor_first_name) AS first_name, MIN(fa.actor_last_name) AS last_name,
       COUNT(DISTINCT fa.film_id) AS number_of_movies
FROM film_actor fa JOIN film f ON f.film_id = fa.film_id WHERE f.release_year > 2015
GROUP BY fa.actor_id ORDER BY number_of_movies DESC, fa.actor_id LIMIT 5
"""


def category_column(category: str) -> str:
    return f"number_of_{category.lower().replace(' ', '_')}_movies"


def category_counts_by_year(spark: SparkSession, source,
                            categories: Sequence[str] = ("Drama", "Travel", "Documentary"),
                            include_empty: bool = False) -> DataFrame:
    """Films per release year in chosen categories, one count column per category.

    By default a year appears when it has a categorised film; ``include_empty`` also lists
    years whose films are all uncategorised, with zero counts.
    """
    f = Tables.of(spark, source).film
    films = f if include_empty else f.where(F.col("category_name").isNotNull())
    return (films
            .groupBy("release_year")
            .agg(*[F.count_if(F.col("category_name") == c).alias(category_column(c)) for c in categories])
            .orderBy(F.col("release_year").desc_nulls_last()))


CATEGORY_COUNTS_BY_YEAR_SQL = """
SELECT release_year,
  COUNT(*) FILTER (WHERE category_name = 'Drama') AS number_of_drama_movies,
  COUNT(*) FILTER (WHERE category_name = 'Travel') AS number_of_travel_movies,
  COUNT(*) FILTER (WHERE category_name = 'Documentary') AS number_of_documentary_movies
FROM film WHERE category_name IS NOT NULL GROUP BY release_year
"""


def top_staff_by_revenue(spark: SparkSession, source, year: int = 2017, k: int = 3) -> DataFrame:
    """The k staff members who took the most payment revenue in a calendar year."""
    t = Tables.of(spark, source)
    lo, hi = year_bounds(year)
    per_staff = (t.payment.where(in_range(F.col("payment_date"), lo, hi, as_timestamp=True))
                 .groupBy("staff_id").agg(F.sum("amount").alias("staff_revenue"))
                 .join(t.staff.select("staff_id", "first_name", "last_name", "store_id"), "staff_id"))
    return top_k(per_staff, [F.col("staff_revenue").desc(), F.col("staff_id")], k).select(
        "staff_id", "first_name", "last_name", "store_id", F.col("staff_revenue").cast(DEC28).alias("staff_revenue"))


TOP_STAFF_BY_REVENUE_SQL = """
SELECT st.staff_id, st.first_name, st.last_name, st.store_id, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS staff_revenue
FROM payment p JOIN staff st ON st.staff_id = p.staff_id WHERE year(p.payment_date) = 2017
GROUP BY 1, 2, 3, 4 ORDER BY staff_revenue DESC, st.staff_id LIMIT 3
"""


def most_rented_films(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k films with the most rentals (distinct rental_ids, by the copy of the latest version)."""
    t = Tables.of(spark, source)
    per_copy = current_rentals(t).groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    per_film = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("n").alias("num_of_rentals"))
                .join((t.dimension("film").select("film_id", "title", "rating")), "film_id"))
    return top_k(per_film, [F.col("num_of_rentals").desc(), F.col("film_id")], k).select(
        "film_id", "title", "rating", F.col("num_of_rentals").cast("bigint").alias("num_of_rentals"))


MOST_RENTED_FILMS_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT f.film_id, f.title, f.rating, COUNT(*) AS num_of_rentals
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
GROUP BY 1, 2, 3 ORDER BY num_of_rentals DESC, f.film_id LIMIT 5
"""


def longest_career_gap(spark: SparkSession, source) -> DataFrame:
    """Actors whose largest gap between consecutive release years equals the overall largest."""
    t = Tables.of(spark, source)
    dated = (t.dimension("film").where(F.col("release_year").isNotNull()).select("film_id", "release_year"))
    credits = t.film_actor.dropDuplicates(["actor_id", "film_id"]).join(dated, "film_id")
    gap = F.col("release_year") - F.lag("release_year").over(Window.partitionBy("actor_id").orderBy("release_year"))
    per_actor = (credits.withColumn("gap", gap)
                 .groupBy("actor_id")
                 .agg(F.max("gap").alias("biggest_diff"), F.min("actor_first_name").alias("f"),
                      F.min("actor_last_name").alias("l"))
                 .where(F.col("biggest_diff").isNotNull()))
    return global_max_rows(per_actor, "biggest_diff").select(
        "actor_id", F.concat_ws(" ", "f", "l").alias("actor_name"), F.col("biggest_diff").cast("int"))


LONGEST_CAREER_GAP_SQL = """
WITH c AS (SELECT DISTINCT fa.actor_id, fa.film_id, fa.actor_first_name, fa.actor_last_name, f.release_year
           FROM film_actor fa JOIN film f ON f.film_id = fa.film_id WHERE f.release_year IS NOT NULL),
g AS (SELECT actor_id, actor_first_name, actor_last_name,
             release_year - LAG(release_year) OVER (PARTITION BY actor_id ORDER BY release_year) AS gap FROM c),
m AS (SELECT actor_id, MIN(actor_first_name) || ' ' || MIN(actor_last_name) AS actor_name, MAX(gap) AS biggest_diff
      FROM g GROUP BY 1 HAVING MAX(gap) IS NOT NULL)
SELECT actor_id, actor_name, CAST(biggest_diff AS INTEGER) AS biggest_diff FROM m
WHERE biggest_diff = (SELECT MAX(biggest_diff) FROM m)
"""


# -- customer activity --------------------------------------------------------------------
def _activity_counts(t: Tables, joined_counts: bool = False) -> DataFrame:
    """Rental and payment counts per customer, each taken on its own table.

    ``joined_counts`` reproduces counting after joining rentals and payments on the customer
    alone, where each count is multiplied by the other (at least 1).  It is computed from the
    separate counts, so no rental-payment pairs are ever produced.
    """
    rentals = current_rentals(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rental_count"))
    payments = t.payment.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payment_count"))
    counts = (_customer_names(t).join(rentals, "customer_id", "left").join(payments, "customer_id", "left")
              .fillna(0, ["rental_count", "payment_count"]))
    if joined_counts:
        r, p = F.col("rental_count"), F.col("payment_count")
        counts = counts.select("customer_id", "first_name", "last_name",
                               (r * F.greatest(p, F.lit(1))).alias("rental_count"),
                               (p * F.greatest(r, F.lit(1))).alias("payment_count"))
    return counts


def active_customers(spark: SparkSession, source, n: int = 43, joined_counts: bool = False) -> DataFrame:
    """Customers with at least n rentals and at least n payments, each counted on its own table.

    ``joined_counts=True`` gives the multiplied counts of joining both tables on the customer
    (see ``_activity_counts``), for comparison with reports that counted that way.
    """
    t = Tables.of(spark, source)
    return (_activity_counts(t, joined_counts).where((F.col("rental_count") >= n) & (F.col("payment_count") >= n))
            .select("customer_id", "first_name", "last_name", "rental_count", "payment_count")
            .orderBy("customer_id"))


ACTIVE_CUSTOMERS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
r AS (SELECT customer_id, COUNT(*) AS rental_count FROM cur GROUP BY 1),
p AS (SELECT customer_id, COUNT(*) AS payment_count FROM payment GROUP BY 1)
SELECT c.cust_id AS customer_id, c.cust_first_name AS first_name, c.cust_last_name AS last_name, r.rental_count, p.payment_count
FROM customers c JOIN r ON r.customer_id = c.cust_id JOIN p ON p.customer_id = c.cust_id
WHERE r.rental_count >= 43 AND p.payment_count >= 43
"""


def first_active_customer(spark: SparkSession, source, joined_counts: bool = False) -> DataFrame:
    """The lowest-numbered customer with both rentals and payments, with both counts."""
    t = Tables.of(spark, source)
    return (_activity_counts(t, joined_counts).where((F.col("rental_count") >= 1) & (F.col("payment_count") >= 1))
            .orderBy("customer_id").limit(1)
            .select("customer_id", "first_name", "last_name", "payment_count", "rental_count"))


FIRST_ACTIVE_CUSTOMER_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
r AS (SELECT customer_id, COUNT(*) AS rental_count FROM cur GROUP BY 1),
p AS (SELECT customer_id, COUNT(*) AS payment_count FROM payment GROUP BY 1)
SELECT c.cust_id AS customer_id, c.cust_first_name AS first_name, c.cust_last_name AS last_name, p.payment_count, r.rental_count
FROM customers c JOIN r ON r.customer_id = c.cust_id JOIN p ON p.customer_id = c.cust_id
ORDER BY c.cust_id LIMIT 1
"""


def customer_activity_summary(spark: SparkSession, source) -> DataFrame:
    """One row per customer across both businesses; every count is taken on its own table."""
    t = Tables.of(spark, source)
    sales = t.sales_fact.groupBy("cust_id").agg(F.count(F.lit(1)).alias("sales_lines"),
                                                F.sum("amount_sold").alias("sales_amount"))
    rentals = (current_rentals(t).groupBy(F.col("customer_id").alias("cust_id"))
               .agg(F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("return_date").isNull()).alias("open_rentals")))
    payments = t.payment.groupBy(F.col("customer_id").alias("cust_id")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    zero = F.lit(0).cast(DEC28)
    return (t.customers.select("cust_id").join(sales, "cust_id", "left").join(rentals, "cust_id", "left")
            .join(payments, "cust_id", "left")
            .select("cust_id", F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines"),
                    F.coalesce(F.col("sales_amount").cast(DEC28), zero).alias("sales_amount"),
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce(F.col("paid_amount").cast(DEC28), zero).alias("paid_amount")))


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
s AS (SELECT cust_id, COUNT(*) AS n, SUM(amount_sold) AS a FROM sales_fact GROUP BY 1),
r AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE return_date IS NULL) AS o FROM cur GROUP BY 1),
p AS (SELECT customer_id, COUNT(*) AS n, SUM(amount) AS a FROM payment GROUP BY 1)
SELECT c.cust_id, COALESCE(s.n, 0) AS sales_lines, CAST(COALESCE(s.a, 0) AS DECIMAL(28,2)) AS sales_amount,
  COALESCE(r.n, 0) AS rentals, COALESCE(r.o, 0) AS open_rentals, COALESCE(p.n, 0) AS payments,
  CAST(COALESCE(p.a, 0) AS DECIMAL(28,2)) AS paid_amount
FROM customers c LEFT JOIN s ON s.cust_id = c.cust_id LEFT JOIN r ON r.customer_id = c.cust_id
LEFT JOIN p ON p.customer_id = c.cust_id
"""


# -- revenue by category --------------------------------------------------------------------
def _category_of_paid_rentals(t: Tables, per_rental: DataFrame) -> DataFrame:
    """Attach category_name to per-rental sums through the rental's current copy and film."""
    rentals = current_rentals(t, only=per_rental).select("rental_id", "inventory_id")
    per_copy = per_rental.join(rentals, "rental_id").groupBy("inventory_id").agg(
        *[F.sum(c).alias(c) for c in per_rental.columns if c != "rental_id"])
    films = (t.dimension("film").where(F.col("category_name").isNotNull()).select("film_id", "category_name"))
    return per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id").join(films, "film_id")


def category_quarter_revenue(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Payment revenue per film category in the calendar quarter of ``as_of`` (default today)."""
    t = Tables.of(spark, source)
    lo, hi = quarter_bounds(as_date(as_of or today()))
    per_rental = (t.payment.where(F.col("rental_id").isNotNull() & in_range(F.col("payment_date"), lo, hi, True))
                  .groupBy("rental_id").agg(F.sum("amount").alias("amount")))
    return (_category_of_paid_rentals(t, per_rental).groupBy(F.col("category_name").alias("c_name"))
            .agg(F.sum("amount").cast(DEC28).alias("current_quarter_sales"))
            .where(F.col("current_quarter_sales") > 0).orderBy(F.col("current_quarter_sales").desc()))


CATEGORY_QUARTER_REVENUE_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT f.category_name AS c_name, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS current_quarter_sales
FROM payment p JOIN cur r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE f.category_name IS NOT NULL AND p.payment_date >= TIMESTAMP '2018-04-01' AND p.payment_date < TIMESTAMP '2018-07-01'
GROUP BY 1 HAVING SUM(p.amount) > 0
"""


def category_revenue_view(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per category: revenue in the quarter of ``as_of`` and over all time, for quarters above 0."""
    t = Tables.of(spark, source)
    lo, hi = quarter_bounds(as_date(as_of or today()))
    in_quarter = in_range(F.col("payment_date"), lo, hi, True)
    per_rental = (t.payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                  .agg(F.sum(F.when(in_quarter, F.col("amount"))).alias("quarter"), F.sum("amount").alias("total")))
    return (_category_of_paid_rentals(t, per_rental).groupBy(F.col("category_name").alias("name"))
            .agg(F.sum("quarter").cast(DEC28).alias("current_quarter_sales"),
                 F.sum("total").cast(DEC28).alias("total_sales"))
            .where(F.col("current_quarter_sales") > 0).orderBy(F.col("current_quarter_sales").desc()))


CATEGORY_REVENUE_VIEW_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT f.category_name AS name,
  CAST(SUM(p.amount) FILTER (WHERE p.payment_date >= TIMESTAMP '2018-04-01' AND p.payment_date < TIMESTAMP '2018-07-01') AS DECIMAL(28,2)) AS current_quarter_sales,
  CAST(SUM(p.amount) AS DECIMAL(28,2)) AS total_sales
FROM payment p JOIN cur r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
WHERE f.category_name IS NOT NULL
GROUP BY 1 HAVING current_quarter_sales > 0
"""


def quarter_payment_summary(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Total, count and mean of the payments in the calendar quarter of ``as_of``; always one row."""
    t = Tables.of(spark, source)
    lo, hi = quarter_bounds(as_date(as_of or today()))
    return (t.payment.where(in_range(F.col("payment_date"), lo, hi, True))
            .agg(F.sum("amount").cast(DEC28).alias("total_amount"),
                 F.count(F.lit(1)).alias("total_payments"),
                 F.try_divide(F.sum("amount").cast("double"), F.count("amount").cast("double")).alias("average_payment")))


QUARTER_PAYMENT_SUMMARY_SQL = """
SELECT CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount, COUNT(*) AS total_payments, AVG(amount) AS average_payment
FROM payment WHERE payment_date >= TIMESTAMP '2018-04-01' AND payment_date < TIMESTAMP '2018-07-01'
"""


# -- most popular films per country -------------------------------------------------------
def top_films_by_country(spark: SparkSession, source, countries: Sequence[str] | None = None) -> DataFrame:
    """For each listed customer country, every film tied for the most rentals there."""
    if countries is None or isinstance(countries, str) or len(list(countries)) == 0:
        raise ValueError("countries must be a non-empty list of country names")
    t = Tables.of(spark, source)
    chosen = (t.dimension("countries").where(F.col("country_name").isin(list(countries)))
                         .select("country_id", F.col("country_name").alias("country")))
    customers = t.customers.select(F.col("cust_id").alias("customer_id"), "country_id").join(chosen, "country_id")
    # customer 1 alone holds ~5% of rentals: collapse to (customer, copy) counts before joining
    per_copy = (current_rentals(t).groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
                .join(customers.select("customer_id", "country"), "customer_id"))
    films = (t.dimension("film").select("film_id", "title", "rating", F.col("language_name").alias("language"),
                                      "length", "release_year"))
    counts = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .groupBy("country", "film_id").agg(F.sum("n").cast("bigint").alias("num_of_rentals"))
              .join(films.select("film_id"), "film_id", "left_semi"))
    return (max_with_ties(counts, ["country"], "num_of_rentals").join(films, "film_id")
            .select("country", "film_id", "title", "rating", "language", "length", "release_year", "num_of_rentals")
            .orderBy("country", "title", "film_id"))


TOP_FILMS_BY_COUNTRY_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
c AS (SELECT co.country_name AS country, i.film_id, COUNT(*) AS num_of_rentals
      FROM cur r JOIN customers cu ON cu.cust_id = r.customer_id JOIN countries co ON co.country_id = cu.country_id
      JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE co.country_name IN ('Aravia', 'Dovenia') GROUP BY 1, 2)
SELECT c.country, f.film_id, f.title, f.rating, f.language_name AS language, f.length, f.release_year, c.num_of_rentals
FROM c JOIN film f ON f.film_id = c.film_id
WHERE c.num_of_rentals = (SELECT MAX(num_of_rentals) FROM c c2 WHERE c2.country = c.country)
"""


def open_rentals_by_title(spark: SparkSession, source, pattern: str = "%") -> DataFrame:
    """Open rentals whose film title matches a LIKE pattern (any case), numbered newest first."""
    t = Tables.of(spark, source)
    films = (t.dimension("film").where(F.col("title").ilike(pattern))
                        .select("film_id", "title", F.col("language_name").alias("language")))
    rows = (_open_rentals(t).select("rental_id", "inventory_id", "customer_id", "rental_date")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(films, "film_id")
            .join(_customer_names(t), "customer_id"))
    numbered = global_row_number(rows, [F.col("rental_date").desc(), F.col("title"), F.col("rental_id")], "row_num")
    return numbered.select("row_num", F.col("title").alias("film_title"), "language",
                           F.concat_ws(" ", "first_name", "last_name").alias("customer_name"), "rental_date")


OPEN_RENTALS_BY_TITLE_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT ROW_NUMBER() OVER (ORDER BY r.rental_date DESC, f.title, r.rental_id) AS row_num, f.title AS film_title,
  f.language_name AS language, cu.cust_first_name || ' ' || cu.cust_last_name AS customer_name, r.rental_date
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN customers cu ON cu.cust_id = r.customer_id
WHERE r.return_date IS NULL AND f.title ILIKE '%river%'
"""


# -- stock functions ------------------------------------------------------------------------
def _held_copies(t: Tables) -> DataFrame:
    return _open_rentals(t).select("inventory_id").distinct()


def inventory_in_stock(spark: SparkSession, source) -> DataFrame:
    """Every inventory copy and whether it is in stock (no open rental holds it)."""
    t = Tables.of(spark, source)
    held = _held_copies(t).withColumn("_held", F.lit(True))
    return (t.inventory.select("inventory_id").join(held, "inventory_id", "left")
            .select("inventory_id", F.col("_held").isNull().alias("in_stock")))


INVENTORY_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT i.inventory_id, NOT EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""


def _copies(t: Tables, film_id, store_id) -> DataFrame:
    inv = t.inventory.select("film_id", "store_id", "inventory_id")
    if film_id is not None:
        inv = inv.where(F.col("film_id") == film_id)
    if store_id is not None:
        inv = inv.where(F.col("store_id") == store_id)
    return inv


def film_in_stock(spark: SparkSession, source, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies no open rental holds, optionally for one film and/or store."""
    t = Tables.of(spark, source)
    return _copies(t, film_id, store_id).join(_held_copies(t), "inventory_id", "left_anti") \
        .select("film_id", "store_id", "inventory_id")


FILM_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


def film_not_in_stock(spark: SparkSession, source, film_id: int | None = None, store_id: int | None = None) -> DataFrame:
    """Copies held by at least one open rental, optionally for one film and/or store."""
    t = Tables.of(spark, source)
    return _copies(t, film_id, store_id).join(_held_copies(t), "inventory_id", "left_semi") \
        .select("film_id", "store_id", "inventory_id")


FILM_NOT_IN_STOCK_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""


def inventory_holder(spark: SparkSession, source) -> DataFrame:
    """For each copy that is out, the customer of its open rental with the latest rental date."""
    t = Tables.of(spark, source)
    return (_open_rentals(t).join(t.inventory.select("inventory_id"), "inventory_id", "left_semi")
            .groupBy("inventory_id")
            .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))


INVENTORY_HOLDER_SQL = f"""
WITH {CURRENT_RENTALS_CTE}
SELECT r.inventory_id, arg_max(r.customer_id, (r.rental_date, r.rental_id)) AS customer_id
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE r.return_date IS NULL GROUP BY 1
"""


# -- fees and balances ----------------------------------------------------------------------
def _rentals_with_terms(t: Tables, as_of) -> DataFrame:
    films = (t.dimension("film").select("film_id", "rental_rate", "rental_duration", "replacement_cost"))
    return (current_rentals(t).where(F.col("rental_date") <= ts_literal(as_of))
            .select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(films, "film_id"))


def _replacement_charge(as_of) -> F.Column:
    kept = micros_between(F.col("rental_date"), F.coalesce(F.col("return_date"), ts_literal(as_of)))
    limit = F.col("rental_duration").cast("bigint") * F.lit(2 * DAY_MICROS)
    return F.when(kept > limit, F.col("replacement_cost")).otherwise(F.lit(0).cast("decimal(18,2)"))


def replacement_fees(spark: SparkSession, source, as_of) -> DataFrame:
    """Per customer, replacement cost for rentals kept more than twice their duration at ``as_of``."""
    t = Tables.of(spark, source)
    per_customer = (_rentals_with_terms(t, as_of).groupBy("customer_id")
                    .agg(F.sum(_replacement_charge(as_of)).alias("fees")))
    return (t.customers.select(F.col("cust_id").alias("customer_id")).join(per_customer, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("fees"), F.lit(0)).cast(DEC28).alias("replacement_fees")))


REPLACEMENT_FEES_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
f AS (SELECT r.customer_id,
        SUM(CASE WHEN COALESCE(r.return_date, TIMESTAMP '2018-01-01 00:00:00') - r.rental_date > f.rental_duration * 2 * INTERVAL 1 DAY
                 THEN f.replacement_cost ELSE 0 END) AS fees
      FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.rental_date <= TIMESTAMP '2018-01-01 00:00:00' GROUP BY 1)
SELECT c.cust_id AS customer_id, CAST(COALESCE(f.fees, 0) AS DECIMAL(28,2)) AS replacement_fees
FROM customers c LEFT JOIN f ON f.customer_id = c.cust_id
"""


def customer_balance(spark: SparkSession, source, as_of, late_fee_per_day: float = 1.00) -> DataFrame:
    """What each customer owes at ``as_of``: rental, late and replacement fees less payments.

    Late fee: ``late_fee_per_day`` per whole 24 hours held beyond the rental duration, held time
    running from the rental date to the earlier of the return and ``as_of``.  A return before the
    rental date is an error in the data and costs nothing.
    """
    t = Tables.of(spark, source)
    cutoff = ts_literal(as_of)
    rentals = _rentals_with_terms(t, as_of).where(F.coalesce(F.col("return_date") >= F.col("rental_date"), F.lit(True)))
    held = micros_between(F.col("rental_date"), F.least(F.coalesce(F.col("return_date"), cutoff), cutoff))
    over = held - F.col("rental_duration").cast("bigint") * F.lit(DAY_MICROS)
    late_days = F.when(over > 0, F.floor(over / F.lit(DAY_MICROS)))
    fee = (F.col("rental_rate")
           + F.coalesce(late_days, F.lit(0)).cast("decimal(20,0)") * F.lit(late_fee_per_day).cast("decimal(18,2)")
           + _replacement_charge(as_of))
    fees = rentals.groupBy("customer_id").agg(F.sum(fee).alias("fees"))
    paid = (t.payment.where(F.col("payment_date") <= cutoff).groupBy("customer_id")
            .agg(F.sum("amount").alias("paid")))
    return (t.customers.select(F.col("cust_id").alias("customer_id"))
            .join(fees, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", (F.coalesce("fees", F.lit(0)) - F.coalesce("paid", F.lit(0)))
                    .cast(DEC28).alias("balance")))


CUSTOMER_BALANCE_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
x AS (SELECT r.customer_id, f.rental_rate, f.rental_duration, f.replacement_cost, r.rental_date, r.return_date,
        epoch_us(LEAST(COALESCE(r.return_date, TIMESTAMP '2018-01-01'), TIMESTAMP '2018-01-01')) - epoch_us(r.rental_date) AS held,
        epoch_us(COALESCE(r.return_date, TIMESTAMP '2018-01-01')) - epoch_us(r.rental_date) AS kept
      FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.rental_date <= TIMESTAMP '2018-01-01' AND (r.return_date IS NULL OR r.return_date >= r.rental_date)),
fe AS (SELECT customer_id, SUM(rental_rate
          + CASE WHEN held > rental_duration * 86400000000 THEN (held - rental_duration * 86400000000) // 86400000000 ELSE 0 END
          + CASE WHEN kept > rental_duration * 2 * 86400000000 THEN replacement_cost ELSE 0 END) AS fees
       FROM x GROUP BY 1),
pa AS (SELECT customer_id, SUM(amount) AS paid FROM payment WHERE payment_date <= TIMESTAMP '2018-01-01' GROUP BY 1)
SELECT c.cust_id AS customer_id, CAST(COALESCE(fe.fees, 0) - COALESCE(pa.paid, 0) AS DECIMAL(28,2)) AS balance
FROM customers c LEFT JOIN fe ON fe.customer_id = c.cust_id LEFT JOIN pa ON pa.customer_id = c.cust_id
"""


def overdue_rentals(spark: SparkSession, source, as_of, late_fee_per_day: float = 1.00) -> DataFrame:
    """Rentals still out at ``as_of`` and past their due date, with the days overdue and fees owed.

    The due date is the rental date plus the film's rental duration in days.  Lateness uses the
    same rule as ``customer_balance``: one ``late_fee_per_day`` per whole 24 hours held beyond
    the duration, held time running from the rental date to ``as_of``; ``replacement_due``
    marks copies held more than twice the duration, which ``replacement_fees`` charges in full.
    One row per overdue rental (its current version), newest debt first within each store.
    """
    t = Tables.of(spark, source)
    cutoff = ts_literal(as_of)
    out = (current_rentals(t).where((F.col("rental_date") <= cutoff)
                                    & (F.col("return_date").isNull() | (F.col("return_date") > cutoff)))
           .select("rental_id", "customer_id", "inventory_id", "rental_date"))
    films = t.dimension("film").select("film_id", "title", "rental_duration")
    held = micros_between(F.col("rental_date"), cutoff)
    allowed = F.col("rental_duration").cast("bigint") * F.lit(DAY_MICROS)
    days = F.floor((held - allowed) / F.lit(DAY_MICROS))
    overdue = (out.join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
               .join(films, "film_id")
               .where(held > allowed))
    return (overdue.join(_customer_names(t), "customer_id", "left")
            .select("store_id", "customer_id",
                    F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
                    "rental_id", "film_id", "title", "rental_date",
                    (F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration"))).alias("due_date"),
                    days.cast("bigint").alias("days_overdue"),
                    (days.cast("decimal(20,0)") * F.lit(late_fee_per_day).cast("decimal(18,2)")).cast(DEC28)
                    .alias("late_fee"),
                    (held > allowed * 2).alias("replacement_due"))
            .orderBy("store_id", F.col("days_overdue").desc(), "rental_id"))


OVERDUE_RENTALS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
x AS (SELECT i.store_id, r.customer_id, r.rental_id, f.film_id, f.title, r.rental_date, f.rental_duration AS d,
        epoch_us(TIMESTAMP '2018-01-01 00:00:00') - epoch_us(r.rental_date) AS held
      FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      WHERE r.rental_date <= TIMESTAMP '2018-01-01 00:00:00'
        AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2018-01-01 00:00:00'))
SELECT x.store_id, x.customer_id, concat_ws(' ', c.cust_first_name, c.cust_last_name) AS customer_name,
  x.rental_id, x.film_id, x.title, x.rental_date, x.rental_date + x.d * INTERVAL 1 DAY AS due_date,
  (x.held - x.d * 86400000000) // 86400000000 AS days_overdue,
  CAST((x.held - x.d * 86400000000) // 86400000000 AS DECIMAL(28,2)) AS late_fee,
  x.held > x.d * 2 * 86400000000 AS replacement_due
FROM x LEFT JOIN customers c ON c.cust_id = x.customer_id
WHERE x.held > x.d * 86400000000
"""


def _store_quarter_measures(t: Tables, keys: Sequence[str]) -> DataFrame:
    """Rentals (by rental date) and payment revenue (by payment date) per ``keys``.

    ``keys`` are drawn from store_id, year, quarter and category_name.  Rentals count each
    rental once (its current version) and are credited to the store holding the copy; revenue
    is the payments for those rentals, credited the same way.  Both measures are summed per
    copy and quarter before the copies are joined to their store and film, so the joins see one
    row per copy and quarter whatever the rental volume.
    """
    # Both measures need every rental's current copy, so they share one reduction of the feed
    # (identical subplans: the exchange is computed once and reused).
    current = current_rentals(t)
    rentals = (current
               .groupBy("inventory_id", F.year("rental_date").alias("year"), F.quarter("rental_date").alias("quarter"))
               .agg(F.count(F.lit(1)).alias("rentals"), F.lit(None).cast("decimal(28,2)").alias("revenue")))
    paid = (t.payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id", F.year("payment_date").alias("year"), F.quarter("payment_date").alias("quarter"))
            .agg(F.sum("amount").alias("revenue")))
    copies = current.select("rental_id", "inventory_id")
    revenue = (paid.join(copies, "rental_id").groupBy("inventory_id", "year", "quarter")
               .agg(F.lit(0).cast("bigint").alias("rentals"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    films = t.dimension("film").select("film_id", "category_name")
    return (rentals.unionByName(revenue)
            .join(t.inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
            .join(films, "film_id")
            .groupBy(*keys)
            .agg(F.sum("rentals").cast("bigint").alias("rentals"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(DEC28).alias("revenue")))


def category_store_share(spark: SparkSession, source) -> DataFrame:
    """Each film category's share of a store's rentals and payment revenue, per calendar quarter.

    Rentals are counted once per rental (its current version) in the quarter of the rental
    date, credited to the store holding the copy; revenue is the payments for those rentals in
    the quarter of the payment date, credited the same way.  Shares are percentages of the
    store's quarter, rounded half away from zero to 2 places (NULL when the store's quarter
    total is 0).  Films without a category form their own NULL group.
    """
    t = Tables.of(spark, source)
    keys = ["store_id", "year", "quarter", "category_name"]
    per_category = _store_quarter_measures(t, keys)
    store_quarter = Window.partitionBy("store_id", "year", "quarter")
    return (per_category
            .withColumn("_rentals_all", F.sum("rentals").over(store_quarter))
            .withColumn("_revenue_all", F.sum("revenue").over(store_quarter))
            .select(*keys, "rentals",
                    round_ratio(F.col("rentals"), F.col("_rentals_all"), 2, 0, 0, times=100).alias("rental_pct"),
                    "revenue",
                    round_ratio(F.col("revenue"), F.col("_revenue_all"), 2, 2, 2, times=100).alias("revenue_pct"))
            .orderBy("store_id", "year", "quarter", F.col("revenue").desc(), "category_name"))


CATEGORY_STORE_SHARE_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
r AS (SELECT inventory_id, year(rental_date) AS year, quarter(rental_date) AS quarter,
             COUNT(*) AS rentals, CAST(NULL AS DECIMAL(28,2)) AS revenue
      FROM cur GROUP BY 1, 2, 3),
v AS (SELECT c.inventory_id, year(p.payment_date) AS year, quarter(p.payment_date) AS quarter,
             0 AS rentals, SUM(p.amount) AS revenue
      FROM payment p JOIN cur c ON c.rental_id = p.rental_id GROUP BY 1, 2, 3),
g AS (SELECT i.store_id, u.year, u.quarter, f.category_name,
             SUM(u.rentals) AS rentals, CAST(COALESCE(SUM(u.revenue), 0) AS DECIMAL(28,2)) AS revenue
      FROM (SELECT * FROM r UNION ALL SELECT * FROM v) u
      JOIN inventory i ON i.inventory_id = u.inventory_id JOIN film f ON f.film_id = i.film_id
      GROUP BY 1, 2, 3, 4),
w AS (SELECT *, SUM(rentals) OVER (PARTITION BY store_id, year, quarter) AS ra,
             SUM(revenue) OVER (PARTITION BY store_id, year, quarter) AS va FROM g)
SELECT store_id, year, quarter, category_name, CAST(rentals AS BIGINT) AS rentals,
  CASE WHEN ra <> 0 THEN CAST((2 * CAST(rentals AS HUGEINT) * 10000 + ra) // (2 * ra) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
    AS rental_pct,
  revenue,
  CASE WHEN va <> 0 THEN sign(revenue) * sign(va) *
    CAST((2 * CAST(abs(revenue) * 100 AS HUGEINT) * 10000 + CAST(abs(va) * 100 AS HUGEINT))
         // (2 * CAST(abs(va) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS revenue_pct
FROM w
"""


def store_quarter_comparison(spark: SparkSession, source) -> DataFrame:
    """Each store's quarterly rentals and revenue against the same quarter one year earlier.

    Measures are those of ``category_store_share`` summed over categories.  The earlier
    figures come from the same store and calendar quarter of the previous year (NULL when that
    quarter has no activity); the changes are percentages of the earlier figure, rounded half
    away from zero to 2 places, NULL when the earlier figure is NULL or 0.  The per-store
    quarterly table has one row per store and quarter, so the year-on-year self join is small.
    """
    t = Tables.of(spark, source)
    now = _store_quarter_measures(t, ["store_id", "year", "quarter"])
    before = now.select("store_id", (F.col("year") + 1).alias("year"), "quarter",
                        F.col("rentals").alias("rentals_prev_year"), F.col("revenue").alias("revenue_prev_year"))
    both = now.join(before, ["store_id", "year", "quarter"], "left")

    def change(cur: str, prev: str, scale: int) -> Column:
        earlier = F.when(F.col(prev) != 0, F.col(prev))
        return round_ratio(F.col(cur) - F.col(prev), earlier, 2, scale, scale, times=100)

    return (both.select("store_id", "year", "quarter",
                        "rentals", "rentals_prev_year", change("rentals", "rentals_prev_year", 0).alias("rentals_change_pct"),
                        "revenue", "revenue_prev_year", change("revenue", "revenue_prev_year", 2).alias("revenue_change_pct"))
            .orderBy("store_id", "year", "quarter"))


STORE_QUARTER_COMPARISON_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
r AS (SELECT inventory_id, year(rental_date) AS year, quarter(rental_date) AS quarter,
             COUNT(*) AS rentals, CAST(NULL AS DECIMAL(28,2)) AS revenue
      FROM cur GROUP BY 1, 2, 3),
v AS (SELECT c.inventory_id, year(p.payment_date) AS year, quarter(p.payment_date) AS quarter,
             0 AS rentals, SUM(p.amount) AS revenue
      FROM payment p JOIN cur c ON c.rental_id = p.rental_id GROUP BY 1, 2, 3),
g AS (SELECT i.store_id, u.year, u.quarter,
             CAST(SUM(u.rentals) AS BIGINT) AS rentals, CAST(COALESCE(SUM(u.revenue), 0) AS DECIMAL(28,2)) AS revenue
      FROM (SELECT * FROM r UNION ALL SELECT * FROM v) u
      JOIN inventory i ON i.inventory_id = u.inventory_id JOIN film f ON f.film_id = i.film_id
      GROUP BY 1, 2, 3),
j AS (SELECT g.*, p.rentals AS rentals_prev_year, p.revenue AS revenue_prev_year,
             CAST(g.rentals - p.rentals AS HUGEINT) AS rn, CAST(p.rentals AS HUGEINT) AS rd,
             CAST((g.revenue - p.revenue) * 100 AS HUGEINT) AS vn, CAST(p.revenue * 100 AS HUGEINT) AS vd
      FROM g LEFT JOIN g p ON p.store_id = g.store_id AND p.year = g.year - 1 AND p.quarter = g.quarter)
SELECT store_id, year, quarter, rentals, rentals_prev_year,
  CASE WHEN rd <> 0 THEN sign(rn) * sign(rd) * CAST((2 * abs(rn) * 10000 + abs(rd)) // (2 * abs(rd)) AS DECIMAL(38,0))
       * CAST(0.01 AS DECIMAL(3,2)) END AS rentals_change_pct,
  revenue, revenue_prev_year,
  CASE WHEN vd <> 0 THEN sign(vn) * sign(vd) * CAST((2 * abs(vn) * 10000 + abs(vd)) // (2 * abs(vd)) AS DECIMAL(38,0))
       * CAST(0.01 AS DECIMAL(3,2)) END AS revenue_change_pct
FROM j
"""


def customer_rental_frequency(spark: SparkSession, source, as_of, lapse_factor: int = 2) -> DataFrame:
    """How often each customer rents, and whether they have lapsed, as of a moment.

    Per customer with a rental (current version) dated at or before ``as_of``: the number of
    rentals and of calendar months with one, rentals per active month, the first and last
    rental, the mean gap in days between consecutive rentals (NULL for a single rental), whole
    days since the last rental, and ``lapsing`` when that silence exceeds ``lapse_factor``
    mean gaps.  Ratios are rounded half away from zero to 2 places.

    The mean of consecutive gaps telescopes to (last - first) / (rentals - 1), so every figure
    is a plain aggregate: no per-customer ordering, and a customer holding a large share of the
    rentals is combined map-side like any other.
    """
    t = Tables.of(spark, source)
    cutoff = ts_literal(as_of)
    per_customer = (current_rentals(t).where(F.col("rental_date") <= cutoff)
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("rentals"),
                         F.count_distinct(F.date_trunc("month", "rental_date")).alias("active_months"),
                         F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental")))
    span = micros_between(F.col("first_rental"), F.col("last_rental"))
    silence = micros_between(F.col("last_rental"), cutoff)
    steps = F.col("rentals") - 1
    mean_gap = round_ratio(span, F.when(steps > 0, steps * F.lit(DAY_MICROS)), 2, 0, 0)
    lapsing = F.when(steps > 0, silence * steps > span * F.lit(lapse_factor))
    return (per_customer.join(_customer_names(t), "customer_id", "left")
            .select("customer_id", F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
                    F.col("rentals").cast("bigint").alias("rentals"),
                    F.col("active_months").cast("bigint").alias("active_months"),
                    round_ratio(F.col("rentals"), F.col("active_months"), 2, 0, 0).alias("rentals_per_active_month"),
                    "first_rental", "last_rental", mean_gap.alias("mean_gap_days"),
                    F.floor(silence / F.lit(DAY_MICROS)).cast("bigint").alias("days_since_last"),
                    lapsing.alias("lapsing"))
            .orderBy("customer_id"))


CUSTOMER_RENTAL_FREQUENCY_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
p AS (SELECT customer_id, COUNT(*) AS rentals, COUNT(DISTINCT date_trunc('month', rental_date)) AS active_months,
             MIN(rental_date) AS first_rental, MAX(rental_date) AS last_rental
      FROM cur WHERE rental_date <= TIMESTAMP '2018-01-01 00:00:00' GROUP BY 1),
x AS (SELECT p.*, CAST(epoch_us(last_rental) - epoch_us(first_rental) AS HUGEINT) AS span,
             CAST(epoch_us(TIMESTAMP '2018-01-01 00:00:00') - epoch_us(last_rental) AS HUGEINT) AS silence
      FROM p)
SELECT x.customer_id, concat_ws(' ', c.cust_first_name, c.cust_last_name) AS customer_name,
  CAST(rentals AS BIGINT) AS rentals, CAST(active_months AS BIGINT) AS active_months,
  CAST((2 * CAST(rentals AS HUGEINT) * 100 + active_months) // (2 * active_months) AS DECIMAL(38,0))
    * CAST(0.01 AS DECIMAL(3,2)) AS rentals_per_active_month,
  first_rental, last_rental,
  CASE WHEN rentals > 1 THEN CAST((2 * span * 100 + (rentals - 1) * 86400000000)
       // (2 * (rentals - 1) * 86400000000) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS mean_gap_days,
  CAST(silence // 86400000000 AS BIGINT) AS days_since_last,
  CASE WHEN rentals > 1 THEN silence * (rentals - 1) > span * 2 END AS lapsing
FROM x LEFT JOIN customers c ON c.cust_id = x.customer_id
"""


def customer_rental_gaps(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per customer, the typical and the longest wait between consecutive rentals, in days.

    Rentals are current versions dated at or before ``as_of`` (all when omitted).  Each rental
    after a customer's first is paired with the latest earlier rental of that customer; the
    median is the lower median of those gaps: of n gaps in order, the one at place n / 2
    rounded up.  Days are rounded half away from zero to 2 places.  Customers with a single
    rental get no gap figures.

    Neither step gathers one customer's rentals into one task: ``previous_in_key`` finds the
    consecutive rentals, and the median is looked up by its place among all gaps, numbered in
    the order of customer and length.
    """
    t = Tables.of(spark, source)
    current = current_rentals(t)
    if as_of is not None:
        current = current.where(F.col("rental_date") <= ts_literal(as_of))
    dated = current.where(F.col("customer_id").isNotNull()).select("customer_id", "rental_date")
    paired = previous_in_key(dated, "customer_id", "rental_date", "previous_date").select(
        "customer_id", micros_between(F.col("previous_date"), F.col("rental_date")).alias("gap"))
    # a customer's first rental has no gap and is ordered before the others
    placed = global_row_number(paired, [F.col("customer_id"), F.col("gap").asc_nulls_first()], "place")
    customers = placed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("gap").alias("_longest"),
        (F.min("place") + F.count("gap") - F.floor(F.count("gap") / 2)).cast("bigint").alias("place"))
    middle = placed.select("customer_id", "place", F.col("gap").alias("_median"))
    day = F.lit(DAY_MICROS)
    return (customers.join(middle, ["customer_id", "place"])
            .select("customer_id", F.col("rentals").cast("bigint").alias("rentals"),
                    round_ratio(F.col("_median"), day, 2, 0, 0).alias("median_gap_days"),
                    round_ratio(F.col("_longest"), day, 2, 0, 0).alias("longest_gap_days"))
            .orderBy("customer_id"))


def rewards_report(spark: SparkSession, source, as_of=None, min_monthly_purchases: int = 7,
                   min_dollar_amount_purchased: float = 20.00) -> DataFrame:
    """Customers who met a purchase count and a spend in the calendar month three months before ``as_of``."""
    t = Tables.of(spark, source)
    day = as_date(as_of or today())
    months = day.year * 12 + day.month - 1 - 3
    lo, hi = month_bounds(months // 12, months % 12 + 1)
    per_customer = (t.payment.where(in_range(F.col("payment_date"), lo, hi, True))
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
                    .where((F.col("purchases") >= min_monthly_purchases)
                           & (F.col("amount") >= F.lit(min_dollar_amount_purchased).cast("decimal(18,2)"))))
    customers = t.customers.select(F.col("cust_id").alias("customer_id"), F.col("cust_first_name").alias("first_name"),
                                   F.col("cust_last_name").alias("last_name"), F.col("cust_email").alias("email"))
    return (per_customer.join(customers, "customer_id")
            .select("customer_id", "first_name", "last_name", "email", "purchases",
                    F.col("amount").cast(DEC28).alias("amount")).orderBy("customer_id"))


REWARDS_REPORT_SQL = """
WITH p AS (SELECT customer_id, COUNT(*) AS purchases, SUM(amount) AS amount FROM payment
           WHERE payment_date >= TIMESTAMP '2018-02-01' AND payment_date < TIMESTAMP '2018-03-01' GROUP BY 1)
SELECT c.cust_id AS customer_id, c.cust_first_name AS first_name, c.cust_last_name AS last_name, c.cust_email AS email,
  p.purchases, CAST(p.amount AS DECIMAL(28,2)) AS amount
FROM p JOIN customers c ON c.cust_id = p.customer_id WHERE p.purchases >= 7 AND p.amount >= 20
"""


def film_actor_list(spark: SparkSession, source) -> DataFrame:
    """Each film's distinct actors as one text value, 'first last' joined by ', ' in actor_id order."""
    t = Tables.of(spark, source)
    films = (t.dimension("film").select("film_id", "title"))
    credits = (t.film_actor.dropDuplicates(["film_id", "actor_id"]).join(films.select("film_id"), "film_id", "left_semi")
               .select("film_id", F.struct("actor_id", F.concat_ws(" ", "actor_first_name", "actor_last_name")
                                           .alias("name")).alias("a")))
    cast_lists = credits.groupBy("film_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("a")), lambda a: a["name"]), ", ").alias("actors"))
    return cast_lists.join(films, "film_id").select("film_id", "title", "actors")


FILM_ACTOR_LIST_SQL = """
WITH c AS (SELECT DISTINCT fa.film_id, fa.actor_id, fa.actor_first_name || ' ' || fa.actor_last_name AS name
           FROM film_actor fa JOIN film f ON f.film_id = fa.film_id)
SELECT c.film_id, f.title, string_agg(c.name, ', ' ORDER BY c.actor_id) AS actors
FROM c JOIN film f ON f.film_id = c.film_id GROUP BY c.film_id, f.title
"""


def global_row_numbering(spark: SparkSession, source) -> DataFrame:
    """Every payment with its 1-based position in (payment_date, payment_id) order."""
    t = Tables.of(spark, source)
    return global_row_number(t.payment.select("payment_id", "payment_date"),
                             [F.col("payment_date"), F.col("payment_id")], "seq_no").select("payment_id", "seq_no")


GLOBAL_ROW_NUMBERING_SQL = """
SELECT payment_id, ROW_NUMBER() OVER (ORDER BY payment_date, payment_id) AS seq_no FROM payment
"""
