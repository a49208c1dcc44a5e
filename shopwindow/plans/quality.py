"""Data-quality checks on the stored tables, with the business's default rules.

The rules the source schema declares (NOT NULL, UNIQUE, PRIMARY KEY, REFERENCES, CHECK,
VARCHAR(n) / DECIMAL(p,s)) are not enforced by Parquet, so they run here as queries that return
violations.  All rules on one table share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators import quality as q
from shopwindow.session import scratch_folder
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables

NOT_NULL_RULES = [
    ("sales_fact", "amount_sold"), ("film", "release_year"), ("film", "rating"), ("film", "category_name"),
    ("customers", "country_id"), ("payment", "rental_id"), ("payment_intake", "payer_name"),
    ("payment_intake", "amount_text"), ("payment_intake", "method"), ("payment_intake", "paid_on"),
]

UNIQUE_RULES = [("customers", "cust_email"), ("staff", "email"), ("film", "title"), ("products", "prod_name")]

PRIMARY_KEY_RULES = [
    ("rental", ["rental_id"]), ("film_actor", ["actor_id", "film_id"]), ("payment_intake", ["intake_id"]),
    ("payment", ["payment_id"]), ("customers", ["cust_id"]),
]

FOREIGN_KEY_RULES = [
    ("sales_fact", "prod_id", "products", "prod_id"), ("sales_fact", "channel_id", "channels", "channel_id"),
    ("sales_fact", "cust_id", "customers", "cust_id"), ("customers", "country_id", "countries", "country_id"),
    ("film_actor", "film_id", "film", "film_id"), ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "staff", "store_id"), ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "customers", "cust_id"), ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"), ("payment", "customer_id", "customers", "cust_id"),
    ("payment", "staff_id", "staff", "staff_id"),
]

# valid ratings, as exact text
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def default_predicate_rules() -> list[tuple[str, str, Column]]:
    c = F.col
    return [
        ("qty_positive", "sales_fact", c("quantity_sold") >= 1),
        ("amount_not_negative", "sales_fact", c("amount_sold") >= 0),
        ("rating_domain", "film", c("rating").isin(RATINGS)),
        ("duration_range", "film", c("rental_duration").between(1, 30)),
        ("release_year_floor", "film", c("release_year") >= 1900),
        ("return_after_rental", "rental", c("return_date") >= c("rental_date")),
        ("payment_not_negative", "payment", c("amount") >= 0),
    ]


# (table, column, declared type, max characters or (precision, scale))
TYPE_LIMIT_RULES = [
    ("customers", "cust_first_name", "varchar(50)"), ("customers", "cust_last_name", "varchar(50)"),
    ("film", "title", "varchar(255)"), ("film", "description", "varchar(2000)"),
    ("products", "prod_name", "varchar(50)"), ("sales_fact", "amount_sold", "decimal(10,2)"),
    ("payment", "amount", "decimal(5,2)"),
]

AUDIT_RULES = [
    ("customers", "last_update"), ("film", "last_update"), ("inventory", "last_update"),
    ("rental", "return_date"), ("payment", "payment_date"), ("payment_intake", "paid_on"),
]


def _lookup(spark, source):
    return Tables.of(spark, source).__getitem__


def check_not_null(spark: SparkSession, source, rules: Sequence[tuple[str, str]] = NOT_NULL_RULES) -> DataFrame:
    """Missing values in required columns, every row counted."""
    return q.null_counts(_lookup(spark, source), rules)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in NOT_NULL_RULES)


def check_unique(spark: SparkSession, source, rules: Sequence[tuple[str, str]] = UNIQUE_RULES) -> DataFrame:
    """Non-NULL values occurring in two or more rows of columns declared unique."""
    return q.repeated_values(_lookup(spark, source), rules)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in UNIQUE_RULES)


def check_primary_key(spark: SparkSession, source,
                      rules: Sequence[tuple[str, Sequence[str]]] = PRIMARY_KEY_RULES) -> DataFrame:
    """Repeated key values, and one row counting all rows with a NULL key column."""
    return q.key_violations(_lookup(spark, source), rules)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, k AS key_value, COUNT(*) AS occurrences FROM ("
    f"SELECT CASE WHEN {' OR '.join(f'{c} IS NULL' for c in key)} THEN NULL "
    f"ELSE concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in key)}) END AS k FROM {t}) "
    f"GROUP BY k HAVING COUNT(*) > 1 OR k IS NULL"
    for t, key in PRIMARY_KEY_RULES)


def check_foreign_key(spark: SparkSession, source,
                      rules: Sequence[tuple[str, str, str, str]] = FOREIGN_KEY_RULES) -> DataFrame:
    """Non-NULL reference values with no parent row, with the number of child rows carrying each."""
    return q.orphan_references(_lookup(spark, source), rules)


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{ct}.{cc}' AS child, {cc} AS value, COUNT(*) AS child_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in FOREIGN_KEY_RULES)


def check_predicate(spark: SparkSession, source,
                    rules: Sequence[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Rows breaking row-level rules (a rule evaluating to NULL passes)."""
    return q.predicate_violations(_lookup(spark, source), rules or default_predicate_rules())


CHECK_PREDICATE_SQL = """
SELECT 'qty_positive' AS rule, 'sales_fact' AS table_name, COUNT(*) FILTER (WHERE NOT (quantity_sold >= 1)) AS violations FROM sales_fact
UNION ALL SELECT 'amount_not_negative', 'sales_fact', COUNT(*) FILTER (WHERE NOT (amount_sold >= 0)) FROM sales_fact
UNION ALL SELECT 'rating_domain', 'film', COUNT(*) FILTER (WHERE NOT (rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))) FROM film
UNION ALL SELECT 'duration_range', 'film', COUNT(*) FILTER (WHERE NOT (rental_duration BETWEEN 1 AND 30)) FROM film
UNION ALL SELECT 'release_year_floor', 'film', COUNT(*) FILTER (WHERE NOT (release_year >= 1900)) FROM film
UNION ALL SELECT 'return_after_rental', 'rental', COUNT(*) FILTER (WHERE NOT (return_date >= rental_date)) FROM rental
UNION ALL SELECT 'payment_not_negative', 'payment', COUNT(*) FILTER (WHERE NOT (amount >= 0)) FROM payment
"""


def _limit_expr(column: str, declared: str) -> Column:
    kind, _, rest = declared.partition("(")
    numbers = [int(x) for x in rest.rstrip(")").split(",")]
    if kind == "varchar":
        return q.text_too_long(column, numbers[0])
    return q.number_too_large(column, numbers[0], numbers[1])


def check_type_limits(spark: SparkSession, source,
                      rules: Sequence[tuple[str, str, str]] = TYPE_LIMIT_RULES) -> DataFrame:
    """Text longer than its declared length; numbers too large for their declared precision."""
    return q.limit_violations(_lookup(spark, source),
                              [(t, c, declared, _limit_expr(c, declared)) for t, c, declared in rules])


CHECK_TYPE_LIMITS_SQL = """
SELECT 'customers' AS table_name, 'cust_first_name' AS column_name, 'varchar(50)' AS limit_text, COUNT(*) FILTER (WHERE length(cust_first_name) > 50) AS violations FROM customers
UNION ALL SELECT 'customers', 'cust_last_name', 'varchar(50)', COUNT(*) FILTER (WHERE length(cust_last_name) > 50) FROM customers
UNION ALL SELECT 'film', 'title', 'varchar(255)', COUNT(*) FILTER (WHERE length(title) > 255) FROM film
UNION ALL SELECT 'film', 'description', 'varchar(2000)', COUNT(*) FILTER (WHERE length(description) > 2000) FROM film
UNION ALL SELECT 'products', 'prod_name', 'varchar(50)', COUNT(*) FILTER (WHERE length(prod_name) > 50) FROM products
UNION ALL SELECT 'sales_fact', 'amount_sold', 'decimal(10,2)', COUNT(*) FILTER (WHERE abs(amount_sold) >= 100000000) FROM sales_fact
UNION ALL SELECT 'payment', 'amount', 'decimal(5,2)', COUNT(*) FILTER (WHERE abs(amount) >= 1000) FROM payment
"""


def audit_completeness(spark: SparkSession, source, rules: Sequence[tuple[str, str]] = AUDIT_RULES) -> DataFrame:
    """Total rows against rows with a populated audit or date column, table by table."""
    return q.populated_counts(_lookup(spark, source), rules)


AUDIT_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS total_rows, COUNT({c}) AS rows_with_ts FROM {t}" for t, c in AUDIT_RULES)


# -- rental feed validation ----------------------------------------------------------------
FEED_REASONS = ["unknown_copy", "unknown_customer", "unknown_staff", "return_before_rental", "update_before_rental"]


def rental_feed_validation(spark: SparkSession, source) -> DataFrame:
    """Every distinct rental feed row with the first failing reason (NULL when it passes)."""
    t = Tables.of(spark, source)
    feed = t.rental.dropDuplicates()
    # Each check joins the feed only to the ids missing from the parent table, found from the
    # raw feed's distinct ids, so feed rows are shuffled once (for the de-duplication) only.
    flagged = q.flag_known(feed, "inventory_id", t.inventory, "inventory_id", "_copy_ok", values=t.rental)
    flagged = q.flag_known(flagged, "customer_id", t.customers, "cust_id", "_customer_ok", values=t.rental)
    flagged = q.flag_known(flagged, "staff_id", t.staff, "staff_id", "_staff_ok", values=t.rental)
    reason = q.first_failure([
        ("unknown_copy", ~F.col("_copy_ok")),
        ("unknown_customer", ~F.col("_customer_ok")),
        ("unknown_staff", ~F.col("_staff_ok")),
        ("return_before_rental", F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False))),
        ("update_before_rental", F.coalesce(F.col("last_update") < F.col("rental_date"), F.lit(False))),
    ])
    return flagged.select(*t.rental.columns, reason.alias("reason"))


RENTAL_FEED_VALIDATION_SQL = """
SELECT r.*, CASE
  WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) OR r.inventory_id IS NULL THEN 'unknown_copy'
  WHEN r.customer_id NOT IN (SELECT cust_id FROM customers) OR r.customer_id IS NULL THEN 'unknown_customer'
  WHEN r.staff_id NOT IN (SELECT staff_id FROM staff) OR r.staff_id IS NULL THEN 'unknown_staff'
  WHEN r.return_date < r.rental_date THEN 'return_before_rental'
  WHEN r.last_update < r.rental_date THEN 'update_before_rental' END AS reason
FROM (SELECT DISTINCT * FROM rental) r
"""


def write_rental_feed_validation(spark: SparkSession, source, store=None, clean_table: str = "rental_clean",
                                 quarantine_table: str = "rental_quarantine") -> DataFrame:
    """Write passing feed rows to a clean table and failing ones, with reasons, to a quarantine table."""
    if store is None:
        store = TableStore(spark, scratch_folder(spark, "rental_feed_validation"))
    checked, staging = store.staged(rental_feed_validation(spark, source), "rental_feed_validation")
    store.overwrite(clean_table, checked.where(F.col("reason").isNull()).drop("reason"))
    store.overwrite(quarantine_table, checked.where(F.col("reason").isNotNull()))
    store.drop_staged(staging)
    return store.read(clean_table).withColumn("reason", F.lit(None).cast("string")).unionByName(
        store.read(quarantine_table))
