"""Who buys, and at which level sales add up: exact buyer counts for any period, cohorts, and totals of all hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.functions.dates import in_range
from shopwindow.session import scratch_folder
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables

DEC28 = "decimal(28,2)"


# -- exact distinct buyers ------------------------------------------------------------------------
def buyer_bitmaps(sales: DataFrame) -> DataFrame:
    """(day, channel_id, bucket, buyers): who bought, as bitmaps of up to 32,768 customer ids each.

    Bitmaps of several days or channels merge by OR, so exact counts for any of their unions
    follow from this table alone.  Repeated sale lines set the same bit.
    """
    return (sales.select(F.col("time_id").alias("day"), "channel_id", F.bitmap_bucket_number("cust_id").alias("bucket"),
                         F.bitmap_bit_position("cust_id").alias("bit"))
            .groupBy("day", "channel_id", "bucket").agg(F.bitmap_construct_agg("bit").alias("buyers")))


def merge_bitmaps(bitmaps: DataFrame, *keys: Column | str) -> DataFrame:
    return bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))


def count_buyers(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """The number of different customers per ``keys``; the bitmaps must be merged to these keys."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bitmap_count("buyers")).cast("bigint").alias("customers"))


def buyers_between(bitmaps: DataFrame, first, last) -> DataFrame:
    """Different buyers per channel from ``first`` up to, but without, ``last``."""
    return count_buyers(merge_bitmaps(bitmaps.where(in_range(F.col("day"), first, last)), "channel_id"), "channel_id")


def distinct_buyers_by_period(spark: SparkSession, source, store: TableStore | None = None, table: str = "buyer_bitmaps") -> DataFrame:
    """The exact number of different buyers per day, week, month, quarter and year, by channel and for all (NULL).

    The sale lines are read once, for the bitmaps per day and channel, which are stored.  Longer
    periods merge the bitmaps of the next shorter one.
    """
    t = Tables.of(spark, source)
    store = store if store is not None else TableStore(spark, scratch_folder(spark, "distinct_buyers"))
    store.overwrite(table, buyer_bitmaps(t.sales_fact))
    found = {"day": store.read(table).withColumnRenamed("day", "period_start")}
    for grain, shorter in {"week": "day", "month": "day", "quarter": "month", "year": "quarter"}.items():
        found[grain] = merge_bitmaps(found[shorter], F.trunc("period_start", grain).alias("period_start"), "channel_id")
    out = None
    for grain, bitmaps in found.items():
        every = merge_bitmaps(bitmaps, "period_start").withColumn("channel_id", F.lit(None).cast("bigint"))
        counts = count_buyers(bitmaps.unionByName(every), "period_start", "channel_id").select(F.lit(grain).alias("grain"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


DISTINCT_BUYERS_BY_PERIOD_SQL = """
WITH s AS (SELECT g.grain, CAST(date_trunc(g.grain, time_id) AS DATE) AS period_start, channel_id, cust_id
           FROM sales_fact, (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) g(grain))
SELECT grain, period_start, channel_id, COUNT(DISTINCT cust_id) AS customers FROM s GROUP BY 1, 2, 3
UNION ALL SELECT grain, period_start, NULL, COUNT(DISTINCT cust_id) FROM s GROUP BY 1, 2
"""


# -- cohorts ----------------------------------------------------------------------------------------
def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month.

    Customers are reduced to the set of their months, at most one entry per month of history, so
    a customer with very many sales weighs no more than any other.
    """
    sales = Tables.of(spark, source).sales_fact
    number = F.year("time_id") * 12 + F.month("time_id") - 1
    months = sales.groupBy("cust_id").agg(F.collect_set(number).alias("months"))
    first = F.array_min("months")
    counts = (months.select(first.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers")))
    # one row per cohort: its buyers by month, and the last month of all
    last = sales.agg(F.max(number)).scalar()
    cohorts = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "buyers"))).alias("by_month"))
    rows = cohorts.select("cohort", "by_month", F.explode(F.sequence(F.col("cohort"), last)).alias("month"))
    size = F.element_at("by_month", F.col("cohort"))
    buyers = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return rows.select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
                       (F.col("month") - F.col("cohort")).alias("months_since"), size.alias("cohort_size"), buyers.alias("buyers"),
                       (buyers / size).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT cust_id, date_trunc('month', time_id) AS month FROM sales_fact),
f AS (SELECT cust_id, MIN(month) AS cohort FROM m GROUP BY 1),
n AS (SELECT cohort, COUNT(*) AS size FROM f GROUP BY 1),
g AS (SELECT cohort, size, unnest(generate_series(0, date_diff('month', cohort, (SELECT MAX(month) FROM m)))) AS since FROM n),
b AS (SELECT f.cohort, date_diff('month', f.cohort, m.month) AS since, COUNT(*) AS buyers FROM m JOIN f ON f.cust_id = m.cust_id GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.since AS INTEGER) AS months_since, g.size AS cohort_size,
  coalesce(b.buyers, 0) AS buyers, coalesce(b.buyers, 0) / g.size::DOUBLE AS retention
FROM g LEFT JOIN b ON b.cohort = g.cohort AND b.since = g.since
"""


# -- totals of all hierarchies ------------------------------------------------------------------------
HIERARCHIES = {"product": ("prod_category", "prod_subcategory"), "place": ("country_region", "country_name"), "time": ("year", "quarter")}


def sales_hierarchy_totals(spark: SparkSession, source) -> DataFrame:
    """Quantity and amount at every combination of levels of the product, place and time hierarchies.

    Level 0 is everything together, 1 the first column of a hierarchy and 2 both.  The sale lines
    stream past the products and past a share of the customers, so a task holds only the sums of
    the finest level, however many lines it reads; their few rows make the 27 combinations.
    """
    t = Tables.of(spark, source)
    lines = t.sales_fact.select("prod_id", "cust_id", F.year("time_id").alias("year"), F.quarter("time_id").alias("quarter"),
                                "quantity_sold", "amount_sold")
    places = t.customers.select("cust_id", "country_id").join(t.dimension("countries"), "country_id").select("cust_id", *HIERARCHIES["place"])
    products = t.dimension("products").select("prod_id", *HIERARCHIES["product"])
    columns = [c for pair in HIERARCHIES.values() for c in pair]
    finest = lines.join(products, "prod_id").join(places.hint("shuffle_hash"), "cust_id").groupBy(*columns).agg(
        F.sum("quantity_sold").alias("quantity"), F.sum("amount_sold").alias("amount"))
    rollups = ", ".join(f"ROLLUP ({a}, {b})" for a, b in HIERARCHIES.values())
    levels = ", ".join(f"CAST(2 - grouping({a}) - grouping({b}) AS INT) AS {name}_level" for name, (a, b) in HIERARCHIES.items())
    return spark.sql(f"""SELECT {levels}, {", ".join(columns)}, SUM(quantity) AS quantity, CAST(coalesce(SUM(amount), 0) AS {DEC28}) AS amount
                         FROM {{finest}} GROUP BY {rollups}""", finest=finest).where("quantity IS NOT NULL")


SALES_HIERARCHY_TOTALS_SQL = """
SELECT CAST(2 - grouping(prod_category) - grouping(prod_subcategory) AS INTEGER) AS product_level,
  CAST(2 - grouping(country_region) - grouping(country_name) AS INTEGER) AS place_level, CAST(2 - grouping(y) - grouping(q) AS INTEGER) AS time_level,
  prod_category, prod_subcategory, country_region, country_name, y AS year, q AS quarter,
  CAST(SUM(quantity_sold) AS BIGINT) AS quantity, CAST(coalesce(SUM(amount_sold), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT *, year(time_id) AS y, quarter(time_id) AS q FROM sales_fact) s JOIN products p ON p.prod_id = s.prod_id
  JOIN customers c ON c.cust_id = s.cust_id JOIN countries o ON o.country_id = c.country_id
GROUP BY ROLLUP (prod_category, prod_subcategory), ROLLUP (country_region, country_name), ROLLUP (y, q)
HAVING COUNT(*) > 0
"""
