"""Sales-star reports: rankings, shares of total, pivots, period change and moving windows.

Plan shape shared by the reports:
  * date filters are half-open ranges on ``time_id`` so they reach the Parquet scan;
  * facts are aggregated on ids first (partial aggregation inside each task), so the big
    customer with a tenth of all sale lines is collapsed before any shuffle, and names and
    regions are attached to the much smaller aggregate;
  * dimensions with a stated size bound (channels, countries, products) are broadcast; the
    customers join is left to the planner, which measures sizes at runtime;
  * unpartitioned windows only run over one row per calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.functions.dates import in_range, in_years, month_bounds, year_bounds
from shopwindow.functions.formatting import (day_name, fixed_decimals, grouped_decimals,
                                             iso_day_number, month_label, quarter_label)
from shopwindow.functions.numeric import mean_exact, pct_text, round_ratio
from shopwindow.operators.frames import daily_totals, groups_frame_sum
from shopwindow.operators.ranking import top_n_per_group
from shopwindow.session import scratch_folder
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables, integer_series

DEC28 = "decimal(28,2)"


def _customer_regions(t: Tables, regions: Sequence[str] | None = None) -> DataFrame:
    """(cust_id, country_region) for customers whose country is known (and region listed)."""
    countries = t.dimension("countries").select("country_id", "country_region")
    if regions is not None:
        countries = countries.where(F.col("country_region").isin(list(regions)))
    return (t.customers.select("cust_id", "country_id")
            .join(countries, "country_id").select("cust_id", "country_region"))


# ---------------------------------------------------------------------------------------
def top_customers_per_channel(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Top-n customers of every channel by amount sold, with their share of the channel.

    Ranking is dense (equal sums share a rank), so ties can give more than n rows.  The share
    is of the whole channel, rounded half away from zero to 4 decimals, as text with '%'.
    """
    t = Tables.of(spark, source)
    channels = (t.dimension("channels").select("channel_id", "channel_desc"))
    per_customer = (t.sales_fact.select("channel_id", "cust_id", "amount_sold")
                    .join(channels.select("channel_id"), "channel_id", "left_semi")
                    .groupBy("channel_id", "cust_id").agg(F.sum("amount_sold").alias("total_sales"))
                    .join(t.customers.select("cust_id"), "cust_id", "left_semi")
                    .where(F.col("total_sales").isNotNull()))
    # Both branches start from the same plan, so the fact table is scanned and shuffled once
    # and the second branch reuses that exchange.  (NULL totals add nothing to a sum.)
    channel_totals = per_customer.groupBy("channel_id").agg(F.sum("total_sales").alias("channel_total"))
    top = top_n_per_group(per_customer, ["channel_id"], [F.col("total_sales").desc()], n, "dense_rank")
    return (top.join(channel_totals, "channel_id").join(channels, "channel_id")
            .join(t.customers.select("cust_id", "cust_last_name", "cust_first_name"), "cust_id")
            .select("channel_desc", "cust_id", "cust_last_name", "cust_first_name",
                    F.col("total_sales").cast(DEC28).alias("total_sales"),
                    pct_text(F.col("total_sales"), F.col("channel_total"), 4).alias("sales_percentage"))
            .orderBy("channel_desc", F.col("total_sales").desc(), "cust_id"))


TOP_CUSTOMERS_PER_CHANNEL_SQL = """
WITH per AS (
  SELECT s.channel_id, s.cust_id, SUM(s.amount_sold) AS total_sales
  FROM sales_fact s JOIN channels c ON c.channel_id = s.channel_id
  JOIN customers cu ON cu.cust_id = s.cust_id
  GROUP BY 1, 2),
tot AS (SELECT channel_id, SUM(total_sales) AS ch FROM per GROUP BY 1),
ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY channel_id ORDER BY total_sales DESC) AS r
           FROM per WHERE total_sales IS NOT NULL)
SELECT c.channel_desc, r.cust_id, cu.cust_last_name, cu.cust_first_name,
       CAST(r.total_sales AS DECIMAL(28,2)) AS total_sales,
       CAST(((2 * CAST(r.total_sales * 100 AS HUGEINT) * 1000000 + CAST(t.ch * 100 AS HUGEINT))
             // (2 * CAST(t.ch * 100 AS HUGEINT))) * CAST(0.0001 AS DECIMAL(5,4)) AS VARCHAR) || '%'
         AS sales_percentage
FROM ranked r JOIN tot t USING (channel_id) JOIN channels c USING (channel_id)
JOIN customers cu ON cu.cust_id = r.cust_id
WHERE r.r <= 5
"""


# ---------------------------------------------------------------------------------------
def product_quarter_pivot(spark: SparkSession, source, region: str = "Asia", year: int = 2000,
                          category: str = "Cameras") -> DataFrame:
    """Sales per product name in one region, year and category, by calendar quarter."""
    t = Tables.of(spark, source)
    lo, hi = year_bounds(year)
    products = (t.dimension("products").where(F.col("prod_category") == category).select("prod_id", "prod_name"))
    per_customer = (t.sales_fact.where(in_range(F.col("time_id"), lo, hi))
                    .select("prod_id", "cust_id", "time_id", "amount_sold")
                    .join(products, "prod_id")
                    .groupBy("cust_id", "prod_name", F.quarter("time_id").alias("q"))
                    .agg(F.sum("amount_sold").alias("amount")))
    in_region = _customer_regions(t, [region]).select("cust_id")
    rows = per_customer.join(in_region, "cust_id", "left_semi")
    quarters = [F.coalesce(F.sum(F.when(F.col("q") == q, F.col("amount"))), F.lit(0)).cast(DEC28).alias(f"q{q}")
                for q in (1, 2, 3, 4)]
    return (rows.groupBy("prod_name").agg(*quarters)
            .withColumn("year_sum", (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).cast(DEC28))
            .orderBy(F.col("year_sum").desc(), "prod_name"))


PRODUCT_QUARTER_PIVOT_SQL = """
SELECT p.prod_name,
  CAST(COALESCE(SUM(CASE WHEN quarter(s.time_id) = 1 THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS q1,
  CAST(COALESCE(SUM(CASE WHEN quarter(s.time_id) = 2 THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS q2,
  CAST(COALESCE(SUM(CASE WHEN quarter(s.time_id) = 3 THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS q3,
  CAST(COALESCE(SUM(CASE WHEN quarter(s.time_id) = 4 THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS q4,
  CAST(COALESCE(SUM(s.amount_sold), 0) AS DECIMAL(28,2)) AS year_sum
FROM sales_fact s JOIN products p ON p.prod_id = s.prod_id
JOIN customers cu ON cu.cust_id = s.cust_id JOIN countries co ON co.country_id = cu.country_id
WHERE year(s.time_id) = 2000 AND p.prod_category = 'Cameras' AND co.country_region = 'Asia'
GROUP BY p.prod_name
"""


# ---------------------------------------------------------------------------------------
def persistent_top_customers(spark: SparkSession, source, n: int = 300,
                             years: Sequence[int] = (1998, 1999, 2001)) -> DataFrame:
    """Customers ranked (with gaps) in the top n of the same channel in every listed year."""
    t = Tables.of(spark, source)
    years = sorted(set(int(y) for y in years))
    channels = (t.dimension("channels").select("channel_id", "channel_desc"))
    per_year = (t.sales_fact.where(in_years(F.col("time_id"), years))
                .select("channel_id", "cust_id", "time_id", "amount_sold")
                .join(channels.select("channel_id"), "channel_id", "left_semi")
                .groupBy("channel_id", F.year("time_id").alias("sales_year"), "cust_id")
                .agg(F.sum("amount_sold").alias("total_sales"))
                .join(t.customers.select("cust_id"), "cust_id", "left_semi")
                .where(F.col("total_sales").isNotNull()))
    ranked = top_n_per_group(per_year, ["channel_id", "sales_year"], [F.col("total_sales").desc()], n, "rank")
    every_year = (ranked.withColumn("_years", F.count(F.lit(1)).over(Window.partitionBy("channel_id", "cust_id")))
                  .where(F.col("_years") == len(years)))
    return (every_year.join(channels, "channel_id")
            .join(t.customers.select("cust_id", "cust_first_name", "cust_last_name"), "cust_id")
            .select("channel_desc", "sales_year", "cust_id", "cust_first_name", "cust_last_name",
                    F.col("total_sales").cast(DEC28).alias("total_sales"))
            .orderBy("channel_desc", "sales_year", F.col("total_sales").desc(), "cust_id"))


PERSISTENT_TOP_CUSTOMERS_SQL = """
WITH per AS (
  SELECT s.channel_id, CAST(year(s.time_id) AS INTEGER) AS sales_year, s.cust_id, SUM(s.amount_sold) AS total_sales
  FROM sales_fact s JOIN channels c ON c.channel_id = s.channel_id JOIN customers cu ON cu.cust_id = s.cust_id
  WHERE year(s.time_id) IN (1998, 1999, 2001) GROUP BY 1, 2, 3),
ranked AS (SELECT *, RANK() OVER (PARTITION BY channel_id, sales_year ORDER BY total_sales DESC) AS r
           FROM per WHERE total_sales IS NOT NULL),
qual AS (SELECT channel_id, cust_id FROM ranked WHERE r <= 300 GROUP BY 1, 2 HAVING COUNT(*) = 3)
SELECT c.channel_desc, r.sales_year, r.cust_id, cu.cust_first_name, cu.cust_last_name,
       CAST(r.total_sales AS DECIMAL(28,2)) AS total_sales
FROM ranked r JOIN qual q USING (channel_id, cust_id) JOIN channels c USING (channel_id)
JOIN customers cu ON cu.cust_id = r.cust_id
"""


# ---------------------------------------------------------------------------------------
def region_column(region: str) -> str:
    return region.lower().replace(" ", "_") + "_sales"


def monthly_region_pivot(spark: SparkSession, source, year: int = 2000,
                         months: Sequence[int] = (1, 2, 3),
                         regions: Sequence[str] = ("Americas", "Europe")) -> DataFrame:
    """Sales per month and product category, one amount column per customer region."""
    t = Tables.of(spark, source)
    spans = [month_bounds(year, m) for m in sorted(set(months))]
    in_months = reduce(lambda a, b: a | b, [in_range(F.col("time_id"), lo, hi) for lo, hi in spans])
    products = (t.dimension("products").select("prod_id", "prod_category"))
    per_customer = (t.sales_fact.where(in_months).select("prod_id", "cust_id", "time_id", "amount_sold")
                    .join(products, "prod_id")
                    .groupBy("cust_id", month_label(F.col("time_id")).alias("calendar_month"), "prod_category")
                    .agg(F.sum("amount_sold").alias("amount")))
    rows = per_customer.join(_customer_regions(t, list(regions)), "cust_id")
    columns = [F.coalesce(F.sum(F.when(F.col("country_region") == r, F.col("amount"))), F.lit(0))
               .cast(DEC28).alias(region_column(r)) for r in regions]
    return rows.groupBy("calendar_month", "prod_category").agg(*columns).orderBy("calendar_month", "prod_category")


MONTHLY_REGION_PIVOT_SQL = """
SELECT strftime(s.time_id, '%Y-%m') AS calendar_month, p.prod_category,
  CAST(COALESCE(SUM(CASE WHEN co.country_region = 'Americas' THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS americas_sales,
  CAST(COALESCE(SUM(CASE WHEN co.country_region = 'Europe' THEN s.amount_sold END), 0) AS DECIMAL(28,2)) AS europe_sales
FROM sales_fact s JOIN products p ON p.prod_id = s.prod_id JOIN customers cu ON cu.cust_id = s.cust_id
JOIN countries co ON co.country_id = cu.country_id
WHERE year(s.time_id) = 2000 AND month(s.time_id) IN (1, 2, 3) AND co.country_region IN ('Americas', 'Europe')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------
def channel_share_change(spark: SparkSession, source, first_year: int = 1999, last_year: int = 2001,
                         regions: Sequence[str] = ("Asia", "Americas", "Europe")) -> DataFrame:
    """Each channel's share of its region's yearly sales, the previous share and the change.

    One earlier year is read so the first reported year has a previous share; years without
    rows are stepped over, not filled.
    """
    t = Tables.of(spark, source)
    lo, hi = dt.date(first_year - 1, 1, 1), dt.date(last_year + 1, 1, 1)
    per_customer = (t.sales_fact.where(in_range(F.col("time_id"), lo, hi))
                    .groupBy("cust_id", "channel_id", F.year("time_id").alias("calendar_year"))
                    .agg(F.sum("amount_sold").alias("amount")))
    grouped = (per_customer.join(_customer_regions(t, list(regions)), "cust_id")
               .join((t.dimension("channels").select("channel_id", "channel_desc")), "channel_id")
               .groupBy("country_region", "calendar_year", "channel_id", "channel_desc")
               .agg(F.sum("amount").alias("amount_sold")))
    total = F.sum("amount_sold").over(Window.partitionBy("country_region", "calendar_year"))
    shares = grouped.withColumn("pct_by_channel", round_ratio(F.col("amount_sold"), total, 2, times=100))
    prev = F.lag("pct_by_channel").over(Window.partitionBy("country_region", "channel_id").orderBy("calendar_year"))
    return (shares.withColumn("pct_previous", prev)
            .where(F.col("calendar_year").between(first_year, last_year))
            .select("country_region", "calendar_year", "channel_desc",
                    F.col("amount_sold").cast(DEC28).alias("amount_sold"),
                    F.col("pct_by_channel").cast("decimal(6,2)").alias("pct_by_channel"),
                    F.col("pct_previous").cast("decimal(6,2)").alias("pct_previous"),
                    (F.col("pct_by_channel") - F.col("pct_previous")).cast("decimal(6,2)").alias("pct_diff"))
            .orderBy("country_region", "calendar_year", "channel_desc"))


CHANNEL_SHARE_CHANGE_SQL = """
WITH g AS (
  SELECT co.country_region, CAST(year(s.time_id) AS INTEGER) AS calendar_year, s.channel_id, ch.channel_desc,
         SUM(s.amount_sold) AS amount_sold
  FROM sales_fact s JOIN customers cu ON cu.cust_id = s.cust_id JOIN countries co ON co.country_id = cu.country_id
  JOIN channels ch ON ch.channel_id = s.channel_id
  WHERE year(s.time_id) BETWEEN 1998 AND 2001 AND co.country_region IN ('Asia', 'Americas', 'Europe')
  GROUP BY 1, 2, 3, 4),
p AS (SELECT *, CAST(((2 * CAST(amount_sold * 100 AS HUGEINT) * 10000
                      + CAST(SUM(amount_sold) OVER (PARTITION BY country_region, calendar_year) * 100 AS HUGEINT))
                     // (2 * CAST(SUM(amount_sold) OVER (PARTITION BY country_region, calendar_year) * 100 AS HUGEINT)))
                     * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(6,2)) AS pct_by_channel FROM g),
l AS (SELECT *, LAG(pct_by_channel) OVER (PARTITION BY country_region, channel_id ORDER BY calendar_year) AS pct_previous FROM p)
SELECT country_region, calendar_year, channel_desc, CAST(amount_sold AS DECIMAL(28,2)) AS amount_sold,
       pct_by_channel, pct_previous, CAST(pct_by_channel - pct_previous AS DECIMAL(6,2)) AS pct_diff
FROM l WHERE calendar_year BETWEEN 1999 AND 2001
"""


# ---------------------------------------------------------------------------------------
def _daily_sales(t: Tables, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    facts = t.sales_fact.select("time_id", "amount_sold")
    if lo is not None:
        facts = facts.where(in_range(F.col("time_id"), lo, hi))
    return daily_totals(facts, "time_id", "amount_sold", "sales")


def weekly_centered_sales(spark: SparkSession, source, year: int = 1999,
                          weeks: Sequence[int] = (49, 50, 51)) -> DataFrame:
    """Daily sales of chosen ISO weeks with a weekly running total and a centred average.

    The average spans neighbouring dates with sales: Monday two before and one after, Friday
    one before and two after, other days one each way; it crosses week boundaries within the
    year.  One row per day of the year feeds the unpartitioned window, never fact rows.
    """
    t = Tables.of(spark, source)
    lo, hi = year_bounds(year)
    daily = _daily_sales(t, lo, hi)
    by_date = Window.orderBy("time_id")

    def mean_over(before: int, after: int):
        frame = by_date.rowsBetween(-before, after)
        return mean_exact(F.sum("sales").over(frame), F.count("sales").over(frame))

    dow = iso_day_number(F.col("time_id"))
    centred = F.when(dow == 1, mean_over(2, 1)).when(dow == 5, mean_over(1, 2)).otherwise(mean_over(1, 1))
    week_start = F.date_sub(F.col("time_id"), F.weekday(F.col("time_id")))
    running = F.sum("sales").over(Window.partitionBy(week_start).orderBy("time_id")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return (daily.select("time_id", "sales", centred.alias("centered_3_day_avg"), running.alias("cum_sum"))
            .withColumn("calendar_week_number", F.weekofyear("time_id"))
            .where(F.col("calendar_week_number").isin([int(w) for w in weeks]))
            .select("calendar_week_number", "time_id", day_name(F.col("time_id"), 9).alias("day_name"),
                    F.col("sales").cast(DEC28).alias("sales"), F.col("cum_sum").cast(DEC28).alias("cum_sum"),
                    F.col("centered_3_day_avg").cast(DEC28).alias("centered_3_day_avg"))
            .orderBy("time_id"))


def daily_moving_average(spark: SparkSession, source) -> DataFrame:
    """Daily sales with the mean of the previous, current and next date that has sales."""
    t = Tables.of(spark, source)
    frame = Window.orderBy("time_id").rowsBetween(-1, 1)
    return (_daily_sales(t)
            .select("time_id", F.col("sales").cast(DEC28).alias("sales"),
                    mean_exact(F.sum("sales").over(frame), F.count("sales").over(frame))
                    .cast(DEC28).alias("avg_sales_rows"))
            .orderBy("time_id"))


DAILY_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT time_id, SUM(amount_sold) AS sales FROM sales_fact GROUP BY 1)
SELECT time_id, CAST(sales AS DECIMAL(28,2)) AS sales,
  CAST(ROUND(AVG(sales) OVER (ORDER BY time_id ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING), 2) AS DECIMAL(28,2)) AS avg_sales_rows
FROM d
"""


def daily_trailing_week(spark: SparkSession, source) -> DataFrame:
    """Daily sales with the sum over the seven calendar days ending that day."""
    t = Tables.of(spark, source)
    frame = Window.orderBy(F.unix_date("time_id")).rangeBetween(-6, 0)
    return (_daily_sales(t)
            .select("time_id", F.col("sales").cast(DEC28).alias("sales"),
                    F.sum("sales").over(frame).cast(DEC28).alias("sales_7_day_sum"))
            .orderBy("time_id"))


DAILY_TRAILING_WEEK_SQL = """
WITH d AS (SELECT time_id, SUM(amount_sold) AS sales FROM sales_fact GROUP BY 1)
SELECT time_id, CAST(sales AS DECIMAL(28,2)) AS sales,
  CAST(SUM(sales) OVER (ORDER BY time_id RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS sales_7_day_sum
FROM d
"""


def sale_three_date_sum(spark: SparkSession, source) -> DataFrame:
    """Every sale line with the total of its date and the two previous dates that have sales."""
    t = Tables.of(spark, source)
    lines = t.sales_fact.select("time_id", "amount_sold")
    return (groups_frame_sum(lines, "time_id", "amount_sold", 2, "three_day_group_sum")
            .select("time_id", "amount_sold", F.col("three_day_group_sum").cast(DEC28).alias("three_day_group_sum")))


SALE_THREE_DATE_SUM_SQL = """
SELECT time_id, amount_sold,
  CAST(SUM(amount_sold) OVER (ORDER BY time_id GROUPS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS three_day_group_sum
FROM sales_fact
"""


# ---------------------------------------------------------------------------------------
def channel_region_share(spark: SparkSession, source) -> DataFrame:
    """Quantity sold per channel and customer region, with its share of the channel, as text."""
    t = Tables.of(spark, source)
    per_customer = (t.sales_fact.groupBy("channel_id", "cust_id").agg(F.sum("quantity_sold").alias("qty"))
                    .join((t.dimension("channels").select("channel_id", "channel_desc")), "channel_id"))
    grouped = (per_customer.join(_customer_regions(t), "cust_id")
               .groupBy("channel_desc", "country_region").agg(F.sum("qty").alias("qty")))
    total = F.sum("qty").over(Window.partitionBy("channel_desc"))
    return (grouped.select("channel_desc", "country_region", "qty",
                           grouped_decimals(F.col("qty")).alias("sales"),
                           pct_text(F.col("qty"), total, 2, num_scale=0, den_scale=0).alias("sales_pct"))
            .orderBy(F.col("qty").desc(), "channel_desc", "country_region").drop("qty"))


CHANNEL_REGION_SHARE_SQL = """
WITH g AS (
  SELECT ch.channel_desc, co.country_region, SUM(s.quantity_sold) AS qty
  FROM sales_fact s JOIN channels ch ON ch.channel_id = s.channel_id JOIN customers cu ON cu.cust_id = s.cust_id
  JOIN countries co ON co.country_id = cu.country_id GROUP BY 1, 2)
SELECT channel_desc, country_region,
  format('{:,.2f}', CAST(qty AS DOUBLE)) AS sales,
  CAST(((2 * CAST(qty AS HUGEINT) * 10000 + SUM(qty) OVER (PARTITION BY channel_desc))
        // (2 * SUM(qty) OVER (PARTITION BY channel_desc))) * CAST(0.01 AS DECIMAL(3,2)) AS VARCHAR) || '%' AS sales_pct
FROM g
"""


# ---------------------------------------------------------------------------------------
def consistent_growth(spark: SparkSession, source, first_year: int = 1999, last_year: int = 2001) -> DataFrame:
    """Subcategories whose yearly sales rose strictly in every year of the range.

    The year before the range is the base, so every year from first-1 to last must have sales.
    """
    t = Tables.of(spark, source)
    lo, hi = dt.date(first_year - 1, 1, 1), dt.date(last_year + 1, 1, 1)
    products = (t.dimension("products").where(F.col("prod_subcategory").isNotNull())
                           .select("prod_id", "prod_subcategory"))
    yearly = (t.sales_fact.where(in_range(F.col("time_id"), lo, hi))
              .groupBy("prod_id", F.year("time_id").alias("y")).agg(F.sum("amount_sold").alias("a"))
              .join(products, "prod_id")
              .groupBy("prod_subcategory", "y").agg(F.sum("a").alias("total"))
              .where(F.col("total").isNotNull()))
    prev = F.lag("total").over(Window.partitionBy("prod_subcategory").orderBy("y"))
    span = last_year - first_year + 1
    return (yearly.withColumn("prev", prev)
            .groupBy("prod_subcategory")
            .agg(F.count(F.lit(1)).alias("years"), F.count_if(F.col("total") > F.col("prev")).alias("rises"))
            .where((F.col("years") == span + 1) & (F.col("rises") == span))
            .select("prod_subcategory").orderBy("prod_subcategory"))


CONSISTENT_GROWTH_SQL = """
WITH y AS (
  SELECT p.prod_subcategory, year(s.time_id) AS y, SUM(s.amount_sold) AS total
  FROM sales_fact s JOIN products p ON p.prod_id = s.prod_id
  WHERE p.prod_subcategory IS NOT NULL AND year(s.time_id) BETWEEN 1998 AND 2001 GROUP BY 1, 2),
l AS (SELECT *, LAG(total) OVER (PARTITION BY prod_subcategory ORDER BY y) AS prev FROM y WHERE total IS NOT NULL)
SELECT prod_subcategory FROM l GROUP BY 1
HAVING COUNT(*) = 4 AND COUNT(*) FILTER (WHERE total > prev) = 3
"""


# ---------------------------------------------------------------------------------------
def quarter_vs_first_quarter(spark: SparkSession, source, years: Sequence[int] = (1999, 2000),
                             categories: Sequence[str] = ("Computing", "Audio", "Storage"),
                             channels: Sequence[str] = ("Reseller", "Web")) -> DataFrame:
    """Quarterly sales per category, % change from the first quarter present, running total."""
    t = Tables.of(spark, source)
    products = (t.dimension("products").where(F.col("prod_category").isin(list(categories)))
                           .select("prod_id", "prod_category"))
    chosen = (t.dimension("channels").where(F.col("channel_desc").isin(list(channels))).select("channel_id"))
    grouped = (t.sales_fact.where(in_years(F.col("time_id"), years))
               .select("prod_id", "channel_id", "time_id", "amount_sold")
               .join(chosen, "channel_id", "left_semi").join(products, "prod_id")
               .groupBy(F.year("time_id").alias("calendar_year"), F.quarter("time_id").alias("qn"), "prod_category")
               .agg(F.sum("amount_sold").alias("sales")))
    w = Window.partitionBy("calendar_year", "prod_category").orderBy("qn")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    base = F.first_value(F.col("sales")).over(running)
    diff = F.when(F.col("qn") == 1, F.lit("N/A")).otherwise(pct_text(F.col("sales") - base, base, 2))
    return (grouped.select("calendar_year", F.concat(F.lit("Q"), F.col("qn").cast("string")).alias("calendar_quarter_desc"),
                           "prod_category", fixed_decimals(F.col("sales")).alias("sales"), diff.alias("diff_percent"),
                           fixed_decimals(F.sum("sales").over(running)).alias("cum_sum"), "qn")
            .orderBy("calendar_year", "qn", "prod_category").drop("qn"))


QUARTER_VS_FIRST_QUARTER_SQL = """
WITH g AS (
  SELECT CAST(year(s.time_id) AS INTEGER) AS calendar_year, quarter(s.time_id) AS qn, p.prod_category,
         SUM(s.amount_sold) AS sales
  FROM sales_fact s JOIN products p ON p.prod_id = s.prod_id JOIN channels ch ON ch.channel_id = s.channel_id
  WHERE year(s.time_id) IN (1999, 2000) AND p.prod_category IN ('Computing', 'Audio', 'Storage')
    AND ch.channel_desc IN ('Reseller', 'Web')
  GROUP BY 1, 2, 3),
w AS (SELECT *, FIRST_VALUE(sales) OVER (PARTITION BY calendar_year, prod_category ORDER BY qn) AS base,
             SUM(sales) OVER (PARTITION BY calendar_year, prod_category ORDER BY qn ROWS UNBOUNDED PRECEDING) AS cum
      FROM g)
SELECT calendar_year, 'Q' || qn AS calendar_quarter_desc, prod_category, CAST(CAST(sales AS DECIMAL(28,2)) AS VARCHAR) AS sales,
  CASE WHEN qn = 1 THEN 'N/A' ELSE
    CAST((CASE WHEN sales >= base THEN 1 ELSE -1 END)
         * ((2 * abs(CAST((sales - base) * 100 AS HUGEINT)) * 10000 + abs(CAST(base * 100 AS HUGEINT)))
            // (2 * abs(CAST(base * 100 AS HUGEINT)))) * CAST(0.01 AS DECIMAL(3,2)) AS VARCHAR) || '%' END AS diff_percent,
  CAST(CAST(cum AS DECIMAL(28,2)) AS VARCHAR) AS cum_sum
FROM w
"""


# ---------------------------------------------------------------------------------------
def calendar_dimension(spark: SparkSession, source) -> DataFrame:
    """The calendar of the sales star: one row per date that has sales."""
    t = Tables.of(spark, source)
    d = F.col("time_id")
    return (t.sales_fact.select("time_id").distinct()
            .select("time_id", F.year(d).alias("calendar_year"), quarter_label(d).alias("calendar_quarter_desc"),
                    month_label(d).alias("calendar_month"), F.weekofyear(d).alias("calendar_week_number"),
                    iso_day_number(d).alias("day_number_in_week"), day_name(d).alias("day_name")))


CALENDAR_DIMENSION_SQL = """
SELECT DISTINCT time_id, CAST(year(time_id) AS INTEGER) AS calendar_year, 'Q' || quarter(time_id) AS calendar_quarter_desc,
  strftime(time_id, '%Y-%m') AS calendar_month, CAST(weekofyear(time_id) AS INTEGER) AS calendar_week_number,
  CAST(isodow(time_id) AS INTEGER) AS day_number_in_week, dayname(time_id) AS day_name
FROM sales_fact
"""


def write_calendar_dimension(spark: SparkSession, source, store=None, table: str = "times") -> DataFrame:
    """Write the calendar as a table clustered by time_id (files hold disjoint date ranges)."""
    if store is None:
        store = TableStore(spark, scratch_folder(spark, "calendar_dimension"))
    calendar = calendar_dimension(spark, source)
    store.overwrite(table, calendar.repartitionByRange(
        max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8), "time_id").sortWithinPartitions("time_id"))
    return store.read(table)


def approx_distinct_customers(spark: SparkSession, source, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per channel and year (HyperLogLog++ sketches).

    Each task builds a fixed-size sketch per group, so cost does not grow with the number of
    distinct customers and the big wholesale account weighs nothing extra.  With the default
    1% relative standard error every estimate lies well within 5% of the exact count.
    """
    t = Tables.of(spark, source)
    return (t.sales_fact.select("channel_id", "cust_id", "time_id")
            .join((t.dimension("channels").select("channel_id", "channel_desc")), "channel_id")
            .groupBy("channel_desc", F.year("time_id").alias("sales_year"))
            .agg(F.approx_count_distinct("cust_id", relative_error).cast("bigint").alias("distinct_customers")))


def days_without_sales(spark: SparkSession, source) -> DataFrame:
    """Calendar days between the first and the last sale on which nothing was sold, with the length of the gap they are in.

    The days are generated, at most 366 per year, and only the distinct dates of the sale lines meet them.
    """
    sold = Tables.of(spark, source).sales_fact.select("time_id").distinct()
    first, last = sold.agg(F.min("time_id"), F.max("time_id")).first()
    days = integer_series(spark, 0, (last - first).days if first else -1).select(F.date_add(F.lit(first).cast("date"), F.col("n").cast("int")).alias("day"))
    missing = days.join(sold, F.col("day") == F.col("time_id"), "left_anti")
    # days of one gap have the same distance to their place among the missing ones
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return missing.withColumn("_run", run).select("day", F.count(F.lit(1)).over(Window.partitionBy("_run")).alias("gap_days"))


DAYS_WITHOUT_SALES_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(MIN(time_id), MAX(time_id), INTERVAL 1 DAY)) AS DATE) AS day FROM sales_fact),
m AS (SELECT day, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS run FROM d WHERE day NOT IN (SELECT time_id FROM sales_fact WHERE time_id IS NOT NULL))
SELECT day, COUNT(*) OVER (PARTITION BY run) AS gap_days FROM m
"""
