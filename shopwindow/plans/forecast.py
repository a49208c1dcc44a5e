"""Sales forecasts from earlier sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.sources.tables import Tables


def subcategory_sales_forecast(spark: SparkSession, source, year: int) -> DataFrame:
    """Each product subcategory's monthly sales of ``year``: as forecast from earlier years, and as sold.

    The year's total continues the subcategory's own trend: last year's sales plus the mean
    yearly change over the two years before (no change where those are unknown), and 0 at least.
    It is spread over the months as all earlier sales of all subcategories were, because one
    subcategory's own months vary mostly by chance.  Only subcategories sold before ``year`` are
    listed.
    """
    t = Tables.of(spark, source)
    start = dt.date(year, 1, 1)
    products = t.dimension("products").where("prod_subcategory is not null").select("prod_id", "prod_subcategory")
    monthly = (t.sales_fact.where(F.col("time_id") < F.lit(dt.date(year + 1, 1, 1)))
               .groupBy("prod_id", F.trunc("time_id", "month").alias("month")).agg(F.sum("amount_sold").alias("amount"))
               .join(products, "prod_id").groupBy("prod_subcategory", "month").agg(F.sum("amount").alias("amount")))
    past = monthly.where(F.col("month") < F.lit(start))

    def total(years_ago: int):
        return F.sum(F.when(F.year("month") == year - years_ago, F.col("amount"))).cast("double")

    last = F.coalesce(total(1), F.lit(0.0))
    levels = past.groupBy("prod_subcategory").agg(
        F.greatest(last + F.coalesce((last - total(3)) / 2, F.lit(0.0)), F.lit(0.0)).alias("level"))
    everything = past.agg(F.sum("amount").cast("double")).scalar()
    shares = past.groupBy(F.month("month").alias("number")).agg(F.sum("amount").cast("double").alias("sold")).select(
        "number", F.try_divide("sold", everything).alias("share"))
    months = F.sequence(F.lit(start), F.lit(dt.date(year, 12, 1)), F.make_ym_interval(months=F.lit(1)))
    return (levels.withColumn("month", F.explode(months)).withColumn("number", F.month("month"))
            .join(F.broadcast(shares), "number", "left")  # twelve rows
            .join(monthly, ["prod_subcategory", "month"], "left")
            .select("prod_subcategory", "month", (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("forecast"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("actual"))
            .orderBy("prod_subcategory", "month"))
