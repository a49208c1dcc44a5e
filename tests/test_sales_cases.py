"""Hand-worked cases for the sales reports: ties, frames over gaps, growth, baselines, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shopwindow.functions.numeric import round_ratio
from shopwindow.operators.ranking import top_n_per_group
from shopwindow.plans import sales
from tests.builders import frame, sales_rows

GAPS = [(0, 10), (0, 20), (1, 5), (8, 7), (9, 1)]  # days 1, 1, 2, 9, 10 of a month


def _tables(spark, rows, **extra):
    tables = {"sales_fact": frame(spark, "sales_fact", rows)}
    tables.update(extra)
    return tables


def test_rank_and_dense_rank_cut(spark):
    df = spark.createDataFrame([(1, 100), (1, 100), (1, 90), (1, 80)], "g int, v int")
    dense = top_n_per_group(df, ["g"], [F.col("v").desc()], 2, "dense_rank")
    rank = top_n_per_group(df, ["g"], [F.col("v").desc()], 2, "rank")
    assert sorted(r.v for r in dense.collect()) == [90, 100, 100]
    assert sorted(r.v for r in rank.collect()) == [100, 100]


def test_rows_frame_steps_over_missing_days(spark):
    out = sales.daily_moving_average(spark, _tables(spark, sales_rows(GAPS))).collect()
    assert [r.avg_sales_rows for r in out] == [Decimal("17.50"), Decimal("14.00"), Decimal("4.33"), Decimal("4.00")]


def test_range_frame_covers_calendar_days(spark):
    out = sales.daily_trailing_week(spark, _tables(spark, sales_rows(GAPS))).collect()
    assert [r.sales_7_day_sum for r in out] == [Decimal(30), Decimal(35), Decimal(7), Decimal(8)]


def test_groups_frame_on_every_fact_row(spark):
    out = sales.sale_three_date_sum(spark, _tables(spark, sales_rows(GAPS))).orderBy("time_id").collect()
    assert sorted(int(r.three_day_group_sum) for r in out) == sorted([30, 30, 35, 42, 13])


def test_null_amounts_add_nothing(spark):
    rows = sales_rows([(0, 10), (0, None), (1, None)])
    out = {r.time_id.day: r for r in sales.daily_moving_average(spark, _tables(spark, rows)).collect()}
    assert out[1].sales == Decimal("10.00") and out[2].sales is None
    assert out[2].avg_sales_rows == Decimal("10.00")


def test_weekday_dependent_centred_average(spark):
    # nine days from Saturday 1999-12-04 with sales 1 to 9
    start = dt.date(1999, 12, 4)
    rows = sales_rows([(i, i + 1) for i in range(9)], start=start)
    out = {r.time_id: r for r in sales.weekly_centered_sales(spark, _tables(spark, rows), 1999, [48, 49]).collect()}
    assert out[dt.date(1999, 12, 6)].centered_3_day_avg == Decimal("2.50")   # Monday
    assert out[dt.date(1999, 12, 8)].centered_3_day_avg == Decimal("5.00")   # Wednesday
    assert out[dt.date(1999, 12, 10)].centered_3_day_avg == Decimal("7.50")  # Friday
    assert out[dt.date(1999, 12, 6)].day_name == "Monday   "
    assert out[dt.date(1999, 12, 7)].cum_sum == Decimal("7.00")              # Monday 3 + Tuesday 4


def test_growth_needs_every_year_and_strict_rises(spark):
    products = frame(spark, "products", [
        {"prod_id": 1, "prod_name": "a", "prod_category": "C", "prod_subcategory": "C A", "prod_list_price": Decimal(1)},
        {"prod_id": 2, "prod_name": "b", "prod_category": "C", "prod_subcategory": "C B", "prod_list_price": Decimal(1)},
        {"prod_id": 3, "prod_name": "c", "prod_category": "C", "prod_subcategory": "C C", "prod_list_price": Decimal(1)}])
    rows = []
    for prod, series in ((1, [1, 2, 3, 4, 5]), (2, [1, 2, 2, 3, 4]), (3, [None, 2, 3, 4, 5])):
        for i, amount in enumerate(series):
            if amount is not None:
                rows.append({"prod_id": prod, "cust_id": 1, "channel_id": 1, "time_id": dt.date(1997 + i, 6, 1),
                             "quantity_sold": 1, "amount_sold": Decimal(amount)})
    out = sales.consistent_growth(spark, _tables(spark, rows, products=products), 1998, 2001).collect()
    assert [r.prod_subcategory for r in out] == ["C A"]


def test_baseline_is_first_quarter_present(spark):
    products = frame(spark, "products", [{"prod_id": 1, "prod_name": "a", "prod_category": "Audio",
                                          "prod_subcategory": None, "prod_list_price": Decimal(1)}])
    channels = frame(spark, "channels", [{"channel_id": 1, "channel_desc": "Web"}])
    rows = [{"prod_id": 1, "cust_id": 1, "channel_id": 1, "time_id": dt.date(1999, 5, 1), "quantity_sold": 1,
             "amount_sold": Decimal(100)},
            {"prod_id": 1, "cust_id": 1, "channel_id": 1, "time_id": dt.date(1999, 8, 1), "quantity_sold": 1,
             "amount_sold": Decimal(150)}]
    out = sales.quarter_vs_first_quarter(spark, _tables(spark, rows, products=products, channels=channels)).collect()
    assert [(r.calendar_quarter_desc, r.diff_percent, r.cum_sum) for r in out] == [
        ("Q2", "0.00%", "100.00"), ("Q3", "50.00%", "250.00")]


def test_share_text_keeps_four_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("14084.51"))],
                               "a decimal(18,2), b decimal(18,2)")
    out = df.select(round_ratio(F.col("a"), F.col("b"), 4, times=100).cast("string").alias("p")).collect()
    assert [r.p for r in out] == ["33.3333", "0.0071"]
