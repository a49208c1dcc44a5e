"""Buyer counts, cohorts and hierarchy totals against SQL, and the laws they keep."""

from __future__ import annotations

import datetime as dt

import pytest

from shopwindow.plans import buyers
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables
from tests.builders import frame
from tests.helpers import assert_matches_sql

REPORTS = {
    "distinct_buyers_by_period": (buyers.distinct_buyers_by_period, buyers.DISTINCT_BUYERS_BY_PERIOD_SQL),
    "customer_cohort_retention": (buyers.customer_cohort_retention, buyers.CUSTOMER_COHORT_RETENTION_SQL),
    "sales_hierarchy_totals": (buyers.sales_hierarchy_totals, buyers.SALES_HIERARCHY_TOTALS_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, scale):
    report, sql = REPORTS[name]
    root = request.getfixturevalue(scale)
    assert assert_matches_sql(report(spark, root), root, sql) > 0


def test_any_range_of_days_follows_from_the_stored_bitmaps(spark, sf01, scratch):
    store = TableStore(spark, scratch)
    buyers.distinct_buyers_by_period(spark, sf01, store)
    first, last = dt.date(1999, 3, 17), dt.date(1999, 8, 2)
    got = {r.channel_id: r.customers for r in buyers.buyers_between(store.read("buyer_bitmaps"), first, last).collect()}
    sales = Tables(spark, sf01).sales_fact.where(f"time_id >= '{first}' AND time_id < '{last}'")
    assert got == {r[0]: r[1] for r in sales.select("channel_id", "cust_id").distinct().groupBy("channel_id").count().collect()}


def test_ids_of_several_buckets_and_no_sales(spark):
    rows = [{"cust_id": c, "channel_id": 1, "prod_id": 1, "quantity_sold": 1, "time_id": dt.date(2000, 12, 31)} for c in (1, 32_768, 32_769, 10 ** 12, -4, 0, 1)]
    got = {(r.grain, r.channel_id): (r.period_start, r.customers) for r in buyers.distinct_buyers_by_period(spark, {"sales_fact": frame(spark, "sales_fact", rows)}).collect()}
    assert got["week", None] == (dt.date(2000, 12, 25), 6) and got["year", 1] == (dt.date(2000, 1, 1), 6)
    empty = {"sales_fact": frame(spark, "sales_fact", []), "products": frame(spark, "products", []), "customers": frame(spark, "customers", []),
             "countries": frame(spark, "countries", [])}
    assert [report(spark, empty).count() for report, _ in REPORTS.values()] == [0, 0, 0]


def test_hierarchy_totals_never_group_by_customer(spark, sf01):
    plan = buyers.sales_hierarchy_totals(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("cust_id" in line.split("functions=")[0] for line in grouped)
