"""Reports without an SQL form, checked on the whole sf0.01 tables against independent answers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd

from shopwindow.plans import sales


def test_approximate_distinct_customers_within_error(spark, sf01):
    """HyperLogLog++ at 1% relative standard error against exact counts: within 5% everywhere."""
    got = {(r.channel_desc, r.sales_year): r.distinct_customers
           for r in sales.approx_distinct_customers(spark, sf01).collect()}
    con = duckdb.connect()
    exact = {(c, y): n for c, y, n in con.execute(f"""
        SELECT c.channel_desc, year(s.time_id), COUNT(DISTINCT s.cust_id)
        FROM read_parquet('{sf01}/sales_fact.parquet') s
        JOIN read_parquet('{sf01}/channels.parquet') c ON c.channel_id = s.channel_id
        GROUP BY 1, 2""").fetchall()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n), (key, got[key], n)


def _round2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_weekly_centred_sales_equals_a_direct_computation(spark, sf01):
    year, weeks = 1999, (49, 50, 51)
    facts = pd.read_parquet(f"{sf01}/sales_fact.parquet", columns=["time_id", "amount_sold"])
    facts["time_id"] = pd.to_datetime(facts["time_id"]).dt.date
    facts = facts[[d.year == year for d in facts["time_id"]]]
    daily: dict[dt.date, Decimal | None] = {}
    for day, amount in zip(facts["time_id"], facts["amount_sold"]):
        if amount is None or (isinstance(amount, float) and pd.isna(amount)):
            daily.setdefault(day, None)
        else:
            daily[day] = (daily.get(day) or Decimal(0)) + Decimal(amount)
    days = sorted(daily)
    week_totals: dict[dt.date, Decimal] = defaultdict(Decimal)
    want = []
    for i, day in enumerate(days):
        before, after = {0: (2, 1), 4: (1, 2)}.get(day.weekday(), (1, 1))
        window = [daily[d] for d in days[max(0, i - before): i + after + 1] if daily[d] is not None]
        centred = _round2(sum(window) / len(window)) if window else None
        monday = day - dt.timedelta(days=day.weekday())
        if daily[day] is not None:
            week_totals[monday] += daily[day]
        running = week_totals.get(monday)
        if day.isocalendar()[1] in weeks:
            want.append((day.isocalendar()[1], day, day.strftime("%A").ljust(9), daily[day], running, centred))
    got = [(r.calendar_week_number, r.time_id, r.day_name, r.sales, r.cum_sum, r.centered_3_day_avg)
           for r in sales.weekly_centered_sales(spark, sf01, year, weeks).collect()]
    assert len(want) > 0
    assert got == want
