"""Hand-worked cases for customer, stock, search and forecast reports (all names and rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwindow.operators.sequences import previous_in_key
from shopwindow.plans import customers, forecast, text
from shopwindow.sources.tables import Tables, read_table
from tests.builders import frame, money, ts


def _customer(cid, name="Ann Lee", email=None, country=None):
    first, last = name.rsplit(" ", 1)
    return {"cust_id": cid, "cust_first_name": first, "cust_last_name": last, "country_id": country, "cust_email": email,
            "last_update": ts("2020-01-01 00:00:00")}


def test_accounts_are_grouped_through_chains(spark):
    rows = [_customer(9, "A B", "x@example.com"), _customer(4, "C D", " X@Example.com ", 1), _customer(7, "c  d ", "y@example.com", 1),
            _customer(2, "E F", "Y@example.com"), _customer(5, "C D", "", 2), _customer(6, "C D", "  ", None), _customer(8, "C D")]
    out = customers.customer_duplicate_groups(spark, {"customers": frame(spark, "customers", rows)}).collect()
    assert {tuple(r) for r in out} == {(c, 2, 4) for c in (2, 4, 7, 9)}


def test_scores_share_ties_and_start_at_one(spark):
    day = dt.date(2000, 1, 1)
    rows = [{"prod_id": 1, "cust_id": c, "channel_id": 1, "time_id": day, "quantity_sold": 1, "amount_sold": a and money(a)}
            for c, a in [(1, 1), (2, 1), (3, None), (4, 5), (5, 5), (6, 9), (6, 9)]]
    out = {r.cust_id: r for r in customers.customer_value_scores(spark, {"sales_fact": frame(spark, "sales_fact", rows)}).collect()}
    # lower values than each: 1, 1, 0, 3, 3, 5 of six
    assert [out[c].amount_score for c in range(1, 7)] == [1, 1, 1, 3, 3, 5]
    assert {(r.recency_score, r.frequency_score) for r in out.values()} == {(1, 1)}
    assert customers.customer_value_scores(spark, {"sales_fact": frame(spark, "sales_fact", [])}).count() == 0


@pytest.mark.parametrize("payer, found", [
    ("ann lee", {(1, 0), (2, 0)}),    # other case: both namesakes, and not the near name
    ("Ann Lex", {(1, 1), (2, 1)}),    # one character replaced
    ("Anne Lee", {(1, 1), (2, 1)}),   # inserted
    ("nn Lee", {(1, 1), (2, 1)}),     # deleted
    ("Zoë  Ng", set()),               # two characters away from everybody
    ("Zoé Im", {(4, 1)}),             # an accented letter is one character
    ("Ann Lee", set()),               # a customer exactly as stored
    ("", set()), (None, set())])
def test_payers_who_were_probably_meant(spark, payer, found):
    people = [_customer(1, "Ann Lee"), _customer(2, "ANN Lee"), _customer(3, "Ann Leigh"), _customer(4, "Zoe Im")]
    intake = frame(spark, "payment_intake", 2 * [{"intake_id": 1, "payer_name": payer, "received_at": ts("2020-01-01 00:00:00")}])
    out = customers.payer_match_candidates(spark, {"customers": frame(spark, "customers", people), "payment_intake": intake}).collect()
    assert sorted((r.cust_id, r.edits) for r in out) == sorted(found)


def test_earlier_maximum_crosses_pieces(spark):
    rows = [(k, n, (n * 37) % 101) for k in (1, 2, 2, 3) for n in range(60)]
    out = previous_in_key(spark.createDataFrame(rows, "k int, n int, v int"), "k", "n", "before", partitions=9, value="v").collect()
    best: dict[int, int] = {}
    expected = []
    for k, n, v in sorted(rows):
        expected.append((k, n, v, best.get(k)))
        best[k] = max(v, best.get(k, v))
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def _rental(rid, copy, out, back, customer=1):
    return {"rental_id": rid, "rental_date": ts(out), "inventory_id": copy, "customer_id": customer,
            "return_date": back and ts(back), "staff_id": 1, "last_update": ts(back or out)}


def _copies(spark, *films):
    return frame(spark, "inventory", [{"inventory_id": i, "film_id": f, "store_id": 1, "last_update": ts("2015-01-01 00:00:00")}
                                      for i, f in enumerate(films, 1)])


def test_search_ignores_case_order_and_punctuation(spark, sf01):
    a, b = (text.film_search(spark, sf01, [s]).drop("search").collect() for s in ("Frozen, RIVER and engine", "engine river? FROZEN"))
    assert a == b and a
    with pytest.raises(ValueError):
        text.film_search(spark, {}, [])
    assert text.film_search(spark, sf01, [None, "", "the"]).count() == 0


def test_forecast_sees_no_later_sales_and_beats_last_year(spark, sf01):
    t = Tables.of(spark, sf01)
    rows = forecast.subcategory_sales_forecast(spark, t, 2001).toPandas().set_index(["prod_subcategory", "month"])
    before = forecast.subcategory_sales_forecast(spark, {"products": t.products, "sales_fact": t.sales_fact.where("time_id < '2001-01-01'")}, 2001)
    blind = before.toPandas().set_index(["prod_subcategory", "month"])
    assert (rows["forecast"] - blind["forecast"]).abs().max() < 1e-6 and (blind["actual"] == 0).all()
    assert (rows["forecast"] >= 0).all() and (rows.groupby(level=0).size() == 12).all()
    sold = read_table(spark, sf01, "sales_fact").join(t.products, "prod_id").where("year(time_id) = 2000").groupBy(
        "prod_subcategory", F.add_months(F.trunc("time_id", "month"), 12).alias("month")).agg(F.sum("amount_sold").alias("s")).toPandas()
    last_year = sold.set_index(["prod_subcategory", "month"])["s"].astype(float).reindex(rows.index).fillna(0)
    actual = rows["actual"].astype(float)
    assert (rows["forecast"] - actual).abs().sum() < (last_year - actual).abs().sum()
