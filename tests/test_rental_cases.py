"""Hand-worked cases for the rental reports (all names and rows are invented for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shopwindow.plans import rental
from tests.builders import frame, money, ts


def _film(film_id, year=2000, duration=3, rate="2.99", cost="20.00", title=None, category="Drama"):
    return {"film_id": film_id, "title": title or f"FILM {film_id}", "description": "x", "release_year": year,
            "language_name": "English", "category_name": category, "rental_duration": duration,
            "rental_rate": money(rate), "length": 90, "rating": "PG", "replacement_cost": money(cost),
            "last_update": ts("2020-01-01 00:00:00")}


def _customer(cid, first="Ann", last="Lee"):
    return {"cust_id": cid, "cust_first_name": first, "cust_last_name": last, "country_id": 1,
            "cust_email": None, "last_update": ts("2020-01-01 00:00:00")}


def test_career_gap_ties_and_single_films(spark):
    film = frame(spark, "film", [_film(1, 2000), _film(2, 2005), _film(3, 2001), _film(4, 2001), _film(5, 2006),
                                 _film(6, 2003)])
    credits = frame(spark, "film_actor", [
        {"actor_id": a, "film_id": f, "actor_first_name": n, "actor_last_name": "X"}
        for a, f, n in [(1, 1, "A"), (1, 2, "A"), (2, 3, "B"), (2, 4, "B"), (2, 5, "B"), (3, 6, "C"), (3, 6, "C")]])
    out = rental.longest_career_gap(spark, {"film": film, "film_actor": credits}).orderBy("actor_id").collect()
    assert [(r.actor_id, r.actor_name, r.biggest_diff) for r in out] == [(1, "A X", 5), (2, "B X", 5)]


def _rentals(spark, n, customer=1):
    return [{"rental_id": i, "rental_date": ts("2018-01-01 00:00:00"), "inventory_id": 1, "customer_id": customer,
             "return_date": ts("2018-01-02 00:00:00"), "staff_id": 1, "last_update": ts("2018-01-02 00:00:00")}
            for i in range(1, n + 1)]


def test_counts_are_not_multiplied_by_joining(spark):
    tables = {"customers": frame(spark, "customers", [_customer(1)]),
              "rental": frame(spark, "rental", _rentals(spark, 7)),
              "payment": frame(spark, "payment", [
                  {"payment_id": i, "customer_id": 1, "staff_id": 1, "rental_id": i, "amount": money(1),
                   "payment_date": ts("2018-01-01 00:00:00")} for i in range(1, 8)])}
    assert rental.active_customers(spark, tables, n=43).count() == 0
    row = rental.active_customers(spark, tables, n=7).first()
    assert (row.rental_count, row.payment_count) == (7, 7)
    joined = rental.active_customers(spark, tables, n=43, joined_counts=True).first()
    assert (joined.rental_count, joined.payment_count) == (49, 49)


def test_feed_versions_count_once(spark):
    rows = _rentals(spark, 1)
    opening = dict(rows[0], return_date=None, last_update=rows[0]["rental_date"])
    tables = {"customers": frame(spark, "customers", [_customer(1)]),
              "rental": frame(spark, "rental", rows + rows + [opening]),
              "payment": frame(spark, "payment", [])}
    assert rental.first_active_customer(spark, tables).count() == 0
    summary = rental.customer_activity_summary(spark, dict(tables, sales_fact=frame(spark, "sales_fact", []))).first()
    assert (summary.rentals, summary.open_rentals, summary.sales_amount) == (1, 0, Decimal("0.00"))


@pytest.mark.parametrize("returned, charged", [("2018-01-07 00:00:00", "0.00"), ("2018-01-07 00:00:01", "20.00")])
def test_replacement_fee_boundary(spark, returned, charged):
    tables = {"customers": frame(spark, "customers", [_customer(1)]),
              "film": frame(spark, "film", [_film(1, duration=3)]),
              "inventory": frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1, "store_id": 1,
                                                       "last_update": ts("2017-01-01 00:00:00")}]),
              "rental": frame(spark, "rental", [{"rental_id": 1, "rental_date": ts("2018-01-01 00:00:00"),
                                                 "inventory_id": 1, "customer_id": 1, "return_date": ts(returned),
                                                 "staff_id": 1, "last_update": ts(returned)}]),
              "payment": frame(spark, "payment", [])}
    out = rental.replacement_fees(spark, tables, as_of="2018-03-01 00:00:00").first()
    assert out.replacement_fees == Decimal(charged)
    balance = rental.customer_balance(spark, tables, as_of="2018-03-01 00:00:00").first().balance
    # rate 2.99, plus 3 whole late days (held 6 days against 3), plus any replacement
    assert balance == Decimal("2.99") + Decimal("3.00") + Decimal(charged)


def test_open_rental_fees_run_to_as_of(spark):
    tables = {"customers": frame(spark, "customers", [_customer(1), _customer(2)]),
              "film": frame(spark, "film", [_film(1, duration=3)]),
              "inventory": frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1, "store_id": 1,
                                                       "last_update": ts("2017-01-01 00:00:00")}]),
              "rental": frame(spark, "rental", [{"rental_id": 1, "rental_date": ts("2018-01-01 12:00:00"),
                                                 "inventory_id": 1, "customer_id": 1, "return_date": None,
                                                 "staff_id": 1, "last_update": ts("2018-01-01 12:00:00")}]),
              "payment": frame(spark, "payment", [{"payment_id": 1, "customer_id": 1, "staff_id": 1, "rental_id": 1,
                                                   "amount": money("1.00"), "payment_date": ts("2018-01-01 12:00:00")}])}
    out = {r.customer_id: r.balance for r in rental.customer_balance(spark, tables, as_of="2018-01-05 11:59:59").collect()}
    # held 3 days 23:59:59: no whole late day yet; not kept twice the duration
    assert out == {1: Decimal("1.99"), 2: Decimal("0.00")}


def test_returns_before_the_rental_cost_nothing(spark):
    tables = {"customers": frame(spark, "customers", [_customer(1)]), "film": frame(spark, "film", [_film(1, duration=3)]),
              "inventory": frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1, "store_id": 1}]),
              "rental": frame(spark, "rental", [{"rental_id": 1, "rental_date": ts("2018-01-05 00:00:00"), "inventory_id": 1, "customer_id": 1,
                                                 "return_date": ts("2018-01-04 23:59:59"), "last_update": ts("2018-01-05 00:00:00")}]),
              "payment": frame(spark, "payment", [])}
    assert rental.customer_balance(spark, tables, as_of="2018-03-01 00:00:00").first().balance == 0


def test_quarter_summary_without_payments(spark):
    tables = {"payment": frame(spark, "payment", [{"payment_id": 1, "customer_id": 1, "staff_id": 1, "rental_id": 1,
                                                   "amount": money(5), "payment_date": ts("2018-01-01 00:00:00")}])}
    assert tuple(rental.quarter_payment_summary(spark, tables, as_of="2019-05-01").first()) == (None, 0, None)
    assert tuple(rental.quarter_payment_summary(spark, tables, as_of="2018-03-31").first()) == (Decimal("5.00"), 1, 5.0)


def test_country_list_is_required(spark):
    for bad in (None, [], "Aravia"):
        with pytest.raises(ValueError):
            rental.top_films_by_country(spark, {}, countries=bad)


def test_open_rentals_numbering(spark, sf01):
    out = rental.open_rentals_by_title(spark, sf01, pattern="%").orderBy("row_num").collect()
    assert [r.row_num for r in out] == list(range(1, len(out) + 1))
    keys = [(r.rental_date, r.film_title) for r in out]
    assert all(a[0] > b[0] or (a[0] == b[0] and a[1] <= b[1]) for a, b in zip(keys, keys[1:]))


def test_stock_functions_partition_inventory(spark, sf01):
    inv = rental.Tables(spark, sf01).inventory.count()
    for film_id, store_id in [(None, None), (1, None), (None, 1)]:
        a = rental.film_in_stock(spark, sf01, film_id, store_id)
        b = rental.film_not_in_stock(spark, sf01, film_id, store_id)
        assert a.join(b, "inventory_id").count() == 0
        if film_id is None and store_id is None:
            assert a.count() + b.count() == inv


def test_dates_only_reach_scan_as_ranges(spark, sf01):
    plan = rental.top_staff_by_revenue(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in plan


def test_overdue_rentals_boundaries(spark):
    """Duration 3 days, as of 2018-01-10 00:00: due dates before, at and after the cutoff."""
    as_of = "2018-01-10 00:00:00"

    def rent(rid, rented, returned=None, updated=None, inventory=1):
        return {"rental_id": rid, "rental_date": ts(rented), "inventory_id": inventory, "customer_id": 1,
                "return_date": None if returned is None else ts(returned), "staff_id": 1,
                "last_update": ts(updated or rented)}

    rows = [
        rent(1, "2018-01-06 12:00:00"),                          # due 01-09 12:00: half a day late -> 0 whole days
        rent(2, "2018-01-07 00:00:00"),                          # due exactly at the cutoff: not overdue
        rent(3, "2018-01-04 00:00:00"),                          # 3 days late, 6 held: not over twice the duration
        rent(4, "2018-01-03 00:00:00"),                          # 7 held: replacement due
        rent(5, "2018-01-01 00:00:00", "2018-01-05 00:00:00"),   # returned (late) before the cutoff
        rent(6, "2018-01-01 00:00:00", "2018-01-12 00:00:00"),   # returned after the cutoff: still out then, 9 held
        rent(7, "2018-01-11 00:00:00"),                          # rented after the cutoff
        rent(8, "2018-01-01 00:00:00"),                          # opening version of a rental ...
        rent(8, "2018-01-01 00:00:00", "2018-01-02 00:00:00", "2018-01-02 00:00:00"),  # ... since returned
        rent(9, "2018-01-05 00:00:00", inventory=2),             # copy of a film with no inventory row
    ]
    tables = {"rental": frame(spark, "rental", rows + [rows[2]]),   # an exact copy of rental 3
              "inventory": frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1, "store_id": 7,
                                                       "last_update": ts("2018-01-01 00:00:00")}]),
              "film": frame(spark, "film", [_film(1, duration=3)]),
              "customers": frame(spark, "customers", [_customer(1)])}
    out = rental.overdue_rentals(spark, tables, as_of=as_of).collect()
    got = [(r.rental_id, r.days_overdue, r.late_fee, r.replacement_due) for r in out]
    assert got == [(6, 6, money(6), True), (4, 4, money(4), True), (3, 3, money(3), False), (1, 0, money(0), False)]
    assert {r.store_id for r in out} == {7}
    assert out[0].due_date == ts("2018-01-04 00:00:00")
    assert out[0].customer_name == "Ann Lee"


def test_category_store_share_quarters_and_rounding(spark):
    """Store 7, three categories; one payment lands a quarter after its rental."""
    def rent(rid, inventory, day, updated=None, returned=None):
        return {"rental_id": rid, "rental_date": ts(day), "inventory_id": inventory, "customer_id": 1,
                "return_date": None if returned is None else ts(returned), "staff_id": 1,
                "last_update": ts(updated or day)}

    def pay(pid, rid, amount, day):
        return {"payment_id": pid, "customer_id": 1, "staff_id": 1, "rental_id": rid, "amount": money(amount),
                "payment_date": ts(day)}

    films = [_film(1, category="Drama"), _film(2, category="Comedy"), _film(3, category=None)]
    inventory = [{"inventory_id": i, "film_id": i, "store_id": 7, "last_update": ts("2018-01-01 00:00:00")}
                 for i in (1, 2, 3)]
    rentals = [rent(1, 1, "2018-01-05 00:00:00"),
               rent(1, 1, "2018-01-05 00:00:00", "2018-01-07 00:00:00", "2018-01-07 00:00:00"),  # later version
               rent(2, 2, "2018-02-05 00:00:00"),
               rent(3, 3, "2018-03-30 00:00:00")]
    payments = [pay(1, 1, "1.00", "2018-01-07 00:00:00"),
                pay(2, 2, "2.00", "2018-02-06 00:00:00"),
                pay(3, 3, "0.50", "2018-04-02 00:00:00"),      # paid in the next quarter
                pay(4, 99, "9.00", "2018-01-09 00:00:00"),     # rental not in the feed: no store to credit
                pay(5, None, "4.00", "2018-01-09 00:00:00")]   # not for a rental
    tables = {"film": frame(spark, "film", films), "inventory": frame(spark, "inventory", inventory),
              "rental": frame(spark, "rental", rentals), "payment": frame(spark, "payment", payments)}
    out = rental.category_store_share(spark, tables).collect()
    got = {(r.quarter, r.category_name): (r.rentals, r.rental_pct, r.revenue, r.revenue_pct) for r in out}
    third = Decimal("33.33")
    assert got == {
        (1, "Comedy"): (1, third, money("2.00"), Decimal("66.67")),
        (1, "Drama"): (1, third, money("1.00"), third),
        (1, None): (1, third, money("0.00"), Decimal("0.00")),
        (2, None): (0, None, money("0.50"), Decimal("100.00")),
    }
    assert [(r.quarter, r.category_name) for r in out] == [(1, "Comedy"), (1, "Drama"), (1, None), (2, None)]


def test_store_quarter_comparison_year_on_year(spark):
    """Store 7: Q1 2017 -> Q1 2018 changes, a quarter with no year-earlier row, a zero earlier revenue."""
    def rent(rid, day):
        return {"rental_id": rid, "rental_date": ts(day), "inventory_id": 1, "customer_id": 1,
                "return_date": None, "staff_id": 1, "last_update": ts(day)}

    def pay(pid, rid, amount, day):
        return {"payment_id": pid, "customer_id": 1, "staff_id": 1, "rental_id": rid, "amount": money(amount),
                "payment_date": ts(day)}

    rentals = [rent(1, "2017-01-10 00:00:00"), rent(2, "2017-02-10 00:00:00"),
               rent(3, "2018-01-10 00:00:00"), rent(4, "2018-02-10 00:00:00"), rent(5, "2018-03-10 00:00:00"),
               rent(6, "2017-07-01 00:00:00"), rent(7, "2018-07-01 00:00:00"),
               rent(8, "2018-05-01 00:00:00")]
    payments = [pay(1, 1, "1.00", "2017-01-11 00:00:00"), pay(2, 2, "2.00", "2017-02-11 00:00:00"),
                pay(3, 3, "1.00", "2018-01-11 00:00:00"),
                pay(4, 6, "0.00", "2017-07-02 00:00:00"), pay(5, 7, "4.00", "2018-07-02 00:00:00")]
    tables = {"film": frame(spark, "film", [_film(1)]),
              "inventory": frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1, "store_id": 7,
                                                       "last_update": ts("2017-01-01 00:00:00")}]),
              "rental": frame(spark, "rental", rentals), "payment": frame(spark, "payment", payments)}
    out = {(r.year, r.quarter): r for r in rental.store_quarter_comparison(spark, tables).collect()}
    q1 = out[(2018, 1)]
    assert (q1.rentals, q1.rentals_prev_year, q1.rentals_change_pct) == (3, 2, Decimal("50.00"))
    assert (q1.revenue, q1.revenue_prev_year, q1.revenue_change_pct) == (money(1), money(3), Decimal("-66.67"))
    q2 = out[(2018, 2)]
    assert (q2.rentals_prev_year, q2.rentals_change_pct, q2.revenue_change_pct) == (None, None, None)
    q3 = out[(2018, 3)]
    assert (q3.rentals_change_pct, q3.revenue_prev_year, q3.revenue_change_pct) == (Decimal("0.00"), money(0), None)
    assert out[(2017, 1)].rentals_prev_year is None


def test_customer_rental_frequency(spark):
    """As of 2018-03-01: gaps telescope, one-rental customers have no gap, later rentals are ignored."""
    def rent(rid, customer, day, updated=None, returned=None):
        return {"rental_id": rid, "rental_date": ts(day), "inventory_id": 1, "customer_id": customer,
                "return_date": None if returned is None else ts(returned), "staff_id": 1,
                "last_update": ts(updated or day)}

    rows = [rent(1, 1, "2018-01-01 00:00:00"), rent(2, 1, "2018-01-04 00:00:00"),
            rent(3, 1, "2018-01-10 00:00:00"),
            rent(3, 1, "2018-01-10 00:00:00", "2018-01-11 00:00:00", "2018-01-11 00:00:00"),  # a later version
            rent(4, 1, "2018-03-02 00:00:00"),                                                # after the cutoff
            rent(5, 2, "2018-01-31 12:00:00"), rent(6, 2, "2018-02-01 12:00:00"),
            rent(7, 3, "2018-02-20 00:00:00")]
    tables = {"rental": frame(spark, "rental", rows),
              "customers": frame(spark, "customers", [_customer(1), _customer(2, "Bo", "Ray")])}
    out = {r.customer_id: r for r in rental.customer_rental_frequency(spark, tables, "2018-03-01 00:00:00").collect()}
    one, two, three = out[1], out[2], out[3]
    assert (one.rentals, one.active_months, one.rentals_per_active_month) == (3, 1, Decimal("3.00"))
    assert (one.mean_gap_days, one.days_since_last, one.lapsing) == (Decimal("4.50"), 50, True)
    assert (two.active_months, two.rentals_per_active_month, two.mean_gap_days) == (2, Decimal("1.00"), Decimal("1.00"))
    assert (two.days_since_last, two.lapsing, two.customer_name) == (27, True, "Bo Ray")
    assert (three.rentals, three.mean_gap_days, three.lapsing, three.days_since_last) == (1, None, None, 9)
    assert three.customer_name == ""


def test_include_empty_keeps_actors_and_years_without_matches(spark):
    film = frame(spark, "film", [_film(1, 2020), _film(2, 2010), _film(3, 2012, category=None)])
    credits = frame(spark, "film_actor", [
        {"actor_id": a, "film_id": f, "actor_first_name": n, "actor_last_name": "X"}
        for a, f, n in [(1, 1, "A"), (2, 2, "B")]])
    tables = {"film": film, "film_actor": credits}
    assert [(r.actor_id, r.number_of_movies) for r in rental.top_actors(spark, tables, 2015, 5).collect()] == [(1, 1)]
    assert [(r.actor_id, r.number_of_movies)
            for r in rental.top_actors(spark, tables, 2015, 5, include_empty=True).collect()] == [(1, 1), (2, 0)]
    years = [r.release_year for r in rental.category_counts_by_year(spark, {"film": film}, ["Drama"]).collect()]
    assert years == [2020, 2010]
    wide = rental.category_counts_by_year(spark, {"film": film}, ["Drama"], include_empty=True).collect()
    assert [(r.release_year, r.number_of_drama_movies) for r in wide] == [(2020, 1), (2012, 0), (2010, 1)]
