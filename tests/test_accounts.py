"""Customers' accounts against SQL over whole tables, and against row-by-row computations with one large customer."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from functools import partial

import pytest

from shopwindow.operators.sequences import running
from shopwindow.plans import accounts, rental
from tests.builders import frame, money, ts
from tests.helpers import assert_matches_sql

REPORTS = {
    "customer_ledger": (partial(accounts.customer_ledger, as_of="2021-01-01 00:00:00"), accounts.CUSTOMER_LEDGER_SQL),
    "payment_allocation": (accounts.payment_allocation, accounts.PAYMENT_ALLOCATION_SQL),
    "payment_trailing_spend": (accounts.payment_trailing_spend, accounts.PAYMENT_TRAILING_SPEND_SQL),
    "unlinked_payment_matches": (accounts.unlinked_payment_matches, accounts.UNLINKED_PAYMENT_MATCHES_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, scale):
    report, sql = REPORTS[name]
    root = request.getfixturevalue(scale)
    assert assert_matches_sql(report(spark, root), root, sql) > 0


def test_last_balance_is_what_the_customer_owes(spark, sf01):
    as_of = "2018-01-01 00:00:00"
    last = {}
    for r in sorted(accounts.customer_ledger(spark, sf01, as_of).collect(),
                    key=lambda r: (r.customer_id, r.entry_time, accounts.ENTRY_KINDS.index(r.kind), r.source_id)):
        last[r.customer_id] = r.balance
    owed = {r.customer_id: r.balance for r in rental.customer_balance(spark, sf01, as_of=as_of).collect()}
    assert all(owed[c] == b for c, b in last.items() if c in owed)
    assert all(b == 0 for c, b in owed.items() if c not in last)


def test_running_equals_a_plain_loop_with_one_large_key(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 1, 2, 3]), rng.randrange(40), rng.randrange(-5, 9), rng.choice([None, None, "a", "b"]), i) for i in range(400)]
    rows = [(k, at, n, v and f"{v}{at:02d}", i) for k, at, n, v, i in rows]
    got = running(spark.createDataFrame(rows, "k long, at long, n long, v string, i long"), "k", ["at", "i"],
                  totals={"total": "n"}, latest={"seen": "v"}, partitions=6)
    total, seen, want = defaultdict(int), {}, {}
    for k, at, n, v, i in sorted(rows, key=lambda r: (r[1], r[4])):
        total[k] += n
        seen[k] = v or seen.get(k)
        want[i] = (total[k], seen[k])
    assert {r.i: (r.total, r.seen) for r in got.collect()} == want


def _large_customer(spark):
    """Invented rentals and payments, over half of them by customer 1."""
    rng = random.Random(9)
    who = lambda: rng.choice([1, 1, 1, 2, 3])
    film = frame(spark, "film", [{"film_id": 1, "rental_rate": money("2.99"), "rental_duration": 3, "replacement_cost": money(20)}])
    copies = frame(spark, "inventory", [{"inventory_id": 1, "film_id": 1}])
    day = lambda: ts(f"2018-{rng.randrange(1, 13):02d}-{rng.randrange(1, 28):02d}")
    rentals = []
    for i in range(120):
        start, back = day(), day()
        rentals.append({"rental_id": i, "rental_date": start, "return_date": rng.choice([back, None]), "inventory_id": 1, "customer_id": who(),
                        "last_update": start})
    payments = [{"payment_id": i, "customer_id": who(), "amount": money(rng.choice([0, 1, "2.99", 30])), "payment_date": day()} for i in range(150)]
    return {"film": film, "inventory": copies, "rental": frame(spark, "rental", rentals), "payment": frame(spark, "payment", payments)}, rentals, payments


def test_allocation_equals_paying_one_by_one(spark):
    tables, rentals, payments = _large_customer(spark)
    queue = defaultdict(list)
    for r in sorted(rentals, key=lambda r: (r["rental_date"], r["rental_id"])):
        if r["return_date"] and r["return_date"] >= r["rental_date"]:
            days = (r["return_date"] - r["rental_date"]).days
            queue[r["customer_id"]].append([r["rental_id"], Decimal("2.99") + max(days - 3, 0) + (20 if days > 6 else 0)])
    want = set()
    for p in sorted(payments, key=lambda p: (p["payment_date"], p["payment_id"])):
        left, owed = p["amount"], queue[p["customer_id"]]
        while left and owed:
            part = min(left, owed[0][1])
            want.add((p["customer_id"], owed[0][0], p["payment_id"], part))
            left, owed[0][1] = left - part, owed[0][1] - part
            if not owed[0][1]:
                owed.pop(0)
        if left:
            want.add((p["customer_id"], None, p["payment_id"], left))
    want |= {(c, i, None, left) for c, owed in queue.items() for i, left in owed}
    got = [tuple(r) for r in accounts.payment_allocation(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_trailing_period_includes_both_ends(spark):
    at = ["2018-01-01 00:00:00", "2018-01-31 00:00:00", "2018-01-31 00:00:00", "2018-01-31 00:00:00.000001", "2018-03-02 00:00:00.000001"]
    payments = frame(spark, "payment", [{"payment_id": i, "customer_id": 1, "amount": money(10 ** i), "payment_date": ts(x)} for i, x in enumerate(at)])
    got = {r.payment_id: (r.trailing_payments, int(r.trailing_amount)) for r in accounts.payment_trailing_spend(spark, {"payment": payments}).collect()}
    assert got == {0: (1, 1), 1: (3, 111), 2: (3, 111), 3: (3, 1110), 4: (2, 11000)}


def test_matches_never_compare_every_pair(spark, sf01):
    plan = accounts.unlinked_payment_matches(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
