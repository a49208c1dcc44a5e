"""Planted rule violations are found (rows are invented for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F
from shopwindow.plans import quality
from tests.builders import frame, money, ts


def test_type_limits_count_code_points(spark):
    # a precomposed accent is one code point, a letter plus combining accent two
    precomposed, combining = "\u00e9", "e\u0301"
    customers = frame(spark, "customers", [
        {"cust_id": 1, "cust_first_name": precomposed * 50, "cust_last_name": "x", "last_update": ts("2020-01-01 00:00:00")},
        {"cust_id": 2, "cust_first_name": "é" * 25, "cust_last_name": "x", "last_update": ts("2020-01-01 00:00:00")},
        {"cust_id": 3, "cust_first_name": "é" * 26, "cust_last_name": "x", "last_update": ts("2020-01-01 00:00:00")}])
    payment = frame(spark, "payment", [{"payment_id": 1, "amount": money("999.99")}, {"payment_id": 2, "amount": money("1000.00")}])
    out = {(r.table_name, r.column_name): r.violations for r in quality.check_type_limits(
        spark, {"customers": customers, "payment": payment},
        [("customers", "cust_first_name", "varchar(50)"), ("payment", "amount", "decimal(5,2)")]).collect()}
    assert out == {("customers", "cust_first_name"): 1, ("payment", "amount"): 1}


def test_feed_validation_first_reason_wins(spark):
    rental = frame(spark, "rental", [
        {"rental_id": 1, "rental_date": ts("2018-01-02 00:00:00"), "inventory_id": 9, "customer_id": 9, "staff_id": 1,
         "return_date": ts("2018-01-01 00:00:00"), "last_update": ts("2018-01-01 00:00:00")},
        {"rental_id": 2, "rental_date": ts("2018-01-02 00:00:00"), "inventory_id": 1, "customer_id": 1, "staff_id": 1,
         "return_date": ts("2018-01-01 00:00:00"), "last_update": ts("2018-01-03 00:00:00")},
        {"rental_id": 3, "rental_date": ts("2018-01-02 00:00:00"), "inventory_id": 1, "customer_id": 1, "staff_id": 1,
         "return_date": None, "last_update": ts("2018-01-02 00:00:00")}])
    tables = {"rental": rental.unionByName(rental),
              "inventory": frame(spark, "inventory", [{"inventory_id": 1}]),
              "customers": frame(spark, "customers", [{"cust_id": 1}]),
              "staff": frame(spark, "staff", [{"staff_id": 1}])}
    out = {r.rental_id: r.reason for r in quality.rental_feed_validation(spark, tables).collect()}
    assert out == {1: "unknown_copy", 2: "return_before_rental", 3: None}
