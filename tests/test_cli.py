"""The command line runs a named report with typed parameters and writes it as Parquet."""

from __future__ import annotations

import os

import pytest

from shopwindow import __main__ as cli
from shopwindow.plans import rental


def test_parameters_are_json_or_text():
    assert cli.parse_params(["k=5", 'countries=["A", "B"]', "as_of=2018-01-01 00:00:00", "flag=true"]) == {
        "k": 5, "countries": ["A", "B"], "as_of": "2018-01-01 00:00:00", "flag": True}
    with pytest.raises(SystemExit):
        cli.parse_params(["novalue"])


def test_only_plan_functions_resolve():
    assert cli.resolve("rental.top_actors") is rental.top_actors
    for bad in ["os.system", "rental._open_rentals", "rental.F", "rental"]:
        with pytest.raises(SystemExit):
            cli.resolve(bad)


def test_run_writes_the_report(spark, sf001, scratch):
    out = os.path.join(scratch, "top_actors")
    assert cli.main(["rental.top_actors", sf001, out, "k=3"]) == 0
    assert spark.read.parquet(out).count() == rental.top_actors(spark, sf001, k=3).count()
