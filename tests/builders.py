"""Small hand-made tables for unit tests (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopwindow.sources.schemas import schema_of


def frame(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; rows are dicts of the given columns."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def sales_rows(day_amounts, start=dt.date(2000, 1, 1)):
    """Sale lines from (day offset, amount) pairs; one product, customer and channel."""
    return [{"prod_id": 1, "cust_id": 1, "channel_id": 1, "time_id": start + dt.timedelta(days=d),
             "quantity_sold": 1, "amount_sold": None if a is None else Decimal(str(a))} for d, a in day_amounts]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
