"""Declared schemas of the sales star and the film-rental tables.

Jobs read with these schemas instead of inferring them, so a file with a drifted type fails
loudly at the scan instead of producing a silently different result.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
L, S, D, I, TS = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # sales star
    "sales_fact": _schema(("prod_id", L), ("cust_id", L), ("channel_id", L), ("time_id", D),
                          ("quantity_sold", L), ("amount_sold", MONEY)),
    "channels": _schema(("channel_id", L), ("channel_desc", S)),
    "countries": _schema(("country_id", L), ("country_name", S), ("country_region", S)),
    "products": _schema(("prod_id", L), ("prod_name", S), ("prod_category", S),
                        ("prod_subcategory", S), ("prod_list_price", MONEY)),
    "customers": _schema(("cust_id", L), ("cust_first_name", S), ("cust_last_name", S),
                         ("country_id", L), ("cust_email", S), ("last_update", TS)),
    # film rental
    "film": _schema(("film_id", L), ("title", S), ("description", S), ("release_year", I),
                    ("language_name", S), ("category_name", S), ("rental_duration", I),
                    ("rental_rate", MONEY), ("length", I), ("rating", S),
                    ("replacement_cost", MONEY), ("last_update", TS)),
    "film_actor": _schema(("actor_id", L), ("film_id", L), ("actor_first_name", S),
                          ("actor_last_name", S)),
    "staff": _schema(("staff_id", L), ("first_name", S), ("last_name", S), ("store_id", L),
                     ("email", S)),
    "inventory": _schema(("inventory_id", L), ("film_id", L), ("store_id", L), ("last_update", TS)),
    "rental": _schema(("rental_id", L), ("rental_date", TS), ("inventory_id", L),
                      ("customer_id", L), ("return_date", TS), ("staff_id", L), ("last_update", TS)),
    "payment": _schema(("payment_id", L), ("customer_id", L), ("staff_id", L), ("rental_id", L),
                       ("amount", MONEY), ("payment_date", TS)),
    "payment_intake": _schema(("intake_id", L), ("payer_name", S), ("amount_text", S),
                              ("method", S), ("paid_on", D), ("received_at", TS)),
}

# Dimensions whose row count has a stated upper bound, so broadcasting them is safe at any
# data size.  Everything else is joined by the planner, which measures sizes at runtime.
BOUNDED_ROWS: dict[str, int] = {
    "channels": 100,
    "countries": 1_000,
    "products": 10_000,
    "film": 10_000,
}


def schema_of(name: str) -> T.StructType:
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}") from exc


def conform(df, name: str):
    """``df`` in the declared column order and types of table ``name``.

    Columns are matched by name and cast (ANSI: a value that does not fit raises); a declared
    column the frame lacks is NULL; extra columns are dropped.  This is how rows typed as
    literals are loaded into a declared table.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema_of(name).fields])
