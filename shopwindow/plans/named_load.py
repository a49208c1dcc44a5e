"""Load exports whose rows name their parents by text instead of ids.

Tables are loaded in the order of their references.  A row is loaded if each of its references
names exactly one loaded parent; it then gets a new id, and its parents' ids take the place of
their names.  Rows that name no parent, or several, go to a quarantine table with the reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators.changes import assign_ids
from shopwindow.session import scratch_folder, staged
from shopwindow.sources.store import TableStore


@dataclass(frozen=True)
class NamedTable:
    """A table of an export.

    ``key`` is the id column to add and ``named_by`` are the columns that identify a row to
    others.  ``references`` maps a short name to a parent table and to the columns that hold the
    parent's ``named_by`` values.  A name may itself contain the name of a parent.
    """
    key: str
    named_by: Sequence[str]
    references: Mapping[str, tuple[str, Sequence[str]]] = field(default_factory=dict)


RENTAL_BUSINESS = {
    "countries": NamedTable("country_key", ["country_name"]),
    "customers": NamedTable("customer_key", ["cust_first_name", "cust_last_name", "country_name"], {"country": ("countries", ["country_name"])}),
    "film": NamedTable("film_key", ["title", "release_year"]),
    "rental": NamedTable("rental_key", ["rental_id"], {
        "customer": ("customers", ["customer_first_name", "customer_last_name", "customer_country"]), "film": ("film", ["film_title", "film_year"])}),
}


def with_reference(rows: DataFrame, name: str, columns: Sequence[str], parents: DataFrame, table: NamedTable) -> DataFrame:
    """``rows`` with ``<name>_matches``, the number of parents they name, and ``<name>_key``, the id if it is one.

    All parts of a name must be equal, exactly as stored; one with a NULL part names nobody.
    Parents are counted per name first, so a row never meets more than one of them.
    """
    parts = [f"_part{i}" for i in range(len(columns))]
    names = parents.groupBy(*[F.col(c).alias(p) for c, p in zip(table.named_by, parts)]).agg(
        F.count(F.lit(1)).alias(f"{name}_matches"), F.min(table.key).alias(f"{name}_key")).dropna(subset=parts)
    same = reduce(Column.__and__, [rows[c] == names[p] for c, p in zip(columns, parts)])
    matches = F.coalesce(f"{name}_matches", F.lit(0))
    return (rows.join(names, same, "left").drop(*parts).withColumn(f"{name}_matches", matches)
            .withColumn(f"{name}_key", F.when(matches == 1, F.col(f"{name}_key"))))


def load_by_names(spark: SparkSession, exports: Mapping[str, DataFrame], tables: Mapping[str, NamedTable] = RENTAL_BUSINESS,
                  report: str = "rental", store: TableStore | None = None) -> DataFrame:
    """Load all ``exports`` into an empty store; returns what became of each row of the table ``report``.

    Every table is written under its name, and the rows that could not be loaded under
    ``<name>_quarantine`` with their ``status``: 'unknown' if a reference names no loaded parent,
    otherwise 'ambiguous'.  References that form a circle are an error.
    """
    store = store if store is not None else TableStore(spark, scratch_folder(spark, "load_by_names"))
    loaded: dict[str, DataFrame] = {}
    order = TopologicalSorter({name: {parent for parent, _ in table.references.values()} for name, table in tables.items()})
    for name in order.static_order():
        table, rows = tables[name], exports[name]
        for ref, (parent, columns) in table.references.items():
            rows = with_reference(rows, ref, columns, loaded[parent], tables[parent])
        matches = [F.col(f"{ref}_matches") for ref in table.references]
        least, most = (F.array_min(F.array(*matches)), F.array_max(F.array(*matches))) if matches else (F.lit(1), F.lit(1))
        checked = staged(rows.withColumn("status", F.when(least == 0, "unknown").when(most > 1, "ambiguous").otherwise("loaded")), f"{name}-checked")
        accepted = assign_ids(checked.where("status = 'loaded'"), F.lit(0), [F.col(c) for c in table.named_by], table.key)
        loaded[name] = staged(accepted, f"{name}-loaded")
        texts = {c for _, columns in table.references.values() for c in columns}
        store.overwrite(name, loaded[name].drop("status", *texts, *[f"{ref}_matches" for ref in table.references]))
        if table.references:
            store.overwrite(f"{name}_quarantine", checked.where("status <> 'loaded'"))
    table = tables[report]
    outcome = [*table.named_by, *[f"{ref}_matches" for ref in table.references], "status"]
    keys = [f"{ref}_key" for ref in table.references]
    nothing = [F.lit(None).cast("bigint").alias(k) for k in keys]
    quarantined = [store.read(f"{report}_quarantine").select(*outcome, *nothing)] if table.references else []
    return reduce(DataFrame.unionByName, quarantined, loaded[report].select(*outcome, *keys))
