"""Deletes that follow references from table to table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.session import scratch_folder, staged
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables

# what makes rows of a table one thing that is removed together; others refer to the first column
IDENTITY = {"film": ["film_id"], "film_actor": ["actor_id", "film_id"], "inventory": ["inventory_id"], "rental": ["rental_id"], "payment": ["payment_id"]}
# (child table, column, parent table)
FILM_REFERENCES = [("film_actor", "film_id", "film"), ("inventory", "film_id", "film"), ("rental", "inventory_id", "inventory"),
                   ("payment", "rental_id", "rental")]


def _matching(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` that are (``left_semi``) or are not (``left_anti``) among ``ids``; NULL equals NULL."""
    return rows.join(ids, reduce(Column.__and__, [rows[c].eqNullSafe(ids[c]) for c in ids.columns]), how)


def follow_references(tables: Mapping[str, DataFrame], start: str, chosen: DataFrame, references: Sequence[tuple[str, str, str]],
                      identity: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """The identities to remove per table, if ``chosen`` rows of ``start`` go and nothing may refer to a removed row.

    Each round looks for rows that refer to what the last one found and that are not known yet,
    so the rounds are as many as the longest chain, and circles come to an end.
    """
    fresh = {start: staged(chosen.select(*identity[start]).distinct(), "removed")}
    removed = {name: [ids] for name, ids in fresh.items()}
    while fresh:
        hits: dict[str, list[DataFrame]] = {}
        for child, column, parent in references:
            if parent in fresh:
                keys = fresh[parent].select(F.col(identity[parent][0]).alias("_key")).distinct()
                hits.setdefault(child, []).append(
                    tables[child].join(keys, F.col(column) == F.col("_key"), "left_semi").select(*identity[child]))
        fresh = {}
        for child, found in hits.items():
            new = reduce(DataFrame.unionByName, found).distinct()
            for known in removed.get(child, []):
                new = _matching(new, known, "left_anti")
            new = staged(new, "removed")
            if not new.isEmpty():
                fresh[child] = new
                removed.setdefault(child, []).append(new)
    return {name: reduce(DataFrame.unionByName, parts) for name, parts in removed.items()}


def delete_films_cascade(spark: SparkSession, source, pattern: str, references: Sequence[tuple[str, str, str]] = FILM_REFERENCES,
                         identity: Mapping[str, Sequence[str]] = IDENTITY, store: TableStore | None = None) -> DataFrame:
    """Delete the films whose title is like ``pattern``, and all rows that refer to them through any table.

    The pattern is case-sensitive: ``%`` stands for any run of characters and ``_`` for one.
    Returns the removed rows per table and id.  All removals are found before anything is
    written; the published tables are then checked for references to removed rows.
    """
    t = Tables.of(spark, source)
    store = store if store is not None else TableStore(spark, scratch_folder(spark, "delete_films_cascade"))
    t = t.updated_by(store)
    names = dict.fromkeys(["film", *[n for child, _, parent in references for n in (parent, child)]])
    tables = {name: t[name] for name in names}
    doomed = tables["film"].where(F.col("title").like(pattern.replace("\\", "\\\\")))
    removed = follow_references(tables, "film", doomed, references, identity)
    report = [_matching(tables[name], ids, "left_semi").groupBy(F.col(identity[name][0]).alias("id")).agg(F.count(F.lit(1)).alias("rows_removed"))
              .select(F.lit(name).alias("table_name"), "id", "rows_removed") for name, ids in removed.items()]
    store.overwrite("removed_rows", reduce(DataFrame.unionByName, report))
    for name, rows in tables.items():
        store.overwrite(name, _matching(rows, removed[name], "left_anti") if name in removed else rows)
    for child, column, parent in references:
        if parent in removed:
            keys = removed[parent].select(F.col(identity[parent][0]).alias("_key"))
            if not store.read(child).join(keys, F.col(column) == F.col("_key"), "left_semi").isEmpty():
                raise RuntimeError(f"{child}.{column} still refers to removed rows of {parent}")
    return store.read("removed_rows")


DELETE_FILMS_CASCADE_SQL = """
WITH f AS (SELECT film_id FROM film WHERE title LIKE '%RIVER%'),
i AS (SELECT inventory_id FROM inventory WHERE film_id IN (SELECT film_id FROM f)),
r AS (SELECT DISTINCT rental_id FROM rental WHERE inventory_id IN (SELECT inventory_id FROM i))
SELECT 'film' AS table_name, film_id AS id, COUNT(*) AS rows_removed FROM film WHERE film_id IN (SELECT film_id FROM f) GROUP BY 2
UNION ALL SELECT 'film_actor', actor_id, COUNT(*) FROM film_actor WHERE film_id IN (SELECT film_id FROM f) GROUP BY 2
UNION ALL SELECT 'inventory', inventory_id, COUNT(*) FROM inventory WHERE inventory_id IN (SELECT inventory_id FROM i) GROUP BY 2
UNION ALL SELECT 'rental', rental_id, COUNT(*) FROM rental WHERE rental_id IN (SELECT rental_id FROM r) GROUP BY 2
UNION ALL SELECT 'payment', payment_id, COUNT(*) FROM payment WHERE rental_id IN (SELECT rental_id FROM r) GROUP BY 2
"""
