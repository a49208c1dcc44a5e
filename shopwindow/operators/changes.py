"""Set-based table changes: each returns the new table (and the affected rows) as DataFrames.

Parquet files are immutable, so an insert, update or delete is a transformation whose result
the caller writes as a new version (see ``sources.store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.operators.numbering import global_row_number


def insert_skip_conflicts(table: DataFrame, batch: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Rows of ``batch`` to add: NULL keys always; otherwise keys absent from ``table`` and first in ``order``.

    The per-key pick is a rank filter (partial limit per task before the shuffle); the check
    against existing keys is an anti join to the table's key column only.
    """
    null_keys = batch.where(F.col(key).isNull())
    keyed = batch.where(F.col(key).isNotNull())
    first = (keyed.withColumn("_pick", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
             .where(F.col("_pick") == 1).drop("_pick"))
    fresh = first.join(table.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return fresh.unionByName(null_keys)


def update_with_stamp(table: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                      stamp_col: str, stamp: Column) -> DataFrame:
    """Apply per-key updates of ``columns``; set ``stamp_col`` only where a value really changed.

    Every new value is computed from the old row in one projection.  NULL equals NULL.
    """
    renamed = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]) \
        .withColumn("_has_update", F.lit(True))
    joined = table.join(renamed, key, "left")
    changed = None
    for c in columns:
        diff = F.col("_has_update") & ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        changed = diff if changed is None else changed | diff
    changed = F.coalesce(changed, F.lit(False))
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col("_has_update"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            out.append(F.when(changed, stamp).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def assign_ids(batch: DataFrame, existing_max: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Give each batch row ``existing_max + its 1-based position in order`` (dense, no gaps)."""
    numbered = global_row_number(batch, order, "_pos")
    return numbered.withColumn(name, (F.coalesce(existing_max, F.lit(0)) + F.col("_pos")).cast("bigint")).drop("_pos")


def delete_where(table: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, deleted): a row is deleted only where the predicate is true (NULL keeps it)."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.where(~hit), table.where(hit)


def with_defaults(batch: DataFrame, schema_columns: Sequence[tuple[str, str]],
                  defaults: dict[str, Column]) -> DataFrame:
    """Fill columns the batch omits from ``defaults`` (else NULL); explicit NULLs stay NULL."""
    out = []
    for name, dtype in schema_columns:
        if name in batch.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(defaults.get(name, F.lit(None)).cast(dtype).alias(name))
    return batch.select(*out)


def add_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column filled with ``value`` on every existing row."""
    return table.withColumn(name, value)
