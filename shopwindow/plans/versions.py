"""Differences between two versions of a table, without reading what is the same in both.

A version is saved in blocks of consecutive keys, with the number of rows and a digest of each
block.  Comparing two versions reads the digests, and then only the blocks that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.sources.store import TableStore

BLOCK = "_block"
DEFAULT_BLOCK_KEYS = 1 << 22  # a few hundred MB of Parquet per block


def save_version(store: TableStore, name: str, rows: DataFrame, key: str, block_keys: int = DEFAULT_BLOCK_KEYS) -> None:
    """Write ``rows`` as the table ``name`` in blocks of ``block_keys`` consecutive keys, with their digests."""
    columns = sorted(rows.columns)
    n = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.withColumn(BLOCK, F.floor(F.col(key) / F.lit(block_keys)).cast("bigint"))
    store.overwrite(name, blocks.repartitionByRange(n, key).sortWithinPartitions(key), [BLOCK])
    # a sum does not depend on the order of rows; NULLs are marked, since a hash passes over them
    marked = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    store.overwrite(f"{name}_digests", store.read(name).groupBy(BLOCK).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*marked).cast("decimal(20,0)")).alias("digest")))


def changed_blocks(store: TableStore, older: str, newer: str) -> list[int | None]:
    """The blocks whose digests differ, or that only one version has."""
    a, b = (store.read(f"{n}_digests").select(BLOCK, F.struct("rows", "digest").alias(side)) for n, side in ((older, "a"), (newer, "b")))
    return [r[0] for r in a.join(b, BLOCK, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(BLOCK).collect()]


def as_text(column: Column, dtype: T.DataType) -> Column:
    """A value as plain text; moments always have six digits after the second."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return column.cast("string")


def table_version_changes(store: TableStore, older: str, newer: str, key: str) -> DataFrame:
    """Rows inserted and deleted, and every changed cell, between two saved versions with unique keys.

    NULL equals NULL only.  A column that one version lacks is NULL there.
    """
    blocks = changed_blocks(store, older, newer)
    old, new = (store.read(name).where(F.col(BLOCK).isin(blocks)).drop(BLOCK) for name in (older, newer))
    types = {f.name: f.dataType for f in [*old.schema.fields, *new.schema.fields] if f.name != key}

    def row(df: DataFrame, side: str) -> DataFrame:
        texts = [(as_text(F.col(c), df.schema[c].dataType) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in types]
        return df.select(key, F.struct(*texts).alias(side))

    cell = lambda kind, name, a, b: F.struct(F.lit(kind).alias("change"), name.cast("string").alias("column_name"), a.alias("old_value"), b.alias("new_value"))
    missing = F.lit(None).cast("string")
    whole = lambda kind: F.array(cell(kind, missing, missing, missing))
    cells = F.array(*[cell("updated", F.lit(c), F.col(f"old.{c}"), F.col(f"new.{c}")) for c in types])
    changes = (F.when(F.col("old").isNull(), whole("inserted")).when(F.col("new").isNull(), whole("deleted"))
               .otherwise(F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))))
    return row(old, "old").join(row(new, "new"), key, "full").select(key, F.explode(changes).alias("c")).select(key, "c.*")
