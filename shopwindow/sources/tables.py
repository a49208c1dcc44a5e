"""Readers for the tables under one root folder.

A table named ``t`` is stored either as a folder ``<root>/t`` or a single file
``<root>/t.parquet``.  Every read uses the declared schema from ``schemas``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.sources import fs
from shopwindow.sources.schemas import BOUNDED_ROWS, schema_of


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(spark, root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A folder table streams every file in it; a single-file table streams that file (the
    folder is watched with a file-name filter).
    """
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not fs.is_dir(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Name each table under ``root`` as a temporary view, so it can be queried with SQL.

    A view is a name for a query, not a copy: re-registering replaces the definition, and every
    query over it is planned (with pruning and pushdown) against the Parquet files.  Known
    tables missing from ``root`` are skipped, an unknown name raises ``KeyError``; the
    registered names are returned.
    """
    from shopwindow.sources.schemas import SCHEMAS

    registered = []
    for name in names or SCHEMAS:
        try:
            read_table(spark, root, name).createOrReplaceTempView(name)
        except FileNotFoundError:
            continue
        registered.append(name)
    return registered


def integer_series(spark: SparkSession, first: int, last: int, name: str = "n") -> DataFrame:
    """One row per integer from ``first`` to ``last``, both included (none when last < first).

    Generated in parallel by Spark; no rows are built on the driver.
    """
    return spark.range(first, last + 1).select(F.col("id").alias(name))


# Largest on-disk size of a dimension the library broadcasts; set the key to change it.
MAX_BROADCAST_BYTES_KEY = "spark.shopwindow.broadcast.maxFileBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)))


class Tables:
    """The tables of one root folder, or given DataFrames: ``Tables.of(spark, src).sales_fact``.

    ``src`` is a root folder path, or a mapping from table name to DataFrame (used by tests
    and by jobs that chain changes in memory).  Each table is read once per object.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        self._small: dict[str, bool] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Mapping[str, DataFrame] | Tables") -> "Tables":
        if isinstance(source, Tables):
            return source
        if isinstance(source, str):
            return cls(spark, root=source)
        return cls(spark, frames=source)

    def updated_by(self, store) -> "Tables":
        """These tables as earlier jobs left them: those that ``store`` (a TableStore) holds now are read from it."""
        return Tables(self.spark, self.root, self._frames | {name: store.read(name) for name in store.names()})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def dimension(self, name: str) -> DataFrame:
        """The table, hinted for broadcast only when two checks prove it small.

        The table must have a stated row bound (``BOUNDED_ROWS``) and its files must total at
        most ``max_broadcast_bytes`` on disk; the second check reads only file metadata.  Any
        other table, and any table given as a DataFrame, is left to the planner: a sort-merge
        join, which adaptive execution still turns into a broadcast when it measures the side
        as small at run time.  A filter or projection applied after the hint keeps it.
        """
        df = self[name]
        if name not in BOUNDED_ROWS or self.root is None or name in self._given:
            return df
        if name not in self._small:
            path = table_path(self.spark, self.root, name)
            self._small[name] = fs.total_bytes(self.spark, path) <= max_broadcast_bytes(self.spark)
        return F.broadcast(df) if self._small[name] else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "dimension"):
            raise AttributeError(name)
        return self[name]
