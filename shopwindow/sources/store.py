"""A folder of Parquet tables with atomic replacement.

Each table lives in ``<root>/<table>/<version>/``, and numbered one-line pointer files
``<root>/<table>/_CURRENT.<n>`` name versions; readers see the one with the highest number.  A
rewrite goes to a new version folder and its pointer is added only after Spark has committed
every file.  No pointer is ever replaced or removed, so a stop at any moment leaves a whole
table published, and of two writers with the same number the second fails.

Publishing never deletes the previous version, so a reader that already resolved it keeps
working.  ``vacuum`` removes old versions, and only those this store object wrote itself
during this run; versions it did not write stay for the owner's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwindow.sources import fs

POINTER = "_CURRENT"
# Partition folders that a task writes side by side; only the rows of any further ones are sorted.
OPEN_PARTITIONS = 16
OPEN_PARTITIONS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- locations ---------------------------------------------------------------------
    def _last_pointer(self, name: str) -> int:
        found = [n.removeprefix(POINTER + ".") for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith(POINTER + ".")]
        return max((int(n) for n in found if n.isdigit()), default=0)

    def _pointer(self, name: str) -> tuple[str, dict[str, str]] | None:
        """The current version's folder name and its partition columns with their types."""
        number = self._last_pointer(name)
        text = fs.read_text(self.spark, f"{self.root}/{name}/{POINTER}.{number:012d}") if number else None
        if not text:
            return None
        version, *parts = text.split(";")
        return version, dict(p.split(":", 1) for p in parts)

    def exists(self, name: str) -> bool:
        return self._pointer(name) is not None

    def names(self) -> list[str]:
        """The tables this store holds."""
        return [n for n in fs.list_names(self.spark, self.root) if not n.startswith("_") and self.exists(n)]

    def path(self, name: str) -> str:
        pointer = self._pointer(name)
        if pointer is None:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return f"{self.root}/{name}/{pointer[0]}"

    def partition_columns(self, name: str) -> list[str]:
        pointer = self._pointer(name)
        return list(pointer[1]) if pointer else []

    def versions(self, name: str) -> list[str]:
        return [n for n in fs.list_names(self.spark, f"{self.root}/{name}") if n.startswith("v")]

    # -- reads -------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The published version, with the types it was written with.

        Partition values stand in folder names, as text; without their types Spark would guess
        them, and ``007`` would come back as the number 7.
        """
        version, types = self._pointer(name) or (None, {})
        df = self.spark.read.parquet(self.path(name))
        if not types:
            return df
        schema = StructType([f for f in df.schema.fields if f.name not in types])
        for column, dtype in types.items():
            schema = schema.add(column, dtype)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{version}")

    # -- writes ------------------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and publish it; returns the version path."""
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        number = self._last_pointer(name) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        conf = df.sparkSession.conf
        before = conf.get(OPEN_PARTITIONS_KEY)
        conf.set(OPEN_PARTITIONS_KEY, OPEN_PARTITIONS)
        try:
            writer.parquet(path)
        finally:
            conf.set(OPEN_PARTITIONS_KEY, before)
        self._written.add(path)
        fs.publish_text(self.spark, f"{self.root}/{name}/{POINTER}.{number:012d}",
                        ";".join([version, *[f"{c}:{df.schema[c].dataType.jsonValue()}" for c in partition_by or []]]))
        return path

    def create(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               if_absent: bool = False) -> str:
        """Store a query result as a new table; returns its version path.

        An existing table is an error, or with ``if_absent`` is left untouched (its current
        version path is returned and ``df`` is not computed).
        """
        if self.exists(name):
            if if_absent:
                return self.path(name)
            raise FileExistsError(f"table {name!r} already exists in {self.root}")
        return self.overwrite(name, df, partition_by)

    def staged(self, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
        """Write ``df`` once to a private staging folder of this store and read it back.

        A job that publishes several tables from one computation writes it here first, so the
        scans, shuffles and joins behind it run once and each table is a filter over the staged
        files instead of a recomputation.  The staged copy also cuts the lineage, so a lost
        executor later re-reads files rather than recomputing the validation.  Returns the
        staged DataFrame and the folder to pass to ``drop_staged`` once the tables are published.
        """
        path = f"{self.root}/_staging/{purpose}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop_staged(self, path: str) -> None:
        """Remove a staging folder this store object wrote in this run."""
        if path in self._written:
            fs.delete_tree(self.spark, path)
            self._written.discard(path)

    def vacuum(self, name: str) -> list[str]:
        """Delete this run's superseded versions of a table; returns the removed paths."""
        current = self.path(name)
        removed = []
        for version in self.versions(name):
            path = f"{self.root}/{name}/{version}"
            if path != current and path in self._written:
                fs.delete_tree(self.spark, path)
                self._written.discard(path)
                removed.append(path)
        return removed

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the published version; Spark's commit makes the new files visible at once."""
        if not self.exists(name):
            self.overwrite(name, df)
            return
        writer = df.write.mode("append")
        parts = self.partition_columns(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Rewrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.exists(name):
            self.overwrite(name, df, partition_by)
            return
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def truncate(self, name: str) -> str:
        """Publish an empty version with the same columns, types, order and partitioning.

        The old data files are then removed when this store wrote them in this run.
        """
        current = self.read(name)
        empty = self.spark.createDataFrame([], current.schema)
        path = self.overwrite(name, empty.coalesce(1), self.partition_columns(name) or None)
        self.vacuum(name)
        return path
