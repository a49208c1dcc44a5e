"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.session import staged

ROW = "_row"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_row_numbers(df: DataFrame) -> DataFrame:
    """``df`` with a different number per row in column ROW, written so that the numbers stay the same.

    Rows can then be told apart, and dropped one by one, where ids repeat or are missing.
    """
    return staged(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def texts_of(column) -> Iterator[str]:
    """The texts of an Arrow string column one at a time, NULL as empty: long ones never pile up."""
    for value in column:
        yield value.as_py() or ""


def release_memory() -> None:
    """Return what Arrow and the C library hold but do not use to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for one task's batches, which leaves no unused memory behind.

    Spark's Python processes outlive their tasks; what they held would count against later ones.
    """
    def task(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return task
