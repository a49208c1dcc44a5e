"""Array measures with SQL-style empty handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_length(arr: Column) -> Column:
    """Number of elements; NULL for an empty or NULL array (as a one-dimensional SQL array length)."""
    n = F.size(arr)
    return F.when(n > 0, n)
