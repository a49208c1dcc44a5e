"""Exact duplicates: group by a 128-bit content hash and keep one row of each group.

Two texts count as equal when they are identical after every ASCII white-space character is
deleted.  Rows meet on the MD5 of that normalised text *and* the text itself, so two texts
whose hashes collide are told apart by their bytes.  Each map task first collapses its own
copies, so a text that a third of all rows share crosses the shuffle once per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """``text`` without white space; NULL counts as empty."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of each group the row with the longest original text stays, ties going to the smallest id
    (a NULL id loses every tie).  An empty table gives no rows.  Repeated rows of one id each
    count and each carry the group's result.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"),
                            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"))
    hashed = rows.withColumn("md5", F.unhex(F.md5("body")))
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("unnamed"), F.col("id").alias("id")))
    groups = (hashed.groupBy("md5", "body").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
              .select("md5", F.unhex(F.sha2("body", 256)).alias("sha"), F.col("best.id").alias("keep_id"), "group_size"))
    # back to the documents by both digests: short keys, and equal only for equal texts
    members = hashed.select("id", "md5", F.unhex(F.sha2("body", 256)).alias("sha"))
    return members.join(groups, ["md5", "sha"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
