"""Keep revenue per film category and quarter current while rental versions and payments arrive.

A payment counts for the category of the copy that its rental's latest version names, so a late
version can move money from one category to another, and a payment can arrive before its rental.

Both feeds are kept in blocks of consecutive rental ids: the latest version of each rental, and
each payment once.  A micro-batch adds its rows to the blocks it touches and computes the revenue
of these blocks anew, which takes back whatever they had contributed before.  The revenue table
is the sum over blocks.  Every step replaces whole blocks with what follows from the rows seen so
far, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators.changefeed import current_state
from shopwindow.sources.schemas import schema_of
from shopwindow.sources.store import TableStore
from shopwindow.sources.tables import Tables, read_table_stream
from shopwindow.streaming.common import default_locations, run_stream, touched_values

DEC28 = "decimal(28,2)"
BLOCK = "_block"
BLOCK_IDS = 1 << 20  # rentals per block
RENTALS, PAYMENTS, BY_BLOCK, REVENUE = "revenue_rentals", "revenue_payments", "revenue_by_block", "category_revenue"


def _merged(store: TableStore, table: str, new: DataFrame, blocks: list[int], key: str, version: str) -> tuple[DataFrame, str]:
    """The rows of ``blocks`` after adding ``new``, one per ``key``; also replaces these blocks in the store."""
    if store.exists(table):
        new = store.read(table).where(F.col(BLOCK).isin(blocks)).select(*new.columns).unionByName(new)
    rows, path = store.staged(current_state(new, key, version), table)
    if not rows.isEmpty():
        store.replace_partitions(table, rows, [BLOCK])
    return rows, path


def apply_batch(store: TableStore, categories: DataFrame, batch: DataFrame, block_ids: int = BLOCK_IDS) -> None:
    """Bring the revenue table up to date with a batch of rows that hold a ``rental`` or a ``payment``."""
    owner = F.coalesce("rental.rental_id", "payment.rental_id")
    arrived, path = store.staged(batch.withColumn(BLOCK, F.floor(owner / F.lit(block_ids)).cast("bigint")).where(F.col(BLOCK).isNotNull()), "arrived")
    blocks = touched_values(arrived, BLOCK)
    if blocks:
        rentals, rentals_path = _merged(store, RENTALS, arrived.where("rental IS NOT NULL").select(
            "rental.rental_id", "rental.inventory_id", "rental.last_update", BLOCK), blocks, "rental_id", "last_update")
        payments, payments_path = _merged(store, PAYMENTS, arrived.where("payment IS NOT NULL").select(
            "payment.payment_id", "payment.rental_id", "payment.amount", "payment.payment_date", BLOCK), blocks, "payment_id", "payment_date")
        revenue = (payments.join(rentals.select("rental_id", "inventory_id"), "rental_id").join(categories, "inventory_id")
                   .groupBy(BLOCK, "category_name", F.year("payment_date").alias("year"), F.quarter("payment_date").alias("quarter"))
                   .agg(F.sum("amount").cast(DEC28).alias("revenue")))
        # a block without revenue gets a row too, or its partition would keep what it had
        none = arrived.select(BLOCK).distinct().select(BLOCK, *[F.lit(None).cast(f.dataType).alias(f.name) for f in revenue.schema.fields[1:]])
        store.replace_partitions(BY_BLOCK, revenue.unionByName(none), [BLOCK])
        store.overwrite(REVENUE, store.read(BY_BLOCK).where("category_name IS NOT NULL").groupBy("category_name", "year", "quarter")
                        .agg(F.sum("revenue").cast(DEC28).alias("revenue")))
        store.drop_staged(rentals_path)
        store.drop_staged(payments_path)
    store.drop_staged(path)


def arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of rows with either a ``rental`` or a ``payment``."""
    def feed(name: str) -> DataFrame:
        rows = read_table_stream(spark, source, name, max_files_per_trigger)
        return rows.select(*[(F.struct("*") if n == name else F.lit(None).cast(schema_of(n))).alias(n) for n in ("rental", "payment")])

    return feed("rental").unionByName(feed("payment"))


def category_revenue_stream(spark: SparkSession, source: str, store: TableStore | None = None, checkpoint: str | None = None,
                            block_ids: int = BLOCK_IDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every rental and payment file present as streams and return the revenue table.

    Payments without a known rental, copy, film or category do not count (yet).
    """
    store, checkpoint = default_locations(spark, store, "category_revenue_stream", checkpoint)
    t = Tables(spark, source)
    films = t.dimension("film").where(F.col("category_name").isNotNull()).select("film_id", "category_name")
    categories, path = store.staged(t.inventory.join(films, "film_id").select("inventory_id", "category_name"), "categories")
    run_stream(arrivals(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, _: apply_batch(store, categories, batch, block_ids)))
    store.drop_staged(path)
    if not store.exists(REVENUE):
        return spark.createDataFrame([], f"category_name string, year int, quarter int, revenue {DEC28}")
    return store.read(REVENUE)


CATEGORY_REVENUE_STREAM_SQL = """
WITH cur AS (SELECT DISTINCT * FROM rental QUALIFY ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT f.category_name, CAST(year(p.payment_date) AS INTEGER) AS year, CAST(quarter(p.payment_date) AS INTEGER) AS quarter,
  CAST(SUM(p.amount) AS DECIMAL(28,2)) AS revenue
FROM payment p JOIN cur r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE f.category_name IS NOT NULL GROUP BY 1, 2, 3
"""
