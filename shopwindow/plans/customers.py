"""Who the customers are and what they are worth: duplicate accounts, value scores, misspelt payers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.operators.components import connected_components
from shopwindow.operators.sequences import running
from shopwindow.session import staged
from shopwindow.sources.tables import Tables


def clean_name(name: Column) -> Column:
    """Lower case, each run of spaces as one, none at either end; accents stay as stored."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def full_name() -> Column:
    return F.concat("cust_first_name", F.lit(" "), "cust_last_name")


# -- duplicate accounts -----------------------------------------------------------------------
def customer_duplicate_groups(spark: SparkSession, source) -> DataFrame:
    """Accounts that probably belong to one person, following chains of shared emails and names.

    Two accounts are linked by the same email (any case, spaces around it ignored), or by the
    same full name in the same country.  Every account is linked to the smallest id that has
    its email or name, so an email shared by many costs one link each, never all pairs.
    Accounts linked to nobody are left out.
    """
    customers = Tables.of(spark, source).customers
    email = F.trim(F.lower("cust_email"))
    keys = F.array(F.struct(F.when(email != "", email).alias("text"), F.lit(None).cast("long").alias("country_id")),
                   F.struct(F.when(F.col("country_id").isNotNull(), clean_name(full_name())).alias("text"), "country_id"))
    marks = (customers.select("cust_id", F.posexplode(keys).alias("kind", "key"))
             .select("cust_id", F.struct("kind", F.coalesce("key.country_id", F.lit(0)).alias("country_id"), "key.text").alias("mark"))
             .where(F.col("mark.text").isNotNull()))
    first = marks.groupBy("mark").agg(F.min("cust_id").alias("b"))
    found = connected_components(marks.join(first, "mark").select(F.col("cust_id").alias("a"), "b"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("cust_id"), F.col("component").alias("group_id"), "group_size").orderBy("group_id", "cust_id")


CUSTOMER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE c AS (
  SELECT cust_id, country_id, nullif(trim(lower(cust_email), ' '), '') AS email,
         trim(regexp_replace(lower(cust_first_name || ' ' || cust_last_name), ' +', ' ', 'g'), ' ') AS name FROM customers),
links AS (SELECT a.cust_id AS a, b.cust_id AS b FROM c a JOIN c b ON a.email = b.email
          UNION SELECT a.cust_id, b.cust_id FROM c a JOIN c b ON a.name = b.name AND a.country_id = b.country_id),
reach AS (SELECT a, b FROM links WHERE a <> b UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
g AS (SELECT a AS cust_id, min(b) AS group_id FROM reach GROUP BY 1)
SELECT cust_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


# -- value scores -------------------------------------------------------------------------------
SCORES = 5


def _with_scores(rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """``rows`` with a column per measure: 1 + floor(5 b / n), where b of the n rows have a lower value.

    A row reaches score k + 1 when its value is above that of the row at place ceil(k n / 5),
    so four values decide every score.  They come from the number of rows per distinct value,
    added up in order: the rows themselves are not sorted.
    """
    n = rows.count()
    values = {name: value.cast("decimal(28,2)") for name, value in measures.items()}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in values.items()]))
    counts = rows.select(each).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    upto = running(counts, "measure", ["value"], totals={"upto": "rows"})
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    # one row per measure
    limits = {name: found for name, *found in upto.groupBy("measure").agg(
        *[F.min(F.when(F.col("upto") >= place, F.col("value"))) for place in places]).collect()}
    return rows.select("*", *[sum((F.when(value > F.lit(limit), 1).otherwise(0) for limit in limits.get(name, ())), F.lit(1)).alias(name)
                              for name, value in values.items()])


def customer_value_scores(spark: SparkSession, source) -> DataFrame:
    """Every buying customer scored 1 to 5 on how recently, how often and for how much they bought.

    A score tells which fifth of the customers buys less recently, less often or for less;
    equal values share a score.
    """
    sales = Tables.of(spark, source).sales_fact
    # one row per customer and day first: the largest account collapses before the shuffle
    per_day = sales.groupBy("cust_id", "time_id").agg(F.sum("amount_sold").alias("amount"))
    customers = staged(per_day.groupBy("cust_id").agg(
        F.max("time_id").alias("last_purchase"), F.count("time_id").alias("purchase_days"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")), "buying-customers")
    return _with_scores(customers, {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("purchase_days"),
                                    "amount_score": F.col("amount")})


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT cust_id, MAX(time_id) AS last_purchase, COUNT(DISTINCT time_id) AS purchase_days,
                  CAST(COALESCE(SUM(amount_sold), 0) AS DECIMAL(28,2)) AS amount FROM sales_fact GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY purchase_days) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY amount) - 1) // COUNT(*) OVER () AS INTEGER) AS amount_score
FROM c
"""


# -- misspelt payers ------------------------------------------------------------------------------
def _one_edit_keys(name: Column) -> Column:
    """Hashes of a text and of the text without each one of its characters.

    Texts that differ by one inserted, deleted or replaced character have one in common.
    """
    size = F.length(name)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))))


def payer_match_candidates(spark: SparkSession, source) -> DataFrame:
    """For payment requests whose payer is no customer exactly, the customers who were probably meant.

    Names are compared without regard to case and extra spaces.  Customers with the same name
    come first (edits 0); only where there are none, those whose name differs by one character
    (edits 1).  Distinct names are matched with each other through shared hashes, so neither
    namesakes nor repeated payers multiply the comparisons.
    """
    t = Tables.of(spark, source)
    customers = t.customers.select("cust_id", full_name().alias("payer_name")).withColumn("name", clean_name(F.col("payer_name")))
    requests = (t.payment_intake.where(F.col("payer_name").isNotNull()).select("intake_id", "payer_name").distinct()
                .join(customers, "payer_name", "left_anti").withColumn("payer", clean_name(F.col("payer_name"))))
    names = customers.select("name").distinct()
    payers = requests.select("payer").distinct()
    same = payers.join(names, F.col("payer") == F.col("name")).select("payer", "name", F.lit(0).alias("edits"))
    keyed = names.select("name", F.explode(_one_edit_keys(F.col("name"))).alias("key"))
    near = (payers.join(names, F.col("payer") == F.col("name"), "left_anti")
            .select("payer", F.explode(_one_edit_keys(F.col("payer"))).alias("key")).join(keyed, "key")
            .where(F.levenshtein("payer", "name") == 1).select("payer", "name", F.lit(1).alias("edits")).distinct())
    return (requests.join(same.unionByName(near), "payer").join(customers.select("cust_id", "name"), "name")
            .select("intake_id", "cust_id", "payer_name", "edits"))


PAYER_MATCH_CANDIDATES_SQL = """
WITH c AS (SELECT cust_id, cust_first_name || ' ' || cust_last_name AS stored,
                  trim(regexp_replace(lower(cust_first_name || ' ' || cust_last_name), ' +', ' ', 'g'), ' ') AS name FROM customers),
r AS (SELECT DISTINCT intake_id, payer_name, trim(regexp_replace(lower(payer_name), ' +', ' ', 'g'), ' ') AS payer
      FROM payment_intake WHERE payer_name IS NOT NULL AND payer_name NOT IN (SELECT stored FROM c)),
d AS (SELECT r.intake_id, c.cust_id, r.payer_name,
             CASE WHEN r.payer = c.name THEN 0
                  -- one replaced, inserted or deleted character: what precedes and follows it is equal
                  WHEN abs(length(r.payer) - length(c.name)) <= 1 AND list_bool_or(list_transform(
                    range(0, greatest(length(r.payer), length(c.name))), lambda i: left(r.payer, i) = left(c.name, i)
                      AND substr(r.payer, i + 1 + CAST(length(r.payer) >= length(c.name) AS INTEGER))
                        = substr(c.name, i + 1 + CAST(length(c.name) >= length(r.payer) AS INTEGER)))) THEN 1 END AS edits
      FROM r JOIN c ON abs(length(r.payer) - length(c.name)) <= 1)
SELECT * FROM d WHERE edits IS NOT NULL QUALIFY edits = MIN(edits) OVER (PARTITION BY intake_id)
"""
