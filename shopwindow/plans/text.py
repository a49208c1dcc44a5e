"""Term vectors and full-text search over films."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.functions.arrays import array_length
from shopwindow.sources.tables import Tables

# words dropped after positions are assigned
STOP_WORDS = ["a", "an", "and", "the", "of", "to", "in", "on", "with", "for", "is"]

# maximal runs of Unicode letters or decimal digits
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def terms(df: DataFrame, key: str, text: F.Column) -> DataFrame:
    """(key, term, position): the lower-cased words of a text but for stop words, each at its 1-based place.

    Positions count every word, stop words included.
    """
    tokens = df.select(key, F.posexplode(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)).alias("pos", "tok"))
    return tokens.select(key, F.lower("tok").alias("term"), (F.col("pos") + 1).cast("int").alias("position")) \
        .where(~F.col("term").isin(STOP_WORDS))


def term_vectors(df: DataFrame, key: str, text: F.Column) -> DataFrame:
    """(key, term, positions): every distinct term with its ascending positions.

    Tokenising, exploding and grouping all run as built-in expressions inside the tasks.
    """
    return terms(df, key, text).groupBy(key, "term").agg(F.array_sort(F.collect_list("position")).alias("positions"))


def _film_text() -> F.Column:
    return F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("description"), F.lit("")))


def film_term_vectors(spark: SparkSession, source) -> DataFrame:
    """A term vector for every film over its title, one space and its description."""
    return term_vectors(Tables.of(spark, source).film, "film_id", _film_text())


FILM_TERM_VECTORS_SQL = r"""
WITH t AS (SELECT film_id, regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\p{L}\p{Nd}]+') AS toks FROM film),
u AS (SELECT film_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM t)
SELECT film_id, lower(tok) AS term, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM u
WHERE lower(tok) NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'on', 'with', 'for', 'is')
GROUP BY 1, 2
"""


def film_search(spark: SparkSession, source, searches: Sequence[str | None]) -> DataFrame:
    """For each search text, the films with all its words in title or description, best match first.

    Case, punctuation, word order and stop words make no difference.  The best match has the most
    occurrences of the searched words.  A search that is NULL or has no words finds nothing.
    """
    if searches is None or isinstance(searches, str) or not list(searches):
        raise ValueError("searches must be a non-empty list of texts")
    film = Tables.of(spark, source).film
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = terms(asked, "search", F.col("search")).groupBy("search").agg(F.collect_set("term").alias("words"))
    words = wanted.select("search", array_length(F.col("words")).alias("n_words"), F.explode("words").alias("term"))
    found = (terms(film, "film_id", _film_text()).join(F.broadcast(words), "term")  # as large as the argument
             .groupBy("search", "n_words", "film_id", "term").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("search", "n_words", "film_id").agg(F.count(F.lit(1)).alias("n_found"), F.sum("n").alias("occurrences"))
             .where("n_found = n_words"))
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.col("occurrences").desc(), "film_id"))
    return (found.join(film.select("film_id", "title"), "film_id")
            .select("search", "film_id", "title", "occurrences", place.alias("place")).orderBy("search", "place"))


FILM_SEARCH_SQL = r"""
WITH s AS (SELECT DISTINCT unnest(['silent harbor', 'Frozen, RIVER and engine', 'the']) AS search),
w AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{Nd}]+')) AS term FROM s),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY search) AS n FROM w
      WHERE term NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'on', 'with', 'for', 'is')),
t AS (SELECT film_id, title, unnest(regexp_extract_all(title || ' ' || description, '[\p{L}\p{Nd}]+')) AS term FROM film)
SELECT search, film_id, title, COUNT(*) AS occurrences,
  CAST(ROW_NUMBER() OVER (PARTITION BY search ORDER BY COUNT(*) DESC, film_id) AS INTEGER) AS place
FROM t JOIN k ON k.term = lower(t.term) GROUP BY search, film_id, title, n HAVING COUNT(DISTINCT k.term) = n
"""
