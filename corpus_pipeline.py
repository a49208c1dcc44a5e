"""The training corpus in five stages, from raw documents to token files.

Each stage takes (session, documents, folder of tables) and returns what it keeps; its result
is written before the next one starts, so a failed stage restarts from files.  All but the
last return the columns of ``documents``; the mixed ones also have their place in the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm import phrase_index, poisson_mix, quality_votes, queries, simhash_dedup, token_store
from shopwindow.llm.common import table
from shopwindow.session import scratch_folder, staged

PLACE = "_place"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose labelled neighbours vote for low quality."""
    scored = quality_votes.with_score(docs, queries.quality_model(spark, sf_dir, docs), name="_quality")
    return scored.where(F.col("_quality") >= 0.5).drop("_quality")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_component(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that consist to a twentieth or more of benchmark passages."""
    return phrase_index.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that large and small sources are evened out, in random order."""
    return poisson_mix.mix(docs, place_col=PLACE)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents in their mixed order and return the token table as read from its files."""
    path = scratch_folder(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, queries.vocabulary(), queries.END_OF_TEXT, keep=("lang", "source"), order_col=PLACE)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what one keeps is written, and the next one reads it.

    The last stage's result already is a table of files and is returned as it is.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
