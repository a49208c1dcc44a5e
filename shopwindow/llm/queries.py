"""The text operators over whole tables, with production settings: (session, folder) to DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm import (arc_convert, chat_format, exact_dedup, hard_negatives, host_trust, merkle_manifest, phrase_index, pii_segments,
                            poisson_mix, quality_rules, quality_votes, simhash_dedup, token_store)
from shopwindow.llm.common import table
from shopwindow.session import scratch_folder

END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.json"


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer's definition, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = phrase_index.contamination(phrase_index.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark")))
    near = F.array_distinct(F.transform(F.filter("spans", lambda s: ~s["exact"]), lambda s: s["item_id"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size(F.array_except(near, "items")).cast("long").alias("n_items_near"))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, never learned from: the remainder of their id's checksum is 1."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, root: str, documents: DataFrame) -> quality_votes.VoteModel:
    """Learned from the quality labels of the documents that are not held out."""
    return quality_votes.train(documents, table(spark, root, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    scored = quality_votes.with_score(documents, quality_model(spark, root, documents))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that large and small sources are evened out, in random order."""
    return poisson_mix.mix(table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and near-duplicate component."""
    return simhash_dedup.near_duplicate_components(table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as Parquet and report each from the files."""
    path = scratch_folder(spark, "tokens")
    token_store.write_tokens(table(spark, root, "documents"), path, vocabulary(), END_OF_TEXT, keep=("lang", "source"))
    return token_store.token_digests(token_store.read_tokens(spark, path))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read every one back from its training text, and digest what was read."""
    made = chat_format.format_conversations(turns)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"])), "")
    read = made.select("conv_id", "formatted", chat_format.parse_conversation(F.col("formatted")).alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "formatted")


PAGE_HEADER = "X-Page-Id"


def archived_pages(spark: SparkSession, arc_path: str) -> DataFrame:
    """Convert ARC files of pages, numbered by an HTTP header, to WARC, and report each page from the new files."""
    path = scratch_folder(spark, "warc")
    arc_convert.convert(spark, arc_path, path, PAGE_HEADER)
    return arc_convert.read_warcs(spark, path, PAGE_HEADER).where("warc_type in ('response', 'revisit')").select(
        F.col("rank").alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"),
        F.col("refers_to_rank").alias("refers_to"), "record_id", "uri")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts by kind, and all spans as text."""
    found = pii_segments.with_personal_data(table(spark, root, "documents"))
    fixed = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in pii_segments.PATTERN_KINDS],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


URL_RULES = (host_trust.Rule("block", "net", "/"), host_trust.Rule("allow", "example.net", "/en/"),
             host_trust.Rule("block", "example.com", "/de/"), host_trust.Rule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed, by the rules or by its host's neighbourhood."""
    return host_trust.judge_pages(table(spark, root, "pages"), URL_RULES)


def verified_documents(documents: DataFrame, received_chars: str) -> DataFrame:
    """The documents' manifest, and whether each one still fits it as received: with ``n_chars`` from another column."""
    digest = lambda n_chars: merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", n_chars, "text")))
    changed = ~F.col(received_chars).eqNullSafe(F.col("n_chars"))
    rows = documents.select("doc_id", "lang", digest("n_chars").alias("leaf"), F.when(changed, digest(received_chars)).alias("received"))
    folded = merkle_manifest.root_from(F.coalesce("received", "leaf"), F.col("proof"))
    return (merkle_manifest.with_proofs(rows)
            .select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def training_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.hard_negatives(hard_negatives.quantised(vectors), F.col("id") % 100 == 0)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document, and whether the quality rules together keep it."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules.judge(table(spark, root, "documents"))
    return judged.select(*first, *[c for c in judged.columns if c not in first])
