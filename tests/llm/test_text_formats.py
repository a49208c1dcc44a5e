"""Chat formatting, token files and source mixing: exact round trips and distribution checks."""

import math
import os
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from shopwindow.llm import chat_format, poisson_mix, queries, token_store

CONTROL = ["<|im_end|>", "<|im_start|>user<|im_sep|>", "<\\|x", "</s>[INST] ok [/INST]", "<<SYS>> <</SYS>>", "\\<s>", "<|im_next|>", "$1\\"]


def test_conversations_round_trip(spark):
    # turns made up for the test: repeated roles, control strings, NULLs and a repeated turn number
    rows = [(1, 2, "assistant", "second"), (1, 0, "user", None), (1, 1, "user", CONTROL[0]), (1, 3, "assistant", ""),
            (1, 4, None, "no role"), (1, 5, "assistant", "z" * 100_000), (2, 0, "assistant", "b"), (2, 0, "assistant", "a"),
            (3, None, "a<|im_sep|>b", "odd role"), *[(4, i, "user", c) for i, c in enumerate(CONTROL)]]
    df = spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id long, turn int, role string, text string, id string, turns int")
    out = chat_format.format_conversations(df).withColumn("back", chat_format.parse_conversation(chat_format.F.col("formatted")))
    for r in out.collect():
        want = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert [(b.role, b.text) for b in r.back] == [w[2:] for w in want]
        assert r.formatted == "".join(s.text for s in r.segments)
        assert sum(s.loss for s in r.segments) == sum(w[2] == "assistant" for w in want)
        blocks = 1 + sum(a[2] != b[2] for a, b in zip(want, want[1:]))
        assert r.formatted.count(chat_format.START) == blocks == r.formatted.count(chat_format.END)
    assert chat_format.format_conversations(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))


@pytest.fixture(scope="module")
def encode():
    return token_store.piecewise_encoder(queries.vocabulary())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\n\n ", "\t", "\xa0", " ", "　", "\x1c", "\x85", "​", "it's", "'s", "Ab9", "é", "½", "²x",
                                 "_", "...", "漢字", "🙂", "<|endoftext|>", "\x00", "é"]), max_size=12).map("".join) | st.text(max_size=40))
def test_piecewise_ids_equal_whole_text_ids(tokenizer, encode, text):
    assert encode(pa.array(["a b", text, None, text + "\n"])).to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in ("a b", text, "", text + "\n")]


def test_many_texts_with_special_tokens_keep_their_places(tokenizer, encode):
    texts = [f"text {i}<|endoftext|>" if i % 5 else f"only words {i}" for i in range(3000)]
    assert encode(pa.array(texts)).to_pylist() == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode(pa.array([], pa.string())).to_pylist() == []


def test_remembered_words_take_little_memory():
    token_store.piecewise_encoder.cache_clear()
    encode = token_store.piecewise_encoder(queries.vocabulary())
    words = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(40_000)]
    encode(pa.array(["warm up"]))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode(pa.array([" ".join(words)]))
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)


def test_batches_are_cut_by_rows_and_bytes(monkeypatch):
    monkeypatch.setattr(token_store, "BATCH_BYTES", 100)
    monkeypatch.setattr(token_store, "BATCH_ROWS", 4)
    texts = ["a" * 30, None, "b" * 500, "", "c" * 60, "d" * 60, *["e"] * 9]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    parts = list(token_store._bounded_slices(batch))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert all(0 < p.num_rows <= 4 for p in parts)
    assert all(sum(len(t or "") for t in p.column(1).to_pylist()[1:]) <= 100 for p in parts)
    assert list(token_store._bounded_slices(batch.slice(0, 0))) == []


def test_token_files_hold_every_document_in_order(spark, scratch, tokenizer):
    texts = {5: "a b", 3: None, 9: "", 1: "word " * 30_000, 7: "a b", 8: "Ünï\n\n  çode"}
    df = spark.createDataFrame([(i, t, "en", 0) for i, t in texts.items()], "doc_id long, text string, lang string, part int")
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(df, path, queries.vocabulary(), 2, keep=("lang",))
    rows = {r.doc_id: r for r in token_store.token_digests(token_store.read_tokens(spark, path)).collect()}
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_store.write_tokens(df.limit(0), path + "-empty", queries.vocabulary(), 2)
    assert token_store.read_tokens(spark, path + "-empty").count() == 0


def test_token_files_can_be_read_in_part(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "ROW_GROUP_BYTES", 100_000)
    monkeypatch.setattr(token_store, "PAGE_BYTES", 10_000)
    rng = random.Random(9)
    rows = [(i % 2990, " ".join(str(rng.randrange(1000)) for _ in range(i % 400))) for i in range(3000)]  # ten ids occur twice
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, queries.vocabulary(), 2)
    groups = []
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            about = pq.read_metadata(os.path.join(path, name))
            groups += [about.row_group(g) for g in range(about.num_row_groups)]
    assert len(groups) > 4
    for g in groups:
        columns = {g.column(c).path_in_schema.split(".")[0]: g.column(c) for c in range(g.num_columns)}
        assert columns["tokens"].has_dictionary_page
        assert all("DELTA_BINARY_PACKED" in columns[c].encodings and not columns[c].has_dictionary_page for c in ("doc_id", "part_start", "n_tokens"))
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    ranges = sorted((g.column(0).statistics.min, g.column(0).statistics.max) for g in groups)
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))  # a range of ids lies in few row groups
    some = token_store.read_tokens(spark, path).where("doc_id between 5 and 12").select("doc_id", "n_tokens").collect()
    assert sorted(r.doc_id for r in some) == [5, 5, 6, 6, 7, 7, 8, 8, 9, 9, 10, 11, 12]


def test_token_files_keep_the_mixed_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda spark, purpose: os.path.join(scratch, purpose))
    docs = spark.createDataFrame([(i, f"text {i}", "en", "small" if i < 4 else "big") for i in range(400)],
                                 "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    tokens = corpus_pipeline.write_token_files(spark, mixed, "")
    ids = [r.doc_id for r in tokens.orderBy("start").collect()]
    assert ids == [r.doc_id for r in mixed.orderBy(corpus_pipeline.PLACE).collect()]
    copies = len(ids) - len(set(ids))
    assert copies > 50 and sum(a == b for a, b in zip(ids, ids[1:])) < copies / 10


def test_counts_invert_the_poisson_distribution(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "case when id % 10 < 7 then 'big' when id % 10 < 9 then 'small' end source",
                                          "'x' text", "id cdf", "'p' copies")
    rates = {r.source: r for r in poisson_mix.source_rates(docs).collect()}
    assert sum(r.share for r in rates.values()) == pytest.approx(1)
    for r in rates.values():
        exact = np.cumsum([math.exp(k * math.log(r.rate) - r.rate - math.lgamma(k + 1)) for k in range(len(r.cdf))])
        assert np.allclose(r.cdf, exact, atol=1e-12) and r.cdf[-1] == pytest.approx(1)
    out = poisson_mix.mix(docs)
    assert out.columns == docs.columns
    got = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    for s, r in rates.items():
        assert abs(got[s] - r.rate * r.documents) < 5 * math.sqrt(r.rate * r.documents)
    assert sorted(tuple(map(str, r)) for r in out.collect()) == sorted(
        tuple(map(str, r)) for r in poisson_mix.mix(docs.repartition(7)).collect())


def test_every_document_gets_its_own_count(spark):
    docs = spark.range(-50, 3000).selectExpr("id doc_id", "case when id % 3 = 0 then 'a' else 'b' end source")
    rates = {r.source: r for r in poisson_mix.source_rates(docs, epochs=3).collect()}
    got = {r.doc_id: r["count"] for r in poisson_mix.mix(docs, epochs=3, seed=8).groupBy("doc_id").count().collect()}
    for doc in range(-50, 3000):
        point = xxhash.xxh64_intdigest(struct.pack("<q", doc), xxhash.xxh64_intdigest(struct.pack("<i", 8), 42)) >> 11
        mean, count, below = rates["a" if doc % 3 == 0 else "b"].rate, 0, 0.0
        while (below := below + math.exp(-mean) * mean ** count / math.factorial(count)) <= point * 2.0 ** -53:
            count += 1
        assert got.get(doc, 0) == count


def test_very_large_rates_are_drawn_in_parts(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(4)], "doc_id long, source string")
    counts = [r["count"] for r in poisson_mix.mix(docs, epochs=1_000_000).groupBy("doc_id").count().collect()]
    assert len(set(counts)) == 4 and all(abs(n - 1_000_000) < 5000 for n in counts)
    assert len(poisson_mix.source_rates(docs, epochs=1_000_000).first().cdf) < 2000


def test_mix_with_given_weights_and_odd_tables(spark):
    docs = spark.createDataFrame([(i, s, None) for i, s in enumerate(["a"] * 500 + ["b"] * 500 + [None] * 3)], "doc_id long, source string, text string")
    got = {r.source: r["count"] for r in poisson_mix.mix(docs, {"a": 3, "b": 1}, epochs=4).groupBy("source").count().collect()}
    assert set(got) == {"a", "b"} and abs(got["a"] - 3009) < 280 and abs(got["b"] - 1003) < 160
    assert poisson_mix.mix(docs.limit(0)).count() == 0
