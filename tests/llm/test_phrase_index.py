"""Benchmark passages against a direct search for every window (texts made up for the tests)."""

import random
import re

from shopwindow.llm import phrase_index
from shopwindow.llm.phrase_index import contamination, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        terms = _words(item)
        k = min(13, len(terms))
        for s in range(len(terms) - k + 1 if k else 0):
            for at in range(len(words) - k + 1):
                if words[at:at + k] == terms[s:s + k]:
                    hit.update(range(at, at + k))
                    found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def _tables(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "Über", "x9", "naïve", *[f"t{i}" for i in range(40)]]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(40)), (2, text(13)), (10, text(5)), (3, None), (4, "--!"), (5, text(14)), (5, text(20)), (6, "the the " * 10)]
    docs = [None, "", "...", items[0][1], items[2][1].upper(), text(300) + ". " + items[1][1].replace(" ", ",\n") + text(30)]
    docs += [text(rng.randrange(400)) + " " + " ".join(rng.choice(items[:2])[1].split()[rng.randrange(3):]) for _ in range(25)]
    docs += ["the " * 40, text(5000) + " " + items[0][1], "a " + " ".join(items[0][1].split()[:12])]
    return (spark.createDataFrame([(i, t, "e", 1) for i, t in enumerate(docs)], "doc_id long, text string, spans string, id int"),
            spark.createDataFrame([(*i, "q") for i in items], "item_id long, text string, doc_id string"), docs, items)


def _check(spark):
    documents, benchmark, docs, items = _tables(spark)
    got = {r.doc_id: r for r in contamination(find_passages(documents, benchmark)).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == _expected(text, items), i
    return documents, benchmark, docs, items


def test_matches_equal_a_direct_search(spark):
    documents, benchmark, docs, items = _check(spark)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(docs) if not _expected(t, items)[3]}


def test_small_blocks_and_several_passes_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 500)
    monkeypatch.setattr(phrase_index, "PASS_BYTES", 200)
    _check(spark)


def test_repeated_and_missing_ids_keep_their_rows_in_several_passes(spark, monkeypatch):
    items = [" ".join(f"{c}{i}" for i in range(13)) for c in "abcd"]
    docs = spark.createDataFrame([(1, items[0]), (1, items[1] + " end"), (None, items[2]), (None, "none of them")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = lambda: sorted((str(r.doc_id), r.n_words, r["items"]) for r in contamination(find_passages(docs, benchmark)).collect())
    expected = [("1", 13, ["0"]), ("1", 14, ["1"]), ("None", 3, []), ("None", 13, ["2"])]
    assert rows() == expected
    kept = lambda: [(r.doc_id, r.text) for r in drop_contaminated(docs.union(spark.createDataFrame([(1, "clean")], docs.schema)), benchmark).collect()]
    assert sorted(kept(), key=str) == [(1, "clean"), (None, "none of them")]
    monkeypatch.setattr(phrase_index, "PASS_BYTES", 100)
    assert rows() == expected
    assert sorted(kept(), key=str) == [(1, "clean"), (None, "none of them")]


def test_proximity_matches_allow_small_shifts(spark):
    item = " ".join(f"t{i}" for i in range(13))
    moved = item.replace("t6 ", "t6 extra ")
    docs = spark.createDataFrame([(1, moved), (2, item), (3, item.replace("t6 ", "other "))], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.exact) for s in r.spans]
             for r in find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert found[2] == [(0, True)] and found[3] == [] and found[1] and not found[1][0][1]


def test_a_proximity_match_at_the_start_belongs_to_its_own_document(spark):
    terms = [f"t{i}" for i in range(13)]
    before = " ".join(t for t in reversed(terms) if t != "t1")  # makes t1 the rarest term
    swapped = " ".join(["t1", "t0", *terms[2:]])
    docs = spark.createDataFrame([(1, before), (2, swapped)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: [(s.start, s.end, s.exact) for s in r.spans]
             for r in find_passages(docs, spark.createDataFrame([(1, " ".join(terms))], "item_id long, text string")).collect()}
    assert found == {1: [], 2: [(0, 12, False)]}


def test_empty_tables(spark):
    documents, benchmark, docs, _ = _tables(spark)
    assert find_passages(documents.limit(0), benchmark).count() == 0
    assert [r for r in contamination(find_passages(documents, benchmark.limit(0))).collect() if r.n_hit or r.contaminated] == []
