"""Exact and near duplicates against brute force on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import xxhash

from shopwindow.llm import exact_dedup, simhash_dedup
from shopwindow.operators.components import connected_components

SCHEMA = "doc_id long, text string, id string, body string"  # two columns that clash with internal names


def _rows(texts, start=0):
    return [(i + start, t, "x", "y") for i, t in enumerate(texts)]


def test_exact_duplicates_match_grouping_by_stripped_text(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", " ", "A b", "ab\xa0", "ab", "x" * 300_000, "x" * 300_000 + "\n"] + ["copy"] * 40
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(spark.createDataFrame(_rows(texts), SCHEMA)).collect()}
    strip = lambda t: (t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
    for i, t in enumerate(texts):
        group = [j for j, u in enumerate(texts) if strip(u) == strip(t)]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), keep == i)
        assert r.text_sha256 == hashlib.sha256(strip(t).encode()).hexdigest()
    assert len(got) == len(texts)


def test_exact_duplicates_with_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "t", "", ""), (5, "t", "", ""), (5, "t", "", "")]
    got = exact_dedup.duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got) == [
        ("5", 5, 3, True), ("5", 5, 3, True), ("None", 5, 3, False)]
    assert exact_dedup.duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(fps, max_bits):
    """Flood fill over all pairs."""
    label = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if bin(a ^ b).count("1") <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = [None, "", "One", "one two", "Ärger über\xa0alles JETZT hier", "one\x0btwo"]
    for _ in range(60):  # copies that each change one word
        words = base[:]
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(f"v{rng.randrange(50)}" for _ in range(30)) for _ in range(30)]
    got = {r.doc_id: r for r in simhash_dedup.near_duplicate_components(spark.createDataFrame(_rows(texts, 7), SCHEMA)).collect()}
    fps = [_plain_fingerprint(t) for t in texts]
    assert [got[i + 7].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in fps]
    label = _components(fps, 2)
    assert [got[i + 7].component_id - 7 for i in range(len(texts))] == label
    assert len(set(label)) < len(texts) - 20
    kept = simhash_dedup.keep_one_per_component(spark.createDataFrame(_rows(texts, 7), SCHEMA))
    assert kept.columns == ["doc_id", "text", "id", "body"]
    assert {r.doc_id - 7 for r in kept.collect()} == set(label)


def test_long_lists_link_like_all_pairs():
    rng = np.random.default_rng(5)
    fps = np.unique(rng.integers(0, 1 << 16, 1500)).astype(np.int64) - (7 << 40)
    links = simhash_dedup.links_in_list(fps, 2)
    assert len(links) < len(fps)
    near = np.bitwise_count(fps.view(np.uint64)[:, None] ^ fps.view(np.uint64)[None, :]) <= 2
    label = np.arange(len(fps))
    while ((new := np.where(near, label[None, :], len(fps)).min(axis=1)) != label).any():
        label = new
    assert dict(links) == {i: j for i, j in enumerate(label.tolist()) if i != j}


def test_near_duplicates_of_no_rows_and_null_ids(spark):
    assert simhash_dedup.near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "", ""), (3, "a b c", "", ""), (None, "d e f", "", "")]
    got = simhash_dedup.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("3", "3"), ("None", "3"), ("None", "None")]


def test_one_near_copy_stays_whatever_the_ids(spark):
    rows = [(None, "a b c", "", ""), (3, "a b c", "", "first"), (3, "a b c", "", "second"), (4, "a b c", "", ""),
            (None, "d e f", "", ""), (None, "d e f", "", ""), (3, "g h i", "", "")]
    kept = simhash_dedup.keep_one_per_component(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("3", "a b c"), ("3", "g h i"), ("None", "d e f")]


def test_components_follow_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (None, 3), (5000, 4999)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, **{i: 1000 for i in range(1000, 1100)}, 5000: 4999, 4999: 4999}
