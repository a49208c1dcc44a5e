"""Measures against plain Python, and the estimation against votes drawn with known rates; texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopwindow.llm import quality_rules as qr

SCHEMA = "doc_id long, text string, id string, n_words string, votes string"  # the last three clash with internal names


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(inside)


def test_measures_match_plain_counting(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a b c a b c", "a a a a", "x\xa0y ünï\x0bcode\r\n\n|$|\n|$|\n |$|", "é 😀 😀 😀 😀.", "w " * 30_000]
    texts += [" ".join(rng.choice("abcde") + rng.choice(["", "", "\n", "\r", "#"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in qr.judge(rows).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want, r = _measures(t), got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 50 or 100 * want[5] > 50 * want[0]) and not (r.base_failed and r.kept)


def test_estimation_finds_the_rates_of_drawn_votes(spark):
    rng = random.Random(1)
    rates = {True: [0.98, 0.95, 0.9, 0.99, 0.97, 0.93, 0.9], False: [0.5, 0.3, 0.6, 0.4, 0.2, 0.7, 0.5]}
    rows = []
    for _ in range(20_000):
        good = rng.random() < 0.7
        rows.append((good, [rng.choice([0, 1, 1]) * (1 if rng.random() < p else -1) for p in rates[good]]))
    voted = spark.createDataFrame(rows, "good boolean, votes array<int>")
    found = qr.estimate(voted)
    assert found.share == pytest.approx(0.7, abs=0.03)
    assert found.good == pytest.approx(rates[True], abs=0.03) and found.bad == pytest.approx(rates[False], abs=0.05)
    values = lambda v: F.array(*map(F.lit, v))
    p = qr.probability(F.col("votes"), F.lit(found.share), values(found.good), values(found.bad))
    assert voted.where((p >= 0.5) == F.col("good")).count() > 0.9 * len(rows)


def test_prose_is_kept_and_symbol_noise_is_not(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9)))
    prose = lambda: " ".join(word() + (". The" if i % 12 == 11 else "") for i in range(150)) + ". "
    rows = [(i, prose() if i % 10 else re.sub(r"\b ", "### ", prose()), "", "", "") for i in range(300)]
    got = {r.doc_id: r.kept for r in qr.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept == bool(i % 10) for i, kept in got.items())


def test_no_rows_and_repeated_ids(spark):
    assert qr.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a", "", "", ""), (None, "a", "", "", ""), (4, "b " * 60, "", "", ""), (4, "b " * 60, "", "", "")]
    assert sorted((str(r.doc_id), r.kept) for r in qr.judge(spark.createDataFrame(rows, SCHEMA)).collect()) == [
        ("4", False), ("4", False), ("None", False), ("None", False)]
