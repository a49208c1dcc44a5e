"""Hard negatives against scoring every pair, on vectors made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shopwindow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"  # the last two clash with internal names


def _expected(rows, every=7, positives=5, negatives=10):
    kept = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab, *_ in rows
            if i is not None and lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in [r for r in kept if r[0] % every == 0]:
        scored = sorted(((-dot(a[2], r[2]), r[0], r[1]) for r in kept if r[0] != a[0]))
        for s, pos, _ in [x for x in scored if x[2] == a[1]][:positives]:
            fit = [x for x in scored if x[2] != a[1] and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(a[0], pos, k + 1, x[1], -s, -x[0]) for k, x in enumerate(fit)]
    return sorted(out)


def _mined(spark, rows, **options):
    table = hn.quantised(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in hn.hard_negatives(table, F.col("id") % 7 == 0, **options).collect())


def _vectors(rng, n, kinds, spread=0.4):
    """Vectors around a few directions, as float32 values."""
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(kinds)]
    short = lambda x: round(x * 64) / 64
    return [(i, [short(c + rng.gauss(0, spread)) for c in centres[i % kinds]], (i * 13 // 5) % 4, "x", "y") for i in range(n)]


@pytest.mark.parametrize("options", [{}, {"anchor_bytes": 3000}])
def test_same_as_scoring_every_pair(spark, options):
    rows = _vectors(random.Random(4), 400, 6)
    assert _mined(spark, rows, **options) == _expected(rows)


def test_copies_ties_and_unusable_rows(spark):
    rng = random.Random(8)
    rows = _vectors(rng, 60, 3)
    rows += [(100 + i, rows[14][1], i % 3, "x", "y") for i in range(90)]  # one vector many times
    rows += [(301, None, 1, "", ""), (302, [0.5, None], 1, "", ""), (303, [float("nan")] * 8, 1, "", ""), (304, [float("inf")] * 8, 0, "", ""),
             (305, [1.0] * 8, None, "", ""), (None, [1.0] * 8, 1, "", ""), (308, [0.0] * 8, 1, "", ""), (309, [], 2, "", ""), (315, [1.0, 1.0], 2, "", "")]
    assert _mined(spark, rows) == _expected(rows)


def test_few_or_no_rows(spark):
    assert _mined(spark, []) == []
    assert _mined(spark, [(7, [1.0], 1, "", "")]) == []
    assert _mined(spark, [(8, [1.0], 1, "", ""), (9, [1.0], 2, "", "")]) == []
    assert _mined(spark, [(7, [1.0], 1, "", ""), (8, [1.0], 1, "", ""), (9, [0.5], 2, "", "")]) == [(7, 8, 1, 9, 65536, 32768)]


def test_repeated_ids_never_answer_their_own_anchor(spark):
    rows = [(7, [1.0], 1, "", ""), (7, [1.0], 1, "", ""), (7, [1.0], 2, "", ""), (8, [1.0], 1, "", ""), (9, [0.5], 2, "", ""), (9, [0.5], 2, "", "")]
    assert _mined(spark, rows) == [(7, 8, 1, 9, 65536, 32768), (7, 8, 2, 9, 65536, 32768)]


def test_most_pairs_are_never_compared_when_directions_differ():
    import numpy as np
    rng = np.random.default_rng(1)
    centres = np.eye(32) * 100
    rows = np.rint(np.repeat(centres, 400, axis=0) + rng.normal(0, 2, (12800, 32)))
    ids, labels = np.arange(len(rows)), np.zeros(len(rows), np.int32)
    members = np.arange(0, len(rows), 5)
    low = np.full((len(members), 1), hn.NONE)
    wanted = hn.Wanted(members, labels[members], rows[members], low, -low, True, 5, low.copy(), hn.clusters_of(rows[members]))
    best = hn.Best(wanted)
    compared = hn.walk_lists(wanted, best, ids, labels, rows)
    assert compared < 0.5 * len(members) * len(rows)
    scores = (rows[members[:50]] @ rows.T).astype(int)
    scores[np.arange(50), members[:50]] = -10 ** 9
    assert (np.sort(scores, axis=1)[:, :-6:-1] == best.scores[:50, 0]).all()
