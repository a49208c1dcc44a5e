"""Quality votes: held-out accuracy on the test tables, exact neighbours, and odd rows made up for the test."""

import numpy as np

from shopwindow.llm import quality_votes, queries
from shopwindow.llm.common import table


def test_held_out_accuracy(spark, sf01):
    scores = queries.quality_scores(spark, sf01)
    rows = scores.join(table(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    low = [r for r in rows if r.quality == 0]
    assert len(low) > 5 and sum(r.predicted == 0 for r in low) >= 0.9 * len(low)
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in scores.collect())


def test_votes_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    counts, labels = rng.random((40, 12)), rng.integers(0, 2, 40).astype(float)
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    model = quality_votes.VoteModel(np.eye(12, dtype=np.float32), vectors.astype(np.float32), labels, 5, 8.0)
    for x, got in zip(counts[::-1] ** 2, model.score(counts[::-1] ** 2)):
        cosine = vectors @ x / np.linalg.norm(x)
        near = np.argsort(-cosine)[:5]
        assert abs(got - (cosine[near] ** 8 @ labels[near]) / (cosine[near] ** 8).sum()) < 1e-4


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "Some plain words.", 1.0), (3, "Some plain words.", 1.0), (None, "§$% " * 90_000, 1.0)],
                                 "doc_id long, text string, label double")
    labels = spark.createDataFrame([(3, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality_votes.train(docs, labels)
    got = quality_votes.with_score(docs, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got) and got[2].score == 1
    assert {r.score for r in quality_votes.with_score(docs, quality_votes.train(docs, labels.limit(0))).collect()} == {0.5}
    assert quality_votes.with_score(docs.limit(0), model).count() == 0
