"""Roots and proofs against plain trees in Python, on rows made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from shopwindow.llm import merkle_manifest as mm

SCHEMA = "lang string, doc_id long, leaf string, tree string, root string"  # the last two clash with internal names


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(digests):
    """(root, the other members of every run that each leaf is under, level by level)."""
    proofs, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 2, len(digests))) for i in range(0, len(digests), 2)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [digests[j] for j in run if j != k]
        digests, under = [_hash(*[digests[k] for k in run]) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return digests[0], proofs


def _check(spark, sizes):
    leaves = {name: [_hash(str(name), str(i)) for i in range(n)] for name, n in sizes.items()}
    rows = [(name, i, d, "x", "y") for name, ds in leaves.items() for i, d in enumerate(ds)]
    random.Random(2).shuffle(rows)
    got = mm.with_proofs(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["lang", "doc_id", "leaf", "tree", "subroot", "root", "proof"]
    got = got.withColumn("digest", mm.proof_digest(F.col("proof"))).withColumn("folded", mm.root_from(F.col("leaf"), F.col("proof")))
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree(leaves[n]) for n in names}
    root, above = _tree([trees[n][0] for n in names])
    want = {(n, i): (leaves[n][i], trees[n][0], root, _hash(*trees[n][1][i], *above[k]), root)
            for k, n in enumerate(names) for i in range(sizes[n])}
    assert {(r.lang, r.doc_id): (r.leaf, r.subroot, r.root, r.digest, r.folded) for r in got.collect()} == want


def test_trees_of_many_sizes(spark):
    _check(spark, {None: 3, "": 1, "a": 1025, "b": 2, "é": 5, "z": 8})


def test_one_row_and_a_tree_of_several_blocks(spark):
    _check(spark, {"a": 1})
    _check(spark, {"a": 2049 + 511})


def test_changed_rows_do_not_fit_their_proofs(spark):
    got = mm.with_proofs(spark.createDataFrame([("a", i, _hash(str(i)), "", "") for i in range(9)], SCHEMA))
    folded = got.select("root", mm.root_from(F.sha2("leaf", 256), F.col("proof")).alias("folded"))
    assert folded.where("root = folded").count() == 0


def test_repeated_and_missing_values_have_one_root(spark):
    rows = [(None, None, "b", "", ""), (None, None, "a", "", ""), ("a", 1, None, "", ""), ("a", 1, "c", "", ""), ("a", 1, "c", "", "")]
    roots = [{r.root for r in mm.with_proofs(spark.createDataFrame(rs, SCHEMA)).collect()} for rs in (rows, rows[::-1])]
    assert roots[0] == roots[1] == {_hash(_hash("a", "b"), _hash(_hash("", "c"), _hash("c")))}
    assert mm.with_proofs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digest_separates_values(spark):
    row = spark.createDataFrame([(12, None, "é\n")], "n long, missing string, t string")
    assert row.select(mm.row_digest(F.col("n"), F.col("missing"), F.col("t"))).first()[0] == _hash("2:12", "-", "3:é\n")
