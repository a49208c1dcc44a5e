"""Merkle manifest of a dataset: one root that covers every row, and a short proof for each row.

Each group of rows (a language, say) is a binary hash tree over its rows in order of id, and the
groups' roots are the leaves of one more tree.  The trees are computed by time-forward
processing: nodes are visited in the order of their labels, from the leaves up, and each sends
its digest to its parent through a priority queue ordered by the parent's label.  A sweep in the
reversed order then sends every node's proof, its way to the root, down to its children.

A task's queue holds one block of a tree, at most 1,024 messages.  What goes from block to block
is carried by Spark's sorted shuffles, which spill to disk, so neither a large group nor the
whole dataset has to fit into a task.  Each sweep takes one pass for every factor of 1,024 rows.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.operators.numbering import global_row_number
from shopwindow.session import staged

BLOCK_LEVELS = 10
STEPS = "array<struct<before:string,after:string>>"
STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])
NODE = "tree long, at long, size long, digest string"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) over the values: each as its length in UTF-8 bytes, a colon and its text; NULL as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to along its proof; equal to the dataset's root if the row is unchanged."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of the digests that a proof consists of, from the row's neighbour up to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def levels_of(size: int) -> int:
    """Levels of a block above its nodes, in a tree that has ``size`` nodes on this level."""
    return min(BLOCK_LEVELS, (size - 1).bit_length())


def sweep_up(digests: list[str], levels: int) -> tuple[dict, str]:
    """(children's digests by their parent's label, digest of the block); a label is (level, place)."""
    queue = [((1, i >> 1), i, d) for i, d in enumerate(digests)] if levels else []  # ordered, so a heap
    families, digest = {}, digests[0]
    while queue:
        label, family = queue[0][0], []
        while queue and queue[0][0] == label:
            family.append(heappop(queue)[2])
        families[label] = family
        digest = hashlib.sha256("".join(family).encode()).hexdigest()
        level, place = label
        if level < levels:
            heappush(queue, ((level + 1, place >> 1), place, digest))
    return families, digest


def sweep_down(families: dict, levels: int, count: int, above: list) -> list[list]:
    """The proof of each of the block's ``count`` nodes, given what leads from the block to the root."""
    queue, proofs = [(-levels, 0, above)], [above] * count
    while queue:
        level, place, steps = heappop(queue)
        if level == 0:
            proofs[place] = steps
            continue
        family = families[-level, place]
        for i in range(len(family)):
            step = ("".join(family[:i]), "".join(family[i + 1:]))
            heappush(queue, (level + 1, 2 * place + i, [step, *steps]))
    return proofs


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("at", BLOCK_LEVELS)).groupBy("tree", "block")


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the levels above them, each one block higher; the last has one node per tree."""
    def parent(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = block["size"][0].as_py()
        digest = sweep_up(block["digest"].to_pylist(), levels_of(size))[1]
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1],
                         "size": pa.array([-(-size >> BLOCK_LEVELS)], pa.int64()), "digest": pa.array([digest])})

    found = [nodes]
    while len(found) == 1 or largest > 1:
        found.append(staged(_blocks(found[-1].select("tree", "at", "size", "digest")).applyInArrow(parent, NODE), "tree-level"))
        largest = -(-largest >> BLOCK_LEVELS)
    return found


def _descend(levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """The nodes of the lowest level with ``proof``, and ``subroot`` and ``root`` as ``known`` for the highest."""
    def pass_on(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        height = levels_of(nodes["size"][0].as_py())
        families = sweep_up(nodes["digest"].to_pylist(), height)[0]
        steps = [(s["before"], s["after"]) for s in above["proof"][0].as_py()]
        proofs = sweep_down(families, height, len(nodes), steps)
        ends = [0]
        for p in proofs:
            ends.append(ends[-1] + len(p))
        sides = [pa.array([s[k] for p in proofs for s in p], pa.string()) for k in (0, 1)]
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, fields=list(STEP_TYPE)))
        same = {c: pa.array([above[c][0].as_py()] * len(nodes), pa.string()) for c in ("subroot", "root")}
        return nodes.drop_columns("block").append_column("subroot", same["subroot"]).append_column(
            "root", same["root"]).append_column("proof", proof)

    for nodes in reversed(levels[:-1]):
        shape = nodes.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.lit(None).cast(STEPS).alias("proof")).schema
        upper = known.select("tree", F.col("at").alias("block"), "subroot", "root", "proof").groupBy("tree", "block")
        known = _blocks(nodes).cogroup(upper).applyInArrow(pass_on, shape)
    return known


def with_proofs(rows: DataFrame, tree_col: str = "lang", id_col: str = "doc_id", digest_col: str = "leaf") -> DataFrame:
    """``rows`` with their group's root ``subroot``, the dataset's ``root`` and their ``proof``.

    Rows of one ``tree_col`` value form a tree, in ascending order of id.  Two neighbours on a
    level make a node of the next, and a last one without a neighbour makes one alone.  The
    roots of the groups, in ascending order of their names, make the last tree.  A proof lists,
    for each level, the digests that stand before and after the row's own.

    A NULL group or id comes first; rows that share an id are ordered by their digests, so
    repeated rows give one defined root.  A NULL digest counts as empty text.  No rows give no rows.
    Columns named ``subroot``, ``root`` or ``proof`` are replaced.  Pass digests, not texts: all
    columns are sorted.
    """
    rows = rows.drop("subroot", "root", "proof")
    leaves = rows.select(F.col(tree_col).alias("name"), F.col(id_col).alias("id"), F.coalesce(digest_col, F.lit("")).alias("digest"),
                         F.struct("*").alias("row"))
    order = [F.col(c).asc_nulls_first() for c in ("name", "id", "digest")]
    placed = global_row_number(leaves, order, "place")
    trees = staged(placed.groupBy("name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "trees")
    trees = staged(global_row_number(trees, [F.col("name").asc_nulls_first()], "tree"), "numbered-trees")
    largest, count = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    named = trees.select(F.col("name").alias("_name"), (F.col("tree") - 1).alias("tree"), "first", "size")
    nodes = placed.join(named, F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "row")
    levels = _climb(nodes, largest)
    crown = _climb(levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                     F.lit(count).cast("long").alias("size"), "digest"), count)
    top = crown[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof"))
    subroots = _descend(crown, top).select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"),
                                           F.col("digest").alias("subroot"), "root", "proof")
    return _descend(levels, subroots).select("row.*", "subroot", "root", "proof")
