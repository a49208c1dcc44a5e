"""Hard negatives for contrastive training: rows of other labels that look almost as close as a positive.

Anchors that point in similar directions form a cluster, and each cluster has one list of
candidates that all its anchors share.  The list is ordered by an upper bound of the inner
product that holds for every member: a candidate can be no closer to an anchor than its angle to
the cluster's centre, less the angle of the member farthest from that centre.  Every anchor walks
the list and stops for good once the bound falls below the worst result it still needs, so its
results are exact.

Candidates stay where they are stored: each task orders and walks the lists over its own rows,
and only its best few per anchor cross the network.  Anchors are broadcast in groups of limited
size, one pass over the table per group.  A group's members are also candidates for each other;
what they find at once gives every task a floor, so that it reports only results that can last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import releasing
from shopwindow.session import staged

ANCHOR_BYTES = 16 << 20  # vectors of the anchors that one pass broadcasts
CHUNK = 1 << 15          # candidates whose lists are ordered at a time
STEP = 1 << 10           # candidates that an anchor compares at a time
CLUSTER_SIZE = 512       # anchors per cluster, on average
SATURATION = 1 << 24     # largest component after scaling, so that inner products fit into 64 bits
NONE, TOP = -(1 << 62), 1 << 62  # below and above every score
FOUND = "anchor long, slot int, id long, label int, score long"


def quantised(vectors: DataFrame, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding",
              label_col: str = "label") -> DataFrame:
    """(id, label, vector of integers): each component times ``scale``, rounded down.

    Rows with a NULL id, label or vector, or with a NULL, NaN or infinite component, are left out.
    """
    whole = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(SATURATION))), F.lit(-float(SATURATION)))).cast("int")
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(whole)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                    F.transform(vector_col, scaled).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; the components that a shorter one lacks are 0."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of rows; floating point does it as long as every sum stays below 2^53."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2.0 ** 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


@dataclass
class Wanted:
    """What one group of anchors looks for: the ``keep`` best rows in each of its slots.

    A slot takes scores from ``low`` to ``high``, of the anchor's label or of the others.
    """
    ids: np.ndarray      # anchors
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray      # anchors x slots
    high: np.ndarray
    same_label: bool
    keep: int
    floor: np.ndarray    # anchors x slots: a score that at least ``keep`` rows of the slot reach
    clusters: list[tuple[np.ndarray, np.ndarray, float]]  # members, centre, widest angle to the centre


def clusters_of(vectors: np.ndarray, rounds: int = 8) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Anchors grouped by direction (k-means on the unit sphere): members, centre, widest angle."""
    unit = _unit(vectors)
    count = max(1, len(unit) // CLUSTER_SIZE)
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)] if len(unit) else unit
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centres)
    nearest = (unit @ centres.T).argmax(axis=1)
    out = []
    for c in range(len(centres)):
        members = np.flatnonzero(nearest == c)
        if len(members):
            out.append((members, centres[c], float(np.arccos(np.clip(unit[members] @ centres[c], -1, 1)).max())))
    return out


class Best:
    """The best rows so far, per anchor and slot, in order of score and id."""

    def __init__(self, wanted: Wanted):
        shape = (*wanted.low.shape, wanted.keep)
        self.scores = np.full(shape, NONE)
        self.ids = np.full(shape, TOP)
        self.labels = np.zeros(shape, np.int32)

    def add(self, anchor: int, slot: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        scores, ids, labels = (np.concatenate([kept[anchor, slot], new]) for kept, new in (
            (self.scores, scores), (self.ids, ids), (self.labels, labels)))
        order = np.lexsort((ids, -scores))[:self.scores.shape[2]]
        self.scores[anchor, slot], self.ids[anchor, slot], self.labels[anchor, slot] = scores[order], ids[order], labels[order]


def walk_lists(wanted: Wanted, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Add one chunk of candidates to ``best``; returns how many pairs had to be compared."""
    norms, compared = np.linalg.norm(vectors, axis=1), 0
    reach = np.linalg.norm(wanted.vectors, axis=1)
    for members, centre, widest in wanted.clusters:
        angle = np.arccos(np.clip(_unit(vectors) @ centre, -1, 1)) - widest
        bound = norms * np.cos(np.maximum(angle, 0)) + 1e-6 * norms  # a little more than rounding can take away
        shared = np.argsort(-bound, kind="stable")
        for at in range(0, len(shared), STEP):
            # what an anchor still needs in a slot: more than its floor, its worst result so far or the slot's limit
            needed = np.maximum(np.maximum(best.scores[members, :, -1], wanted.floor[members]), wanted.low[members])
            going = (reach[members] * bound[shared[at]])[:, None] >= needed
            members, needed = members[going.any(axis=1)], needed[going.any(axis=1)]
            if not len(members):
                break
            part = shared[at:at + STEP]
            compared += len(members) * len(part)
            scores = _products(wanted.vectors[members], vectors[part])
            fits = (wanted.labels[members][:, None] == labels[part]) == wanted.same_label
            fits &= wanted.ids[members][:, None] != ids[part]
            for slot in range(needed.shape[1]):
                ok = fits & (scores >= needed[:, slot, None]) & (scores <= wanted.high[members, slot, None])
                for i in np.flatnonzero(ok.any(axis=1)):
                    hit = np.flatnonzero(ok[i])
                    best.add(members[i], slot, scores[i, hit], ids[part[hit]], labels[part[hit]])
    return compared


def _search(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """The ``keep`` best candidates of every anchor and slot among ``rows``, with their ``place`` from 1."""
    best = Best(wanted)
    walk_lists(wanted, best, wanted.ids, wanted.labels, wanted.vectors)
    wanted.floor = best.scores[:, :, -1]
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        found = Best(w)
        for b in batches:
            for at in range(0, len(b), CHUNK):
                part = b.slice(at, CHUNK)
                walk_lists(w, found, part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2), w.vectors.shape[1]))
        anchor, slot, place = np.nonzero(found.scores > NONE)
        for at in range(0, len(anchor), 1 << 16):
            a, s, p = (x[at:at + (1 << 16)] for x in (anchor, slot, place))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (w.ids[a], s.astype(np.int32), found.ids[a, s, p], found.labels[a, s, p], found.scores[a, s, p])],
                names=["anchor", "slot", "id", "label", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return rows.mapInArrow(releasing(run), FOUND).withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted.keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   share: Sequence[int] = (30, 90), anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """The nearest rows of other labels for each anchor and each of its ``positives`` nearest rows of the same label.

    ``rows`` come from ``quantised``; those with ``is_anchor`` are the anchors.  A negative's score (inner product with the
    anchor) lies between the two percentages ``share`` of the positive's.  Higher scores come
    first, then smaller ids; ``rank`` counts from 1.  Fewer fitting rows give fewer results.

    Anchors that repeat an id count once (the smallest label and vector); a row that repeats
    another's id is a row of its own, but never a result of the anchor with that id.  Shorter
    vectors are filled up with zeros.  No rows or no anchors give no result.
    """
    spark = rows.sparkSession
    rows = staged(rows, "vectors")
    chosen = staged(rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"), "anchors")
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    groups = max(1, -(-chosen.count() * max(width, 1) * 8 // anchor_bytes))
    low, high = share
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    parts = []
    for group in range(groups if width else 0):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).orderBy("id").toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels = (table[c].to_numpy() for c in ("id", "label"))
        vectors = _matrix(table["vector"].combine_chunks(), width)
        clusters = clusters_of(vectors)

        def wanted(least: np.ndarray, most: np.ndarray, same: bool, keep: int) -> Wanted:
            return Wanted(ids, labels, vectors, least, most, same, keep, np.full_like(least, NONE), clusters)

        near = staged(_search(rows, wanted(np.full((len(ids), 1), NONE), np.full((len(ids), 1), TOP), True, positives)), "positives")
        pairs = near.select("anchor", "place", "id", "score").toArrow()
        at, slot, score = np.searchsorted(ids, pairs["anchor"].to_numpy()), pairs["place"].to_numpy() - 1, pairs["score"].to_numpy()
        # percentages of whole numbers, rounded towards the inside; a slot without a positive takes nothing
        least, most = np.full((len(ids), positives), TOP), np.full((len(ids), positives), NONE)
        least[at, slot], most[at, slot] = -(-low * score // 100), high * score // 100
        far = _search(rows, wanted(least, most, False, negatives)).select("anchor", (F.col("slot") + 1).alias("place"), F.col("place").alias("rank"),
                                                                          F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        parts.append(staged(far.join(near.select("anchor", "place", "id", "score"), ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
            "negative_id", F.col("score").alias("positive_score"), "negative_score"), "hard-negatives"))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
