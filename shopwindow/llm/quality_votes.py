"""Quality scores by the votes of the most similar labelled documents.

A text becomes counts of terms: hashed three-byte sequences (what it says), sequences of
character classes (how it is written) and words that repeat those just before them.  A
truncated singular value decomposition of a labelled sample turns the counts into short
latent-semantic vectors.  The sample's vectors and labels are broadcast; every document is
compared with all of them, block by block, and its nearest neighbours vote with weights that
grow with their cosine.  Sample size and vector length are parameters, so the model's size is
fixed whatever the size of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.common import release_memory, texts_of
from shopwindow.session import staged

CLASSES, HASHED, LAGS = 13, 4096, (1, 2, 3)
FORMS = CLASSES ** 3
TERMS = FORMS + HASHED + len(LAGS)
REPEAT_WEIGHT = 10.0
CHUNK = 1 << 20  # bytes of a text counted at a time
BLOCK = 256  # documents compared at a time


def _character_class(c: int) -> int:
    """Lower case, upper case, digit, space, line end, byte classes of UTF-8, kinds of punctuation."""
    kinds = ["", "", "", "0123456789", " ", "\t\n\x0b\x0c\r", "", "", ".,", "!?", "'\"-:;()", "|<>{}[]/\\=_"]
    if c >= 128:
        return 6 if c >= 192 else 7
    if chr(c).isalpha():
        return 1 if chr(c).islower() else 2
    return next((k for k, chars in enumerate(kinds) if chr(c) in chars), 12)


_CLASS = np.array([_character_class(c) for c in range(256)], np.int32)


def term_counts(text: str) -> np.ndarray:
    """Counts per thousand three-character sequences, damped by a logarithm; zeros for a text of under three bytes."""
    data, out, total = text.encode("utf-8", "surrogatepass"), np.zeros(TERMS), 0
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK + 2]
        if len(part) < 3:
            break
        kinds = _CLASS[np.frombuffer(part, np.uint8)]
        lower = part.lower()
        chars = np.frombuffer(lower, np.uint8).astype(np.uint32)
        out[:FORMS] += np.bincount((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], minlength=FORMS)
        hashed = ((chars[:-2] * 961 + chars[1:-1] * 31 + chars[2:]) * np.uint32(2654435761)) >> 20
        out[FORMS:FORMS + HASHED] += np.bincount(hashed, minlength=HASHED)
        words = lower.split()
        for k, lag in enumerate(LAGS):
            out[FORMS + HASHED + k] += sum(map(bytes.__eq__, words, words[lag:]))
        total += len(part) - 2
    return np.log1p(out * (1000 / max(total, 1)))


@dataclass(frozen=True)
class VoteModel:
    projection: np.ndarray  # terms x dimensions, with the terms' weights
    vectors: np.ndarray     # labelled documents x dimensions, of length one
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        z = counts.astype(np.float32) @ self.projection
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The neighbours' weighted share of label 1; the labels' mean where nothing is similar."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0).astype(np.float64) ** self.sharpness
        sums = weight.sum(axis=1)
        share = (weight * self.labels[nearest]).sum(axis=1) / np.where(sums > 0, sums, 1)
        return np.clip(np.where(sums > 0, share, self.labels.mean()), 0, 1)


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, dimensions: int = 64, neighbours: int = 15,
          sharpness: float = 8.0, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> VoteModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the ids and labels 0 or 1; rows with a NULL in either are left out.  Without
    any labelled document the model scores everything 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = staged(known.orderBy(F.xxhash64("id"), "id", "label").limit(sample), "labelled-sample")
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [term_counts(t) for t in texts_of(b.column(0))]
            where = [np.flatnonzero(r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [b.column(1), b.column(2), pa.array(where, pa.list_(pa.int32())),
                 pa.array([r[w] for r, w in zip(rows, where)], pa.list_(pa.float32()))], names=["label", "id", "terms", "counts"])

    id_type = documents.schema[id_col].dataType.simpleString()
    rows = docs.join(chosen, "id").select("text", "label", "id").mapInArrow(
        run, f"label int, id {id_type}, terms array<int>, counts array<float>").toPandas().sort_values(["id", "label"])
    x = np.zeros((len(rows), TERMS), np.float32)
    for i, (terms, counts) in enumerate(zip(rows["terms"], rows["counts"])):
        x[i, terms] = counts
    seen = (x > 0).sum(axis=0)
    weight = np.where(seen > 1, np.maximum(np.log((1 + len(x)) / (1 + seen)), 0.05), 0).astype(np.float32)
    weight[FORMS + HASHED:] *= REPEAT_WEIGHT
    x *= weight
    # randomised subspace iteration: the leading right singular vectors without a large square matrix
    k = min(dimensions, *x.shape)
    basis = np.random.default_rng(0).standard_normal((TERMS, min(k + 16, max(len(x), 1)))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(x.T @ (x @ basis))[0] if len(x) else basis
    right = np.linalg.svd(x @ basis, full_matrices=False)[2][:k] if len(x) else np.zeros((1, basis.shape[1]), np.float32)
    model = VoteModel((weight[:, None] * (basis @ right.T)).astype(np.float32), np.zeros((0, 1), np.float32),
                      rows["label"].to_numpy(np.float64), neighbours, sharpness)
    vectors = (x @ (basis @ right.T)) if len(x) else model.vectors
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return VoteModel(model.projection, vectors.astype(np.float32), model.labels, neighbours, sharpness)


def with_score(documents: DataFrame, model: VoteModel, name: str = "score", text_col: str = "text") -> DataFrame:
    """``documents`` with ``name``: how likely label 1 is, from 0 to 1; a NULL text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            found = [shared.value.score(np.array([term_counts(t or "") for t in part.iloc[i:i + BLOCK]]))
                     for i in range(0, len(part), BLOCK)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")
        release_memory()  # the process lives on

    return documents.withColumn(name, score(F.col(text_col).cast("string")))
