"""Near duplicates by SimHash: fingerprints of 64 bits, linked when few bits differ.

Two fingerprints within two bits differ in at most two of their eight bytes, so they share at
least six positional bytes.  The inverted index therefore has a list for every choice of six
positions and their byte values: whoever reaches the guaranteed count of shared bytes meets in
a list, and nobody else does.  Such a list fixes 48 bits, which bounds it at 65,536 different
fingerprints however large the corpus; its members are then verified bit by bit.  A group of
copies is one fingerprint, and a list yields a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.common import ROW, releasing, texts_of, with_row_numbers
from shopwindow.operators.components import connected_components
from shopwindow.session import staged

HASH_SEED = 42
BLOCK = 1 << 16  # shingles tallied at a time
PAIRWISE = 256  # lists up to this length are compared member by member


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased and words are separated by ASCII white space, in UTF-8 bytes.  A bit is
    set when more than half of the shingle hashes (repeats included) have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    ones = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, n, BLOCK):
        part = words[at:min(at + BLOCK, n) + k - 1]
        hashes = np.array([digest(join(x), HASH_SEED) for x in zip(*(part[i:] for i in range(k)))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as long) of every whole text; NULL texts count as empty."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("fp")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t, shingle_words) for t in texts_of(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    return rows.mapInArrow(releasing(run), schema)


def links_in_list(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect exactly the members joined by chains of at most ``max_bits`` steps."""
    n = len(fps)
    label = np.arange(n)
    bits = fps.astype(np.int64).view(np.uint64)
    if n <= PAIRWISE:
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
        neighbours = lambda: np.where(near, label[None, :], n).min(axis=1)
    else:  # the members differ in few bit positions only: look up each neighbour instead of comparing all
        differing = np.bitwise_or.reduce(bits ^ bits[0])
        flips = [np.uint64(1 << b) for b in range(64) if int(differing) >> b & 1]
        masks = [np.bitwise_or.reduce(np.array(c, np.uint64)) for r in range(1, max_bits + 1) for c in combinations(flips, r)]
        order = np.argsort(bits)
        ranked = bits[order]
        places = []
        for m in masks:
            at = np.minimum(np.searchsorted(ranked, bits ^ m), n - 1)
            hit = np.flatnonzero(ranked[at] == bits ^ m)
            if len(hit):
                places.append((hit, order[at[hit]]))

        def neighbours():
            out = label.copy()
            for mine, other in places:
                out[mine] = np.minimum(out[mine], label[other])
            return out
    while True:
        new = neighbours()
        new = new[new]  # jump to the label's own label
        if (new == label).all():
            break
        label = new
    return [(i, int(j)) for i, j in enumerate(label) if i != j]


def near_duplicate_components(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) per document.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` (0 to 7)
    differing bits.  Texts without words have fingerprint zero and link like any other.  A row
    with a NULL id gets its component, but never names one unless all its members are NULL.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be 0 to 7")
    marked = staged(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    # one row per fingerprint, named by its smallest id: copies never meet as pairs
    names = staged(marked.groupBy("fp").agg(F.min("id").alias("name")), "fingerprint-names")
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    lists = (names.select("fp", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_list("fp").alias("fps"))
             .where(F.size("fps") > 1).select("fps"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a, c = [], []
            for row in b.column(0):
                fps = np.sort(row.values.to_numpy(zero_copy_only=False))
                for i, j in links_in_list(fps, max_bits):
                    a.append(fps[i])
                    c.append(fps[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(c, pa.int64())], names=["a", "b"])

    found = connected_components(lists.mapInArrow(releasing(verify), "a long, b long"))
    linked = names.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = linked.groupBy("component").agg(F.min("name").alias("component_id"))
    classes = staged(linked.join(smallest, "component").select("fp", "component_id"), "fingerprint-classes")
    return marked.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_component(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that share that id one stays; a row without an id stays only if no other row of its group has one.
    """
    rows = with_row_numbers(documents)
    name = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    found = near_duplicate_components(rows.select(name.alias("name"), F.col(text_col).alias("text")), shingle_words, max_bits, "name", "text")
    dropped = staged(found.where("name.row <> component_id.row").select(F.col("name.row").alias(ROW)), "near-copies")
    return rows.join(dropped, ROW, "left_anti").select(*documents.columns)
