"""Find test passages in training documents with a positional inverted index.

Documents are indexed in blocks of about half a million words, one stored row per block.  A word's
place is its number within the block, with gaps between documents, and the index keeps for
every test term the ordered places where it occurs.  A phrase is found by shifting each term's
list back by the term's offset in the phrase and intersecting, starting from the rarest terms,
so most phrases end after one or two short lists.  With ``slop`` the same intersection also
tells where all terms occur near their expected places (a proximity match).

Test items are handled in passes of bounded size, each with the index of its own vocabulary,
so that what is broadcast does not grow with the test set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.common import ROW, releasing, texts_of, with_row_numbers
from shopwindow.session import staged

BLOCK_WORDS = 1 << 19
PASS_BYTES = 32 << 20  # text of the test items that one pass holds in memory
# A-Z become a-z; every other ASCII character but a-z and 0-9 separates words
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

INDEX_SCHEMA = ("doc_ids array<{id}>, doc_starts array<int>, doc_words array<int>, "
                "terms array<int>, ends array<int>, places array<int>")
MATCH_SCHEMA = "doc_id {id}, n_words long, spans array<struct<item_id:string,start:int,end:int,exact:boolean>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TABLE).split()


def build_index(documents: DataFrame, vocabulary: list[bytes], gap: int) -> DataFrame:
    """One row per block of documents (columns id, text): its documents, and the places of each term."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    id_type = documents.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(shared.value)}
        ids, starts, lengths, found, at = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            places = np.concatenate([p for p, _ in found])
            terms = np.concatenate([t for _, t in found])
            order = np.argsort(terms, kind="stable")
            present, counts = np.unique(terms, return_counts=True)
            parts = [pa.array(ids, id_arrow), *(pa.array(x, pa.int32()) for x in (
                starts, lengths, present, np.cumsum(counts), places[order]))]
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(p)], p) for p in parts], names=names)

        names = ["doc_ids", "doc_starts", "doc_words", "terms", "ends", "places"]
        for b in batches:
            id_arrow = b.schema.field(0).type
            for doc, text in zip(b.column(0), texts_of(b.column(1))):
                words = words_of(text)
                terms = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                known = np.flatnonzero(terms >= 0)
                found.append(((known + at).astype(np.int32), terms[known]))
                ids.append(doc.as_py())
                starts.append(at)
                lengths.append(len(words))
                at += len(words) + gap
                if at >= BLOCK_WORDS:
                    yield block()
                    ids, starts, lengths, found, at = [], [], [], [], 0
        if ids:
            yield block()

    return documents.select("id", "text").mapInArrow(releasing(run), INDEX_SCHEMA.format(id=id_type))


def _intersect(starts: np.ndarray, places: np.ndarray, offset: int, slop: int) -> np.ndarray:
    """The phrase starts for which a place lies within ``slop`` of the term's expected one."""
    at = np.searchsorted(places, starts + (offset - slop))
    inside = at < len(places)
    return starts[inside][places[at[inside]] <= starts[inside] + (offset + slop)]


def windows_of(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first term, number of terms, item) of every window over items that stand one after the other."""
    item = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    size = np.minimum(lengths, window).astype(np.int32)[item]
    starts = np.flatnonzero(np.cumsum(lengths)[item] - np.arange(len(item)) >= size).astype(np.int32)
    return starts, size[starts], item[starts]


def search_block(lists: dict[int, np.ndarray], terms: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                 slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the window, exact places, near places) for each window of ``terms`` that occurs.

    ``lists`` maps a term to its ordered places in the block.
    """
    frequency = np.zeros(int(terms.max(initial=-1)) + 1, np.int32)
    for term, places in lists.items():
        frequency[term] = len(places)
    frequency = frequency[terms]
    absent = np.concatenate([[0], np.cumsum(frequency == 0, dtype=np.int32)])
    for w in np.flatnonzero(absent[starts + sizes] == absent[starts]):
        part = slice(starts[w], starts[w] + sizes[w])
        phrase, rarest = terms[part], np.argsort(frequency[part], kind="stable")
        near = lists[phrase[rarest[0]]].astype(np.int64) - rarest[0]
        for o in rarest[1:]:
            near = _intersect(near, lists[phrase[o]], o, slop)
            if not len(near):
                break
        exact = near
        for o in rarest[1:] if slop else ():
            exact = _intersect(exact, lists[phrase[o]], o, 0)
        if len(near):
            yield int(w), exact, np.setdiff1d(near, exact)


def _runs(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """The covered stretches of windows of one length that begin at ``starts``."""
    starts = np.unique(starts)
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    for part in np.split(starts, cut):
        yield int(part[0]), int(part[-1]) + length


def search(index: DataFrame, items: list[tuple[str, np.ndarray]], window: int, slop: int) -> DataFrame:
    """Per document: id, n_words and the spans (item, first word, end, exact) found in it.

    Each word of the items is sent to the tasks once; they cut the windows themselves.
    """
    shared = index.sparkSession.sparkContext.broadcast((
        [name for name, _ in items], np.array([len(terms) for _, terms in items], np.int64),
        np.concatenate([np.empty(0, np.int32), *(terms for _, terms in items)])))
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    span = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, item_words, item_terms = shared.value
        windows, sizes, owners = windows_of(item_words, window)
        for b in batches:
            for i in range(b.num_rows):
                ids, *rest = (b.column(c)[i].values for c in range(6))
                starts, lengths, terms, ends, places = (x.to_numpy(zero_copy_only=False) for x in rest)
                lists = dict(zip(terms.tolist(), np.split(places, ends[:-1]))) if len(terms) else {}
                found: dict[tuple[int, int, bool], list[np.ndarray]] = {}
                for w, exact, near in search_block(lists, item_terms, windows, sizes, slop):
                    for hits, kind in ((exact, True), (near, False)):
                        if len(hits):
                            found.setdefault((int(owners[w]), int(sizes[w]), kind), []).append(hits)
                spans: list[list[dict]] = [[] for _ in range(len(ids))]
                for (n, k, kind), hits in found.items():
                    for a, z in _runs(np.concatenate(hits), k):
                        # a near start can lie up to slop words before its document, in the gap
                        d = int(np.searchsorted(starts, a + slop, "right")) - 1
                        first = max(a - int(starts[d]), 0)
                        spans[d].append({"item_id": names[n], "start": first, "end": min(z - int(starts[d]), int(lengths[d])), "exact": kind})
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths, pa.int64()), pa.array(spans, pa.list_(span))],
                                                 names=["doc_id", "n_words", "spans"])

    return index.mapInArrow(releasing(run), MATCH_SCHEMA.format(id=id_type))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  unique_ids: bool = False) -> DataFrame:
    """(doc_id, n_words, spans) per document: where windows of ``window`` item words occur in it.

    An item with fewer words is one window; an item or document without words, or with a NULL
    text, matches nothing.  Spans are word ranges (end exclusive); those with ``exact`` false
    have every word of a window within ``slop`` words of its place, but not the exact phrase.
    Test items that repeat an id count as one item with all their texts.  Every document has its
    own row, also when ids repeat or are NULL: if the test set needs more than one pass, the
    documents are written with a row number first, unless ``unique_ids`` says that the ids do.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where(
        "text is not null")
    size = tests.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    numbered = passes > 1 and not unique_ids
    if numbered:
        docs = with_row_numbers(docs).select(F.struct(ROW, "id").alias("id"), "text")
    found = []
    for n in range(passes):
        rows = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).collect()  # PASS_BYTES at most, by the hash
        number: dict[bytes, int] = {}
        items = [(r.item or "", np.fromiter((number.setdefault(w, len(number)) for w in words_of(r.text)), np.int32)) for r in rows]
        index = staged(build_index(docs, list(number), gap=2 * (window + slop) + 1), "phrase-index")
        found.append(search(index, items, window, slop))
    if passes == 1:
        return found[0].withColumnRenamed("doc_id", id_col)
    every = reduce(DataFrame.unionByName, found)
    merged = every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"))
    return merged.select(F.col("doc_id.id" if numbered else "doc_id").alias(id_col), "n_words", "spans")


def contamination(matches: DataFrame, least_share: float = 0.05) -> DataFrame:
    """``matches`` with n_hit (words inside exact spans), items and contaminated.

    A document is contaminated when at least ``least_share`` of its words, and one at least,
    lie inside passages of the test set.
    """
    exact = F.filter("spans", lambda s: s["exact"])
    ranges = F.array_sort(F.transform(exact, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(ranges, zero, lambda a, r: F.struct(
        F.greatest(a["upto"], r["end"]).alias("upto"),
        (a["n"] + F.greatest(r["end"] - F.greatest(a["upto"], r["start"]), F.lit(0))).alias("n")), lambda a: a["n"])
    return (matches.withColumn("n_hit", covered)
            .withColumn("items", F.array_sort(F.array_distinct(F.transform(exact, lambda s: s["item_id"]))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * least_share)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated by the test set, with their own columns.

    Each row is judged by its own text, also when its id repeats or is NULL.
    """
    rows = with_row_numbers(documents)
    found = contamination(find_passages(rows, benchmark, id_col=ROW, unique_ids=True, **options))
    dropped = staged(found.where("contaminated").select(ROW), "contaminated")
    return rows.join(dropped, ROW, "left_anti").select(*documents.columns)
