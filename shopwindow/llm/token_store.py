"""Token ids in Parquet: list columns that allow reading some tokens or only the metadata.

Documents are written in ascending order of their id or of a given column.  Token lists are dictionary encoded (a vocabulary
fits a dictionary page), the ids, counts and offsets delta encoded; row groups and pages have
set sizes and carry a page index, so a reader that wants a range of documents, or only their
counts, skips everything else.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import releasing

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2000
BATCH_ROWS = 10_000  # documents encoded together, at most
BATCH_BYTES = 6 << 20  # of their texts, unless one alone has more
CACHED_PIECES = 400_000
CACHED_CHARS = 64
# the characters with Unicode's White_Space property
_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
# A byte-level tokenizer never joins characters across these pieces: a word takes one space
# before it, and of a longer run of white space the last character goes to what follows.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_MARK = "\x01"  # between the pieces of a text
# texts whose pieces are more than words after single spaces and line ends
_UNUSUAL = f"[ \n][ \n]|[{_SPACE.replace(' ', '').replace(chr(10), '')}]"
# Nor does it join a letter and the full stop or comma after it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_STOP = f"([{_LETTERS}])([.,])"
_WORD = f"^ ?[{_LETTERS}]+$"
# the character that stands for each byte in the vocabulary of a byte-level tokenizer
_SHOWN = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTES = {b: 0x100 + n for n, b in enumerate(sorted({*range(0x100)} - {*_SHOWN}))}


@lru_cache(maxsize=1)
def piecewise_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.LargeListArray]:
    """A function from an array of texts to the list of each one's ids; NULL counts as empty.

    For byte-level BPE tokenizers.  Arrow cuts the texts into pieces and numbers the distinct
    ones; the tokenizer encodes each of those once, and the ids of the first ones seen are
    remembered, frequent words among them, as long as the Python process lives.  A text with
    the string of a special token, or with the mark between pieces, is encoded as a whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    special = "|".join(re.escape(t) for t in [_MARK, *(t.content for t in tokenizer.get_added_tokens_decoder().values())])
    known, known_ids = pa.array([""], pa.large_string()), pa.array([[]], pa.large_list(pa.int32()))

    def ids(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(words: list[str]) -> list[list[int]]:
        """As ``ids``, for single words: they need no cutting, so the model takes them directly."""
        if tokenizer.normalizer is not None:
            return ids(words)
        as_bytes = "\n".join(words).encode().decode("latin-1").translate(_BYTES)
        return [[t.id for t in model.tokenize(w)] for w in as_bytes.split(chr(_BYTES[10]))] if words else []

    def lookup(pieces: pa.LargeStringArray) -> tuple[pa.Array, pa.LargeListArray]:
        """Lists of ids, and the place of each piece's list among them."""
        nonlocal known, known_ids
        place = pc.fill_null(pc.index_in(pieces, value_set=known), -1).to_numpy().copy()
        missing = np.flatnonzero(place < 0)
        if not len(missing):
            return pa.array(place), known_ids
        is_word = pc.match_substring_regex(pieces.take(pa.array(missing)), _WORD).to_numpy(zero_copy_only=False)
        words, others = pieces.take(pa.array(missing[is_word])), pieces.take(pa.array(missing[~is_word]))
        place[np.concatenate([missing[is_word], missing[~is_word]])] = len(known) + np.arange(len(missing))
        fresh = pa.concat_arrays([words, others])
        fresh_ids = pa.array(word_ids(words.to_pylist()) + ids(others.to_pylist()), pa.large_list(pa.int32()))
        every = pa.concat_arrays([known_ids, fresh_ids])
        if len(known) < CACHED_PIECES:
            short = pc.less_equal(pc.utf8_length(fresh), CACHED_CHARS)
            room = CACHED_PIECES - len(known)
            known = pa.concat_arrays([known, fresh.filter(short)[:room]])
            known_ids = pa.concat_arrays([known_ids, fresh_ids.filter(short)[:room]])
        return pa.array(place), every

    def encode(texts: pa.Array) -> pa.LargeListArray:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, special)
        if not pc.any(whole).as_py():
            return encode_pieces(texts)
        alone = [np.array(ids([t.as_py()])[0], "<i4") for t in texts.filter(whole)]
        both = pa.concat_arrays([encode_pieces(texts.filter(pc.invert(whole))), pa.array(alone, pa.large_list(pa.int32()))])
        # each text's place among the cut ones, which come first, or among those encoded as a whole
        is_whole = whole.to_numpy(zero_copy_only=False)
        place = np.where(is_whole, len(texts) - len(alone) + np.cumsum(is_whole), np.cumsum(~is_whole)) - 1
        return both.take(pa.array(place))

    def encode_pieces(texts: pa.LargeStringArray) -> pa.LargeListArray:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", _MARK + " "), "\n", f"{_MARK}\n{_MARK}")
        unusual = pc.match_substring_regex(texts, _UNUSUAL)
        if pc.any(unusual).as_py():
            cut = [_MARK.join(_PIECES.findall(t)) for t in texts.filter(unusual).to_pylist()]
            marked = pc.replace_with_mask(marked, unusual, pa.array(cut, pa.large_string()))
        pieces = pc.split_pattern(pc.replace_substring_regex(marked, _STOP, rf"\1{_MARK}\2"), _MARK)
        numbered = pieces.flatten().dictionary_encode()
        place, lists = lookup(numbered.dictionary)
        tokens = lists.take(place.take(numbered.indices))
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
        return pa.LargeListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[cuts], pa.int64()), tokens.values)

    return encode


def _bounded_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` (id, text, ...) in slices within BATCH_ROWS and about BATCH_BYTES."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.union1d(np.arange(0, batch.num_rows, BATCH_ROWS), np.flatnonzero(np.diff(upto // BATCH_BYTES)) + 1).tolist()
    for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, keep: tuple[str, ...] = (),
                 id_col: str = "doc_id", text_col: str = "text", order_col: str | None = None) -> None:
    """Write (id, part, part_start, n_tokens, tokens, *keep) in ascending order of ``order_col``, else of the id.

    ``end_id`` closes every document; a NULL text is that one token.  NULLs come first, and
    rows of one place in the order are ordered by text.  ``part`` numbers the written pieces in order and
    ``part_start`` counts the tokens before the document in its piece.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"),
                            *[F.col(f"`{c}`").alias(f"_kept{i}") for i, c in enumerate(keep)],
                            *([F.col(order_col).alias("_order")] if order_col else []))
    order = "_order" if order_col else "_id"
    schema = rows.select("_id", F.lit(0).alias("part"), F.lit(0).cast("long").alias("part_start"),
                         F.lit(0).alias("n_tokens"), F.array(F.lit(0)).alias("tokens"),
                         *[f"_kept{i}" for i in range(len(keep))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piecewise_encoder(shared.value)
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for b in _bounded_slices(whole):
                lists = encode(b.column(1))
                upto = lists.offsets.to_numpy()
                counts = np.diff(upto) + 1
                ends = np.cumsum(counts)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                  pa.array(np.insert(lists.values.to_numpy(), upto[1:], end_id)))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array(np.full(len(lists), part, np.int32)), pa.array(before + ends - counts),
                     pa.array(counts.astype(np.int32)), tokens, *b.columns[2:]], names=schema.names)
                before += int(ends[-1]) if len(ends) else 0

    out = rows.repartitionByRange(order).sortWithinPartitions(order, "_text").drop("_order").mapInArrow(releasing(run), schema)
    names = [id_col, "part", "part_start", "n_tokens", "tokens", *keep]
    writer = (out.toDF(*names).write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
              .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
              .option("parquet.page.row.count.limit", PAGE_ROWS))
    for column in (id_col, "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written columns with ``start``: the tokens of all documents before this one."""
    rows = spark.read.parquet(path)
    # one row per written piece
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = totals.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("part_start")).drop(
        "part", "part_start", "before")


def token_digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document, from the tokens as stored."""
    rows = tokens.select(id_col, "start", F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")
    schema = rows.select(id_col, "start", "n_tokens", F.lit(0).cast("long").alias("ids_crc32")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums = [zlib.crc32(row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()) for row in b.column(3)]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(sums, pa.int64())], names=schema.names)

    return rows.mapInArrow(releasing(run), schema)
