"""Documents packed into training sequences together with texts that resemble them.

1. Every document is turned into token ids once, and the documents that hold each word are
   counted over the whole corpus.
2. A document's content key is the most frequent of its words that no more documents share than
   fit a shard, then the next ones.  The documents are partitioned by its first word and sorted by
   the key, so that texts on one subject meet at every size of the corpus.  By its choice no key is
   shared by very many documents; those without one are spread evenly.
3. Neighbouring documents form a shard with an inverted BM25 index, which returns the unused
   documents most like a seed.  They fill the seed's sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import partitions, settle
from .vocabulary import byte_encoding
from .words import mix

#: Tokens of whole documents that one index shard holds.
SHARD = 1_000_000
#: Numbers for words when the documents that hold them are counted.
WORDS = 1 << 18
#: BM25's saturation and length correction.
K1, B = 1.2, 0.75

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Shard:
    """An inverted BM25 index over whole documents, which hands out unused ends of them."""

    def __init__(self, owner: np.ndarray, words: np.ndarray, sizes: list[int]):
        """``words`` are all words of the documents, as numbers below 2^31, and ``owner`` has the
        document of each.  ``sizes`` says how many tokens at the end of a document are to be packed."""
        self.sizes, self.at = np.array(sizes), np.zeros(len(sizes), np.int64)
        self.free = self.sizes > 0
        self.next = 0
        lengths = np.bincount(owner, minlength=len(sizes))
        pairs, tf = np.unique((words.astype(np.int64) << 32) | owner, return_counts=True)
        self.doc = pairs & 0xFFFFFFFF
        _, self.starts, df = np.unique(pairs >> 32, return_index=True, return_counts=True)
        self.stops = self.starts + df
        idf = np.log1p((len(sizes) - df + 0.5) / (df + 0.5))
        rank = np.repeat(np.arange(len(df)), df)
        self.weight = idf[rank] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.doc] / lengths.mean()))
        order = np.argsort(self.doc, kind="stable")
        self.terms, self.first = rank[order], np.searchsorted(self.doc[order], np.arange(len(sizes) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document for all terms of the seed."""
        terms = self.terms[self.first[seed] : self.first[seed + 1]]
        starts, counts = self.starts[terms], self.stops[terms] - self.starts[terms]
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return np.bincount(self.doc[places], self.weight[places], minlength=len(self.free))

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents by descending score."""
        scores = np.where(self.free, self.scores(seed), -1.0)
        few = min(64, len(scores))
        best = np.argpartition(-scores, few - 1)[:few]  # a sequence rarely takes more
        for doc in best[np.argsort(-scores[best], kind="stable")].tolist():
            if self.free[doc]:
                yield doc
        for doc in np.argsort(-scores, kind="stable").tolist():
            if self.free[doc]:
                yield doc

    def seed(self) -> int:
        """The first unused document."""
        while not self.free[self.next]:
            self.next += 1
        return self.next

    def windows(self, size: int) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences as lists of (document, from, to), until every token is used.

        A neighbour too long for the room left is cut; its rest stays in the index.  What remains
        below ``size`` fills sequences whose lengths are powers of two, which need no padding.
        """
        left = int(self.sizes.sum())
        while left:
            room = capacity = min(size, 1 << (left.bit_length() - 1))
            left -= capacity
            window, doc = [], self.seed()
            candidates = None
            while room:
                a = int(self.at[doc])
                b = min(a + room, int(self.sizes[doc]))
                window.append((doc, a, b))
                room -= b - a
                self.at[doc], self.free[doc] = b, b < self.sizes[doc]
                if room:
                    candidates = candidates or self.neighbours(doc)
                    doc = next(candidates)
            yield window


def words_of(documents: list[np.ndarray], begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that the tokens of documents spell, as numbers below 2^31, each after its
    document's number.  ``begins`` marks tokens that start a word.

    Words of the same tokens in another order count as one.
    """
    ids, ends = np.concatenate(documents), np.cumsum([len(d) for d in documents])
    opens = begins[ids]
    opens[0] = True
    opens[ends[:-1]] = True
    starts = np.flatnonzero(opens)
    return np.searchsorted(ends, starts, "right"), np.add.reduceat(_codes(len(begins))[ids], starts) & 0x7FFFFFFF


@lru_cache(maxsize=4)
def _codes(tokens: int) -> np.ndarray:
    return (mix(np.arange(1, tokens + 1, dtype=np.uint64)) >> np.uint64(8)).astype(np.int64)


def word_begins(encoding: tiktoken.Encoding) -> np.ndarray:
    """For each token whether it starts with white space."""
    begins = np.zeros(encoding.n_vocab, bool)
    for token in encoding.token_byte_values():
        begins[encoding.encode_single_token(token)] = token[:1].isspace()
    return begins


def _ids(data: bytes, begins: np.ndarray) -> np.ndarray:
    return np.frombuffer(data, np.uint16 if len(begins) <= 1 << 16 else np.uint32)


def _blocks(documents: Iterator[np.ndarray], tokens: int = 300_000) -> Iterator[list[np.ndarray]]:
    block, held = [], 0
    for ids in documents:
        block.append(ids)
        held += len(ids)
        if held > tokens:
            yield block
            block, held = [], 0
    if block:
        yield block


def _distinct(documents: list[np.ndarray], begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each document, below WORDS, after its number."""
    owner, words = words_of(documents, begins)
    pairs = np.sort(owner * WORDS + words % WORDS)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return pairs // WORDS, pairs % WORDS


def _encode(file: str, end_id: int) -> Callable:
    """(doc_id, text) to (doc_id, ids), and one more row per task with the number of its
    documents that hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(file)
        begins, counts = word_begins(encoding), np.zeros(WORDS, np.int64)
        held = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))
        for batch in batches:
            ids = []
            for block in _blocks(np.append(encoding.encode_to_numpy(t.as_py() or "", allowed_special="all"), end_id) for t in batch.column(1)):
                counts += np.bincount(_distinct(block, begins)[1], minlength=WORDS)
                ids += [new.astype(np.uint16 if len(begins) <= 1 << 16 else np.uint32).tobytes() for new in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), held)], ["doc_id", "ids", "held"])
        words = np.flatnonzero(counts)
        found = [{"word": w, "n": n} for w, n in zip(words.tolist(), counts[words].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([found], held)], ["doc_id", "ids", "held"])

    return run


def _keys(counts: np.ndarray, begins: np.ndarray, most: float) -> Callable:
    """Ids to content keys: three words that several documents hold, ``most`` at most, those of
    the most documents first; 0 without any."""
    shared = np.where((counts > 1) & (counts <= most), counts, 0)
    place = np.empty(WORDS, np.int64)
    place[np.lexsort((np.arange(WORDS), -shared))] = np.arange(WORDS)

    def keys(ids: pd.Series) -> pd.Series:
        found = []
        for block in _blocks(_ids(data, begins) for data in ids):
            owner, words = _distinct(block, begins)
            kept = shared[words] > 0
            best = np.sort(owner[kept] * WORDS + place[words[kept]])
            owner, rank = best // WORDS, np.arange(len(best))
            rank -= np.searchsorted(owner, owner)
            key = np.zeros(len(block), np.int64)
            for k in range(3):
                key[owner[rank == k]] += (best[rank == k] % WORDS + 1) << 20 * (2 - k)
            found.append(key)
        return pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    return keys


def _pack(size: int, begins: np.ndarray, shard: int) -> Callable:
    """(doc_id, ids), similar ones next to each other, to the pieces of sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held: list[tuple[int, np.ndarray]] = []
        tokens = 0

        def piece(doc, ids, a, b, offset):
            rows.append((doc, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes()), len(ids), sequence, offset))

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            if held:
                for window in Shard(*words_of([ids for _, ids in held], begins), [len(ids) % size for _, ids in held]).windows(size):
                    offset = 0
                    for k, a, b in window:
                        doc, ids = held[k]
                        whole = len(ids) // size * size
                        piece(doc, ids, whole + a, whole + b, offset)
                        offset += b - a
                    sequence += 1
            held.clear()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], [c.split()[0] for c in SCHEMA.split(", ")])
            rows.clear()

        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = _ids(data.as_py(), begins)
                for a in range(0, len(ids) // size * size, size):
                    piece(doc, ids, a, a + size, 0)
                    sequence += 1
                held.append((doc, ids))
                tokens += len(ids)
                if tokens >= shard:
                    yield from flush()
                    tokens = 0
        yield from flush()

    return run


def pack_documents(docs: DataFrame, file: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): the pieces of all
    documents, dealt to sequences of ``size`` tokens (a power of two).

    ``file`` holds a byte-level vocabulary's ranks and is readable on every executor.  A document
    is its ids and ``end_id``; a null or empty text is ``end_id`` alone.  Whole windows of a long
    document are sequences of their own.  Every other sequence begins with the end of a document
    and is filled with the ends of those documents that resemble it most, judged by whole texts.
    Repeated texts are packed like any others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encoded = settle(rows.mapInArrow(_encode(file, end_id), "doc_id long, ids binary, held array<struct<word: long, n: long>>"))
    # At most WORDS numbers.
    held = encoded.select(F.inline("held")).groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(WORDS, np.int64)
    counts[held["word"]] = held["n"]
    begins = word_begins(byte_encoding(file))
    encoded = encoded.where("ids IS NOT NULL")
    mean = encoded.agg(F.avg(F.length("ids") / (2 if len(begins) <= 1 << 16 else 4))).first()[0] or 1
    key = F.pandas_udf(_keys(counts, begins, SHARD / mean), "long")
    keyed = encoded.select("doc_id", "ids", key("ids").alias("key"), F.xxhash64("doc_id", "ids").alias("salt"))
    first = F.when(F.col("key") == 0, F.col("salt")).otherwise(F.shiftright("key", 40))
    near = keyed.repartition(partitions(docs), first).sortWithinPartitions("key", "salt")
    return near.select("doc_id", "ids").mapInArrow(_pack(size, begins, SHARD), SCHEMA)
