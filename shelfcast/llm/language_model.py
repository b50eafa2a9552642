"""Log-probabilities of whole texts under a model that is learnt from the corpus.

A text is a row of lower-cased words and an end.  Each word is a row of branches in a Huffman tree of the
frequent words, and each branch is predicted by logistic mixing of hashed contexts across words
(``word_mixing``).  "Any other word" is a leaf of that tree: such a word is told by its count, and part of
the probability is kept for new words, which are spelt bit by bit in a Huffman code of letters.  Each
bit is predicted from the one to four letters before it, by mixing of the same kind.  Along a text the
model adapts: words that it has already used become likelier.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import partitions, settle
from .word_mixing import Mixer, Tree, fit_mixer, grow_tree, symbol_rows, word_logs
from .words import LOWER, SPACE, text_blocks, word_hashes, word_places

#: The end of a text, counted as a word; no word holds a line feed.
END = "\n"
#: Share of a count that goes to new words, and what the plain score adds to every count.
DISCOUNT, ADDED = 0.75, 0.1
#: How much a text must say before its own words count, and what each of its distinct words leaves
#: to the corpus.
CAUTION, LEFT = 100, 0.9
#: Words in the tree at most, which every executor gets; rarer ones are joined.
FREQUENT = 400_000

#: Slots of the bit counts, in blocks that are added up apart; orders of the contexts.
SLOTS, SLOT_BLOCK, ORDERS = 1 << 20, 1 << 15, 4
#: Weight sets (letter of the word, bit, what the longest context has seen) and refinement steps.
GATES, STEPS = 8 * 8 * 4, 33
RATE = 0.02


class Code(NamedTuple):
    """A Huffman code of bytes: its length by byte, then by byte and depth the node and the branch."""

    length: np.ndarray
    node: np.ndarray
    branch: np.ndarray


class Speller(NamedTuple):
    """What predicts the bits of new words: counts by slot, weights by gate, outcomes by step."""

    code: Code
    counts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


def huffman(frequencies: np.ndarray) -> Code:
    """A code for all 256 bytes in which frequent ones are short."""
    heap = [(int(f) + 1, byte, (byte,)) for byte, f in enumerate(frequencies)]
    heapq.heapify(heap)
    steps: list[list[tuple[int, int]]] = [[] for _ in heap]
    for node in range(256, 511):
        pair = [heapq.heappop(heap), heapq.heappop(heap)]
        for branch, (_, _, members) in enumerate(pair):
            for byte in members:
                steps[byte].append((node, branch))
        heapq.heappush(heap, (pair[0][0] + pair[1][0], node, pair[0][2] + pair[1][2]))
    length = np.array([len(s) for s in steps])
    table = np.zeros((256, length.max(), 2), np.int64)
    for byte, s in enumerate(steps):
        table[byte, : len(s)] = s[::-1]
    return Code(length, table[:, :, 0], table[:, :, 1])


def _bits(words: list[bytes], code: Code) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bits of all letters and word ends, depth by depth: (places of the letters that have one,
    its value, slots of its contexts, gate by letter and depth)."""
    lengths = np.array([len(w) + 1 for w in words])
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    letter = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before, hashed = np.zeros(len(data), np.uint64), []
    for order in range(1, ORDERS + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[order:] = data[:-order] if order < len(data) else 0
        before = before * np.uint64(257) + np.where(letter >= order, earlier + np.uint64(1), np.uint64(0))
        hashed.append(((before + np.uint64(order << 50)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20))
    hashed = (np.stack(hashed) % np.uint64(SLOTS)).astype(np.int64)
    nodes = ((code.node.T.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(17)) % np.uint64(SLOTS)).astype(np.int64)
    lengths, letter, at = code.length[data], np.minimum(letter, 7) * 8, np.arange(len(data))
    for depth, (node, branch) in enumerate(zip(nodes, code.branch.T.copy(), strict=True)):
        at = at[lengths[at] > depth]
        if not len(at):
            break
        byte = data[at]
        yield at, branch[byte], hashed.take(at, axis=1) ^ node[byte], letter[at] + min(depth, 7)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's words hold each byte."""
    found = np.zeros(256, np.int64)
    for batch in batches:
        found += np.bincount(np.frombuffer(" ".join([*batch.column(0).to_pylist(), ""]).encode(), np.uint8), minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(found)], ["byte", "n"])


def _count_bits(code: Code) -> Callable:
    """Outcomes by slot over all words of a task, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * SLOTS, np.float32)
        for batch in batches:
            words = [w.encode() for w in batch.column(0).to_pylist()]
            for first in range(0, len(words), 50_000):
                for _, bit, slots, _ in _bits(words[first : first + 50_000], code):
                    np.add.at(counts, (2 * slots + bit).reshape(-1), np.ones(slots.size, np.float32))
        blocks = counts.reshape(-1, 2 * SLOT_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([blocks[b].tobytes() for b in used], pa.binary())], ["block", "counts"])

    return run


def _add_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.float32) for c in pdf["counts"])
    return pdf.head(1).assign(counts=total.tobytes())


def _logits(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What counts predict, on the logistic scale, and how much they have seen: 0 to 3."""
    zeros, ones = np.maximum(zeros, 0), np.maximum(ones, 0)
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))), np.minimum(np.log2(ones + zeros + 1) / 2, 3).astype(np.int8)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _mixed(weights: np.ndarray, gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The sum of every context's input times its weight at the gate."""
    return sum(w.take(gate) * x for w, x in zip(weights, inputs, strict=True))


def _step(x: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return gate % 8 * STEPS + np.rint((np.clip(x, -8, 8) + 8) * (STEPS - 1) / 16).astype(np.int64)


def _learn_mixing(code: Code, counts: np.ndarray) -> Callable:
    """Weights and refinement learnt online over the words of a task: one row of numbers.

    A word's own outcome is taken out of the counts, as if the word were new.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, steps, words_seen = np.full((ORDERS, GATES), 0.3), np.zeros(16 * STEPS), 0
        own = np.eye(2, dtype=np.float32)
        logits, seen = (np.stack(x, axis=1).reshape(-1) for x in zip(*(_logits(counts[::2] - own[bit, 0], counts[1::2] - own[bit, 1]) for bit in (0, 1)), strict=True))
        for batch in batches:
            words = [w.encode() for w in batch.column(0).to_pylist()]
            words_seen += len(words)
            for first in range(0, len(words), 2000):
                for _, bit, slots, place in _bits(words[first : first + 2000], code):
                    slots = 2 * slots + bit
                    x, gate = logits.take(slots), place * 4 + seen.take(slots[-1])
                    mixed = _mixed(weights, gate, x)
                    error = bit - _squash(mixed)
                    hits = np.maximum(np.bincount(gate, minlength=GATES), 20)
                    for w, one in zip(weights, x, strict=True):
                        w += RATE * np.bincount(gate, error * one, GATES) / hits
                    steps += np.bincount(2 * _step(mixed, place) + bit, minlength=len(steps))
        values = np.concatenate([[words_seen], weights.T.reshape(-1) * words_seen, steps])
        yield pa.RecordBatch.from_arrays([pa.array([values.tolist()])], ["values"])

    return run


def spelling(speller: Speller) -> Callable[[list[bytes]], np.ndarray]:
    """A function from words to the log10-probability of their spelling."""
    logits, seen = _logits(speller.counts[::2], speller.counts[1::2])
    weights, ones, both = speller.weights.T.copy(), speller.steps[:, 1].copy(), speller.steps.sum(axis=1) + 1

    def spell(words: list[bytes]) -> np.ndarray:
        lengths = np.array([len(w) + 1 for w in words])
        total = np.zeros(lengths.sum())
        for at, bit, slots, place in _bits(words, speller.code):
            mixed = _mixed(weights, place * 4 + seen.take(slots[-1]), logits.take(slots))
            p, step = _squash(mixed), _step(mixed, place)
            p = (p + (ones.take(step) + p) / both.take(step)) / 2
            total[at] += np.log10(np.where(bit == 1, p, 1 - p))
        return np.add.reduceat(total, np.cumsum(lengths) - lengths) if words else total

    return spell


def fit_speller(words: DataFrame) -> Speller:
    """Learn to spell from a column of distinct words.  The result's size is fixed."""
    letters = words.mapInArrow(_letters, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    code = huffman(np.array([dict(map(tuple, letters)).get(b, 0) for b in range(256)]))
    summed = words.mapInArrow(_count_bits(code), "block long, counts binary").groupBy("block").applyInPandas(_add_blocks, "block long, counts binary")
    counts = np.zeros((SLOTS // SLOT_BLOCK, 2 * SLOT_BLOCK), np.float32)
    for row in summed.collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.float32)
    counts = counts.reshape(-1)
    learnt = words.mapInArrow(_learn_mixing(code, counts), "values array<double>").select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    values = np.array([v for _, v in sorted(map(tuple, learnt.collect()))])
    weights = values[1 : 1 + GATES * ORDERS].reshape(GATES, ORDERS) / max(values[0], 1)
    return Speller(code, counts, weights, values[1 + GATES * ORDERS :].reshape(-1, 2))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts over a task's texts."""
    schema = pa.schema({"word": pa.string(), "n": pa.int64()})
    add_up = lambda parts: pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(schema.names).cast(schema)
    found, size = [schema.empty_table()], 0
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            starts, stops = word_places(data, offsets)
            cuts = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(LOWER[data[~SPACE[data]]]))
            found += [pa.Table.from_arrays(words.value_counts().flatten(), schema=schema), pa.table([[END], [len(offsets) - 1]], schema=schema)]
            size += len(found[-2])
            if size > 1_000_000:
                found = [add_up(found)]
                size = len(found[0])
                if size > 400_000:
                    yield from found[0].to_batches()
                    found, size = [schema.empty_table()], 0
    yield from add_up(found).to_batches()


def _hash_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for words in batches:
        coded = [w.encode() for w in words]
        yield pd.Series(word_hashes(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)]))[0].view(np.int64))


def _score_words(speller: Speller, total: int, distinct: int) -> Callable:
    """log10 of (count - DISCOUNT) / total, plus the new words' share times the spelling.

    Added as logarithms: the spelling of a long word is less likely than a double can say.
    """
    new = np.log(min(DISCOUNT * max(distinct, 1) / total, 1))

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        spell = spelling(speller)
        for words, counts in batches:
            spelt = spell([w.encode() for w in words]) * np.log(10)
            with np.errstate(divide="ignore"):
                seen = np.log(np.maximum(counts.to_numpy() - DISCOUNT, 0) / total)
            yield pd.Series(np.logaddexp(seen, new + spelt) / np.log(10))

    return run


def _adapt(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How each text's own words change a probability p to ``own + share * p``, by word; last, the
    share at each text's end."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, text))
    same = np.r_[False, (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])] if len(words) else np.zeros(0, bool)
    place = np.arange(len(words))
    earlier = np.zeros(len(words), np.int64)
    earlier[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    distinct = np.r_[0, np.cumsum(earlier == 0)]
    said = place - bounds[:-1][text]
    share = (CAUTION + LEFT * (distinct[:-1] - distinct[bounds[:-1]][text])) / (said + CAUTION)
    own = np.where(earlier > 0, earlier - LEFT, 0) / (said + CAUTION)
    lengths = np.diff(bounds)
    return own, share, (CAUTION + LEFT * (distinct[bounds[1:]] - distinct[bounds[:-1]])) / (lengths + CAUTION)


def _encode(shared: Broadcast[Tree], counts: np.ndarray, plain: Callable) -> Callable:
    """Texts as symbols, with the plain score of their frequent words and all other words in full.

    Other words get numbers of their own above the tree's symbols, equal ones within a text the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        frequent, scores, hashes = len(tree.hashes), np.r_[plain(counts), 0.0], pa.array(tree.hashes)
        for batch in batches:
            parts = []
            for _, data, offsets in text_blocks(batch.column(2)):
                words, bounds = word_hashes(data, offsets)
                symbols = pc.index_in(pa.array(words), hashes).fill_null(frequent).to_numpy().copy()
                known = symbols < frequent
                add = lambda v, bounds=bounds: np.diff(np.r_[0.0, np.cumsum(v)][bounds])
                sums = [np.diff(bounds), add(known), add(scores[symbols])]
                rare = np.flatnonzero(~known)
                symbols[rare] = frequent + 1 + np.unique(words[rare], return_inverse=True)[1]
                symbols = np.insert(symbols, bounds[1:], np.int32(frequent))
                starts, stops = word_places(data, offsets)
                texts = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[rare].tolist(), stops[rare].tolist(), strict=True)]
                cuts = 4 * (bounds + np.arange(len(bounds)))
                coded = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(symbols)]).cast(pa.binary())
                parts.append((coded, *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array(texts, pa.string()))))
            if parts:
                columns = [pa.concat_arrays(c) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "held_out", "symbols", "words", "known", "plain", "others"])

    return run


def _score_symbols(shared: Broadcast[Tree], mixer: Mixer) -> Callable:
    """Sums over each text's frequent words and its end, and its other words one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        end = len(tree.hashes)
        for batch in (b.slice(first, 500) for b in batches for first in range(0, len(b), 500)):
            symbols, bounds = symbol_rows(batch.column("symbols"))
            if not len(symbols):
                continue
            logs = word_logs(tree, mixer, np.minimum(symbols, end + 1), bounds, ~np.asarray(batch.column("held_out").to_pylist(), bool))
            inside = symbols != end
            ends, logs, words = logs[~inside], logs[inside], symbols[inside]
            bounds = bounds - np.arange(len(bounds))
            own, share, left = _adapt(words, bounds)
            frequent = words < end
            sums = np.diff(np.r_[0.0, np.cumsum(np.where(frequent, np.log10(own + share * np.exp(logs)), 0))][bounds])
            others = batch.column("others")
            rare = ~frequent
            each = pa.StructArray.from_arrays([others.flatten(), pa.array(own[rare]), pa.array(np.log10(share[rare]) + logs[rare] / np.log(10))], ["word", "own", "share"])
            cuts = pa.array(np.searchsorted(np.flatnonzero(rare), bounds), pa.int32())
            log = sums + np.log10(left) + ends / np.log(10)
            columns = [batch.column(c) for c in ("id", "held_out", "words", "known", "plain")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(log), pa.ListArray.from_arrays(cuts, each)], ["id", "held_out", "words", "known", "plain", "log", "rare"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    The model learns from the rows where ``held_out`` is false.  ``base_score`` adds up
    log10((c + 0.1) / (N + 0.1 (V + 1))) over the text's tokens, with c the token's count, N all and
    V the distinct tokens of the training texts; ``score`` is the model's log10-probability, for a training
    text as if each of its words in turn had not been counted where it stands.  A null
    or empty text is an end alone.  A null ``held_out`` counts as false.  Repeated rows stay and, in
    training, count each time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    seen = rows.where("not held_out").select("text").mapInArrow(_count_words, "word string, n long")
    counts = settle(seen.groupBy("word").agg(F.sum("n").alias("n")))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = int(size[0]), int(size[1])
    end = counts.where(F.col("word") == END).first()
    end_n = end["n"] if end else 0

    # The least power of two, 2 at least, that leaves no more than FREQUENT words.
    words = counts.where(F.col("word") != END)
    sizes = words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*"), F.sum("n")).orderBy(F.col("power").desc()).collect()
    least, held, held_n = 62, 0, 0
    for power, many, n in sizes:
        if power < 1 or held + many > FREQUENT:
            break
        least, held, held_n = power, held + many, held_n + n
    often = F.col("n") >= F.lit(2**least).cast("long")
    frequent = words.where(often).select(F.pandas_udf(_hash_words, "long")("word").alias("hash"), "n").toArrow()
    hashes, seen_n = (frequent[c].to_numpy() for c in frequent.column_names)
    hashes, order = hashes.view(np.uint64), np.argsort(hashes.view(np.uint64))
    others_n, others = total - end_n - held_n, distinct - (end_n > 0) - held
    tree = docs.sparkSession.sparkContext.broadcast(grow_tree(hashes[order], seen_n[order], end_n, others_n))
    base = total + ADDED * (distinct + 1)
    plain = lambda c: np.log10((c + ADDED) / base)
    id_type = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(_encode(tree, seen_n[order], plain), f"id {id_type}, held_out boolean, symbols binary, words long, known double, plain double, others array<string>")
    encoded = settle(encoded)
    mixer = fit_mixer(encoded.where("not held_out").select("symbols"), tree, total)
    scanned = encoded.mapInArrow(_score_symbols(tree, mixer), f"id {id_type}, held_out boolean, words long, known double, plain double, log double, rare array<struct<word: string, own: double, share: double>>")
    scanned = settle(scanned.withColumn("row", F.monotonically_increasing_id()))

    tasks = min(partitions(docs), distinct // 250_000 + 1)
    speller = fit_speller(counts.select("word").repartition(tasks, "word"))
    score = F.pandas_udf(_score_words(speller, max(others_n, 1), others), "double")
    table = words.where(~often).select("word", "n", score("word", "n").alias("log"))
    rare = scanned.select("row", F.inline("rare")).join(table, "word", "left")
    new = settle(rare.where("n is null").select("word").distinct().select("word", score("word", F.lit(0)).alias("new_log")))
    log = F.col("share") + F.coalesce("log", "new_log")
    rare = rare.join(new, "word", "left").groupBy("row").agg(
        F.count("n").alias("known2"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + ADDED) / F.lit(float(base)))).alias("plain2"),
        F.sum(F.when(F.col("own") > 0, F.log10(F.col("own") + F.pow(F.lit(10.0), log))).otherwise(log)).alias("log2"),
    )
    also = lambda a, b, c: F.col(a) + F.coalesce(b, F.lit(0)) + F.lit(c)
    return scanned.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", (F.col("words") + 1).alias("n_tokens"),
        also("known", "known2", int(end_n > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        also("plain", "plain2", float(plain(end_n))).alias("base_score"), also("log", "log2", 0.0).alias("score"),
    )
