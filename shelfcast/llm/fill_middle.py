"""Texts rearranged so that a model learns to fill in their middle.

A text is cut between its words: a unit is a word with the white space before it, or the white
space that ends the text.  The ends of units are found through a wavelet matrix over the classes
of its characters: two rank queries count the units that end before any place, and bisection on
these counts finds where a given number of units ends, without a list of all units.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

#: Classes of characters: inside a word, last of a word, white space, white space that ends the text.
INSIDE, WORD_END, SPACE, LAST_SPACE = range(4)

#: Characters of texts that are looked at together.
BLOCK = 1_000_000


class WaveletMatrix:
    """Ranks over a sequence of small numbers, one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (values >> digit & 1).astype(bool)
            words = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((digit, words, ones, len(bits) - int(bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, before: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each of the places."""
        first, last = np.zeros_like(before), before
        for digit, words, ones, zeros in self.levels:
            a, b = self._ones(words, ones, first), self._ones(words, ones, last)
            first, last = (zeros + a, zeros + b) if value >> digit & 1 else (first - a, last - b)
        return last - first

    @staticmethod
    def _ones(words: np.ndarray, ones: np.ndarray, before: np.ndarray) -> np.ndarray:
        word, rest = before >> 6, (before & 63).astype(np.uint64)
        return ones[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


def character_classes(characters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every character of texts that stand end to end; no text is empty."""
    space = (characters == 32) | ((characters >= 9) & (characters <= 13))
    closes = np.append(space[1:], True)
    closes[ends - 1] = True
    last = np.zeros(len(space), bool)
    last[ends - 1] = True
    return np.where(space, np.where(last, LAST_SPACE, SPACE), np.where(closes, WORD_END, INSIDE)).astype(np.uint8)


class Units:
    """The units of a block of texts that are not empty."""

    def __init__(self, texts: list[str]):
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.matrix = WaveletMatrix(character_classes(characters, self.ends), 2)
        self.before = self.ended(self.starts)
        self.counts = self.ended(self.ends) - self.before

    def ended(self, places: np.ndarray) -> np.ndarray:
        """The number of units that end before each place of the block."""
        return self.matrix.rank(WORD_END, places) + self.matrix.rank(LAST_SPACE, places)

    def cuts(self, units: np.ndarray) -> np.ndarray:
        """For each text, how many characters its first ``units`` units hold."""
        low, high, wanted = self.starts.copy(), self.ends.copy(), self.before + units
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            enough = self.ended(middle) >= wanted
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low - self.starts


def draws(seed: int, doc: int | None) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearrange(seed: int, share: int, suffix_first: int) -> Callable:
    prefix_mark, suffix_mark, middle_mark = MARKS

    def rows(ids: list, texts: list[str]) -> Iterator[tuple]:
        full = [k for k, t in enumerate(texts) if t]
        units = Units([texts[k] for k in full]) if full else None
        numbers = np.array([draws(seed, ids[k]) for k in full], np.int64).reshape(-1, 4)
        n = np.zeros(len(texts), np.int64)
        cuts = {}
        if full:
            n[full] = units.counts
            a, b = numbers[:, 0] % (units.counts + 1), numbers[:, 1] % (units.counts + 1)
            ends = zip(units.cuts(np.minimum(a, b)).tolist(), units.cuts(np.maximum(a, b)).tolist(), numbers[:, 2:].tolist(), strict=True)
            cuts = dict(zip(full, ends, strict=True))
        for k, text in enumerate(texts):
            if k not in cuts or cuts[k][2][0] % 100 >= share or any(mark in text for mark in MARKS):
                yield int(n[k]), "plain", None, None, text
                continue
            first, second, (_, order) = cuts[k]
            prefix, middle, suffix = text[:first], text[first:second], text[second:]
            if order % 100 < suffix_first:
                yield int(n[k]), "spm", len(prefix), len(middle), f"{suffix_mark}{suffix}{prefix_mark}{prefix}{middle_mark}{middle}"
            else:
                yield int(n[k]), "psm", len(prefix), len(middle), f"{prefix_mark}{prefix}{suffix_mark}{suffix}{middle_mark}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]

        def done(ids: list, texts: list[str]) -> pa.RecordBatch:
            columns = zip(*rows(ids, texts), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([ids, *columns], types, strict=True)], names)

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > BLOCK:
                    yield done(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield done(ids, texts)

    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): one training text per row.

    ``share`` of 100 texts are cut at two random units into prefix, middle and suffix, and of
    these ``suffix_first`` of 100 put the suffix first (form ``spm``, else ``psm``).  Either form
    ends with the middle.  The draws depend on the seed and the id alone, so reruns and repeated
    ids give the same cuts.

    All other texts stay as they are (form ``plain``), and so do texts that hold one of the marks.
    A null or empty text is an empty plain one with no unit.  ``n`` counts the text's units; the
    lengths of prefix and middle are null in plain texts.  A null id is drawn like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_rearrange(seed, share, suffix_first), schema).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The original text, from what ``fill_in_middle`` made of it."""
    parts = F.split(output, "|".join(MARKS), -1)
    text = lambda *order: F.concat(*[parts[k] for k in order])
    return F.when(form == "psm", text(1, 3, 2)).when(form == "spm", text(2, 3, 1)).otherwise(output)
