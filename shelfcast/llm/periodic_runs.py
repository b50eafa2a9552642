"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that are equal at a fixed distance, its period, and that holds the
period at least four times.  Short periods are found by comparing all words at that distance.
Longer ones are sought by scale, from each power of two to the next: of the word groups that start
within a window, the one with the smallest hash is kept.  Inside a run the same groups are
kept one period later, so two equal ones next to each other tell the distance to test.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix

#: A run holds its period so many times, and so many words at least.
TIMES, LEAST = 4, 6
#: Periods below this (a power of two) are found by direct comparison.
SHORT = 8
#: Words of texts that are looked at together; a longer text is looked at alone.
BLOCK = 200_000

RUN = "struct<start: long, length: long, period: long>"


def _stretches(equal: np.ndarray, least: int) -> np.ndarray:
    """(start, stop) of the longest stretches of true values with at least ``least`` of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], equal.view(np.int8), [0]])))
    spans = edges.reshape(-1, 2)
    return spans[spans[:, 1] - spans[:, 0] >= least]


def _primitive(period: np.ndarray) -> bool:
    """Whether a period does not itself repeat a shorter one."""
    n = len(period)
    return not any(n % part == 0 and (period[part:] == period[:-part]).all() for part in range(1, n // 2 + 1))


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``lag`` later."""
    total, size = 0, 64
    while True:
        if step > 0:
            stop = min(at + size, len(words) - lag)
            same = words[at:stop] == words[at + lag : stop + lag]
        else:
            stop = max(at - size, -1)
            same = (words[stop + 1 : at + 1] == words[stop + 1 + lag : at + 1 + lag])[::-1]
        if not len(same):
            return total
        if not same.all():
            return total + int(same.argmin())
        total, at, size = total + len(same), stop, size * 2


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some window that holds them."""
    least = _extreme(hashes, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), window, np.maximum) == hashes)


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    Words are numbers, and no run is longer than ``longest`` words.
    """
    found = []
    for lag in range(1, min(SHORT, longest // TIMES + 1)):
        for a, b in _stretches(words[lag:] == words[:-lag], max(LEAST, TIMES * lag) - lag).tolist():
            if _primitive(words[a : a + lag]):
                found.append((a, b - a + lag, lag))
    hashes, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while size < 2 * SHORT and len(hashes) > size:  # groups of 2 * scale words
        hashes, size = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]), 2 * size
    scale = SHORT
    while longest >= TIMES * scale:
        places = _minimizers(hashes, scale)
        places = places[np.argsort(hashes[places], kind="stable")]
        lags = np.diff(places)
        pairs = (hashes[places[1:]] == hashes[places[:-1]]) & (lags >= scale) & (lags < 2 * scale)
        seeds = np.stack([lags[pairs], places[:-1][pairs]], 1)
        covered = (0, 0)
        for lag, at in seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist():
            if covered[0] == lag and at < covered[1]:
                continue
            a, b = at - _reach(words, at - 1, lag, -1), at + _reach(words, at, lag, 1)
            covered = (lag, b)
            if b - a + lag >= TIMES * lag and _primitive(words[a : a + lag]):
                found.append((a, b - a + lag, lag))
        if len(hashes) <= size:
            break
        hashes, size, scale = mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]), 2 * size, 2 * scale
    return sorted(found, key=lambda run: (run[0], run[2]))


def _block(texts: list[list[bytes]]) -> Iterator[tuple[int, list[dict], str]]:
    """For each text: number of words, runs, and the text with every run cut to one period.

    The texts are searched end to end.  A number that stands for no word parts them, so that
    nothing repeats across.  Texts too short for a scale are left out of it.
    """
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(t) for t in texts])
    coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in t), np.int64, len(t)) for t in texts]
    runs: list[list[dict]] = [[] for _ in texts]
    # Texts of like length meet, since long scales pay only for long texts.
    group = np.log2(np.maximum(lengths, 1)).astype(int)
    for size in np.unique(group[lengths >= LEAST]).tolist():
        members = np.flatnonzero(group == size)
        line = np.concatenate([part for k in members.tolist() for part in (coded[k], [-1 - k])])
        starts = np.concatenate([[0], np.cumsum(lengths[members] + 1)])
        for start, length, period in find_runs(line, int(lengths[members].max())):
            at = int(np.searchsorted(starts, start, "right")) - 1
            runs[members[at]].append({"start": start - int(starts[at]), "length": length, "period": period})
    for words, found in zip(texts, runs, strict=True):
        keep = np.ones(len(words), bool)
        for run in found:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep).tolist()]
        yield len(words), found, b" ".join(kept).decode("utf-8", "replace")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def done(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        n, runs, collapsed = zip(*_block(texts), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(runs, run), pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"])

    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc)
            texts.append((text.as_py() or "").encode().split())  # bytes part at the six ASCII white spaces only
            held += len(texts[-1])
            if held > BLOCK:
                yield done(ids, texts)
                ids, texts, held = [], [], 0
        if ids:
            yield done(ids, texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed): the runs of every whole text.

    Words are parted by ASCII white space and compared exactly.  A run is given by its first word,
    counted from 0, its length in words and its smallest period; runs are as long as they can be
    and ordered by start, then period.  ``collapsed`` is the text without the words that any run
    holds after its first period, joined by single spaces.

    A null or empty text has no word and no run.  Repeated rows and null ids stay as they are.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_scan, f"id long, n_words long, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: number of runs, the run that repeats most, and digests of all runs and of
    the collapsed text.

    The run with the greatest exact length by period counts as the one that repeats most; of equal
    ones the first, then the one with the smaller period.  Without runs its columns are null.
    """
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).otherwise(F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])))
    top = F.get(F.array_sort("runs", lambda a, b: order(a, b).cast("int")), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs, id_col, text_col).withColumn("top", top)
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
