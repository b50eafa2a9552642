"""Passages that occur more than once in a corpus, found exactly and cut out.

A passage of ``length`` bytes counts as repeated when an equal one starts anywhere else.

1. Every passage holds an anchor: of the byte groups in it, the one with the smallest hash.  Equal
   passages have equal anchors at the same place, so passages are dealt by anchor.  Neighbouring
   passages mostly share theirs and travel together, as one segment.
2. Equal segments need no comparison, and an anchor that occurs once has no repeated passage.
3. The other segments are put into shards by anchor, and each shard gets a suffix array.  The
   previous and the next smaller position in suffix order give every passage its longest match
   among the earlier ones, and the same upwards gives the later ones.
4. Anchors with very many different segments aren't gathered: their passages are counted by digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import settle
from .words import mix, text_blocks

#: Different segments of one anchor that a suffix array takes.
GROUP = 1000
#: Segments of one shard, on average.
SHARD = 500

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

SPAN = "array<struct<first: int, last: int>>"


def _grams(data: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``longest`` / 2 and the ``longest`` bytes that begin at each place, zeros after the end."""
    n = len(data)
    values = np.zeros(n + longest, np.uint64)
    values[:n] = data
    for size in (1, 2, 4):
        values[:-size] |= values[size:] << np.uint64(8 * size)
    half, grams, size = values, mix(values + _A), 8
    while size < longest:
        half, grams, size = grams, mix(grams[:-size] * _A + grams[size:] * _B), 2 * size
    return half[:n], grams[:n]


def _core(length: int) -> int:
    """The size of anchors: a power of two, at most a third of the passage."""
    return 1 << (max(length // 3, 8).bit_length() - 1)


def _digest(grams: np.ndarray, size: int, first: np.ndarray, length: np.ndarray, longest: int) -> np.ndarray:
    """A hash of ``length`` bytes from ``first`` on, through overlapping groups of ``size`` bytes."""
    steps = -(-longest // size)
    total = length.astype(np.uint64)
    for step in range(steps):
        total = mix(total * _A + grams[first + (length - size) * step // max(steps - 1, 1)] * _B)
    return total


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The segments of a block of texts: text, first and last passage, anchor, digest."""
    core = _core(length)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not counts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    cores, grams = _grams(data, 2 * core)
    # The place in the lower half breaks ties and tells where the smallest one is.
    least = (cores & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    window, step = length - core + 1, 1
    while 2 * step <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[: len(data) - length + 1], least[window - step :][: len(data) - length + 1])
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text]
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    text, first, last, anchor = text[new], place[new], place[np.r_[new[1:], len(place)] - 1], anchor[new]
    digest = _digest(grams, 2 * core, first, last - first + length, 2 * length - core)
    shift = offsets[:-1][text]
    return text, first - shift, last - shift, cores[anchor].view(np.int64), digest.view(np.int64)


def _cut(length: int) -> Callable:
    """(id, key, text) to one row for each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                text, first, last, anchor, digest = _segments(data, offsets, length)
                owner = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(anchor), pa.array(digest)],
                    ["id", "key", "first", "last", "anchor", "digest"],
                )

    return run


def _fetch(length: int) -> Callable:
    """(id, key, text, wanted) to the bytes of the wanted segments."""
    names = ["id", "key", "first", "shard", "anchor", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, key, text, wanted in zip(*batch.columns, strict=True):
                data, rows = text.as_py().encode(), wanted.as_py()
                columns = [pa.array([doc.as_py()] * len(rows), pa.int64()), pa.array([key.as_py()] * len(rows), pa.int64())]
                columns += [pa.array([r[name] for r in rows], t) for name, t in zip(names[2:], (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([data[r["first"] : r["last"] + length] for r in rows], pa.binary())], [*names, "bytes"])

    return run


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs of numbers below 2^32, and for each in that order whether it is new."""
    bits = max(len(high), int(high.max(initial=0)), int(low.max(initial=0))).bit_length()
    pairs = (high.astype(np.uint64) << np.uint64(min(bits, 32))) | low.astype(np.uint64)
    if 3 * bits <= 64:  # the place fits in as well, and plain sorting is much faster
        pairs = np.sort((pairs << np.uint64(bits)) | np.arange(len(pairs), dtype=np.uint64))
        order, pairs = (pairs & np.uint64((1 << bits) - 1)).astype(np.int64), pairs >> np.uint64(bits)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    return order, np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]


def suffix_ranks(data: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """Ranks of the 1, 2, 4, ... bytes that begin at each place, in the order of their bytes.

    Each level sorts pairs of ranks of the one below, up to at least half of ``depth``.
    """
    ranks, size = {1: data.astype(np.int64)}, 1
    while 2 * size < depth:
        last = ranks[size]
        order, new = _sorted_pairs(last, np.append(last[size:] + 1, np.zeros(min(size, len(last)), np.int64)))
        size *= 2
        ranks[size] = np.empty_like(last)
        ranks[size][order] = np.cumsum(new) - 1
    return ranks


def _common(ranks: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, as far as the ranks tell; 0 if it is
    less than the longest ranked groups hold."""
    top, end, common = max(ranks), len(ranks[1]) - 1, np.zeros(len(a), np.int64)
    alike = np.flatnonzero(ranks[top][a] == ranks[top][b])
    a, b, total = a[alike], b[alike], np.full(len(alike), top)
    for size in sorted(ranks, reverse=True):
        total += size * (ranks[size][np.minimum(a + total, end)] == ranks[size][np.minimum(b + total, end)])
    common[alike] = total
    return common


def _smaller(values: np.ndarray) -> np.ndarray:
    """For each entry, the nearest one before it that is smaller, or -1."""
    near = np.arange(-1, len(values) - 1)
    while True:
        ahead = (near >= 0) & (values[near] > values)
        if not ahead.any():
            return near
        near = np.where(ahead, near[near], near)


def suffix_order(ranks: dict[int, np.ndarray], places: np.ndarray) -> np.ndarray:
    """The places in the order of the bytes that begin there, without those whose longest ranked
    group begins nowhere else."""
    last = ranks[max(ranks)]
    order = _sorted_pairs(last[places], last[np.minimum(places + max(ranks), len(last) - 1)])[0]
    same = np.diff(last[places[order]]) == 0
    return order[np.append(same, False) | np.append(False, same)] if len(order) else order


def longest_factors(ranks: dict[int, np.ndarray], places: np.ndarray, order: np.ndarray, later: bool = False) -> np.ndarray:
    """For each of the places, the length of its longest match with an earlier (or later) one.

    In suffix order, the best match among earlier places is the nearest smaller place on either side.
    """
    line, best = places[order], np.zeros(len(places), np.int64)
    level = -line if later else line
    before, after = _smaller(level), len(line) - 1 - _smaller(level[::-1])[::-1]
    for near, there in ((before, before >= 0), (after, after < len(line))):
        best[order[there]] = np.maximum(best[order[there]], _common(ranks, line[there], line[near[there]]))
    return best


def _spans(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def _match(length: int, keep_first: bool) -> Callable:
    """The segments of a shard to the spans of their repeated passages."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["anchor", "digest"]).sort_values(["id", "key", "first"], na_position="first")
        data = np.frombuffer(b"".join(pdf["bytes"]), np.uint8)
        sizes = pdf["bytes"].str.len().to_numpy()
        starts = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        ranks = suffix_ranks(data, length)
        order = suffix_order(ranks, places)
        repeated = longest_factors(ranks, places, order) >= length
        if not keep_first:
            repeated |= longest_factors(ranks, places, order, later=True) >= length
        parts = np.split(repeated, np.cumsum(counts)[:-1])
        return pd.DataFrame({"anchor": pdf["anchor"].to_numpy(), "digest": pdf["digest"].to_numpy(), "spans": [_spans(p) for p in parts]})

    return run


def _passages(length: int) -> Callable:
    """Segments to one row for each of their passages, told apart by two hashes."""
    core = _core(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, segment in enumerate(batch.column("bytes")):
                data = np.frombuffer(segment.as_py(), np.uint8)
                places = np.arange(len(data) - length + 1)
                one, two = (_digest(g, size, places, np.full(len(places), length), length) for g, size in zip(_grams(data, 2 * core), (core, 2 * core), strict=True))
                same = [batch.column(name).take(pa.array(np.full(len(places), k))) for name in ("id", "key", "first", "anchor", "digest")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(places.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], ["id", "key", "first", "anchor", "digest", "place", "one", "two"])

    return run


def _count(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Like ``_match``, by counting the digests of all passages: (anchor, digest, spans)."""
    passages = segments.mapInArrow(_passages(length), "id long, key long, first int, anchor long, digest long, place int, one long, two long")
    where = F.struct("id", "key", "first", "place")
    counts = passages.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(where).alias("lead")).where("n > 1")
    found = passages.join(counts, ["one", "two"])
    if keep_first:
        found = found.where(where != F.col("lead"))
    return found.groupBy("anchor", "digest").agg(F.collect_list(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("spans"))


def _cut_out(length: int) -> Callable:
    """(id, text, spans of passages) to the bytes outside them and the spans removed."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, gone = text.as_py().encode(), []
                for s in sorted(spans.as_py() or [], key=lambda s: s["first"]):
                    if gone and s["first"] <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], s["last"] + length)
                    else:
                        gone.append({"start": s["first"], "end": s["last"] + length})
                edges = [0, *(e for s in gone for e in (s["start"], s["end"])), len(data)]
                removed.append(gone)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, span), pa.array(kept, pa.binary())], ["id", "removed", "kept"])

    return run


def cut_repeats(docs: DataFrame, length: int = 400, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, removed, kept): every text in UTF-8 without the passages that occur more than once.

    A byte goes when it lies in a passage of ``length`` bytes (16 at least) that also starts
    anywhere else, in the same text or another, overlaps included.  With ``keep_first`` the first
    of equal passages doesn't count as repeated: the one with the smallest id (null before all),
    then the smallest place.  Passages are judged on the texts as given and never reach across
    two.  ``removed`` lists the longest stretches taken out, as bytes from 0 with exclusive ends.

    A null text is empty, and texts below ``length`` bytes stay whole.  A repeated row is a copy
    like any other; only ``keep_first`` takes rows equal in id and text as one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("key"), "text")
    segments = rows.mapInArrow(_cut(length), "id long, key long, first int, last int, anchor long, digest long")
    # Joins read stored tables on both sides, so that Spark can split an anchor that very many texts hold.
    often = settle(segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    shared = settle(segments.join(often, "anchor", "left_semi"))

    place = F.struct("id", "key", "first", "last")
    kinds = settle(shared.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(place).alias("lead")))
    several = settle(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    differ = settle(kinds.join(several, "anchor"))
    shards = max(1, differ.count() // SHARD)
    shard = F.when(F.col("kinds") <= GROUP, F.pmod("anchor", F.lit(shards))).otherwise(-1)
    wanted = differ.select("lead.*", "anchor", "digest", shard.cast("long").alias("shard"))
    wanted = wanted.groupBy("id", "key").agg(F.collect_list(F.struct("shard", "anchor", "digest", "first", "last")).alias("wanted"))

    def with_texts(found: DataFrame, how: str) -> DataFrame:
        found = found.withColumnsRenamed({"id": "found_id", "key": "found_key"})
        return rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), how)

    bytes_ = with_texts(wanted, "inner").select("id", "key", "text", "wanted").mapInArrow(_fetch(length), "id long, key long, first int, shard long, anchor long, digest long, bytes binary")
    spans = bytes_.where("shard >= 0").groupBy("shard").applyInPandas(_match(length, keep_first), f"anchor long, digest long, spans {SPAN}")
    if not differ.where(F.col("kinds") > GROUP).isEmpty():
        spans = spans.union(_count(bytes_.where("shard < 0"), length, keep_first))

    # Equal segments are repeated as a whole; of the others, and of the first of equal ones, some passages.
    copies = shared.join(kinds.where("n > 1").select("anchor", "digest", "lead"), ["anchor", "digest"])
    if keep_first:
        copies = copies.where(place != F.col("lead"))
    some = differ if keep_first else differ.where("n = 1")
    moved = lambda s: F.struct((s["first"] + F.col("lead.first")).alias("first"), (s["last"] + F.col("lead.first")).alias("last"))
    some = some.join(spans, ["anchor", "digest"]).select("lead.id", "lead.key", F.transform("spans", moved).alias("spans"))
    found = copies.select("id", "key", F.array(F.struct("first", "last")).alias("spans")).union(some.where(F.size("spans") > 0))
    found = found.groupBy("id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    out = with_texts(found, "left").select("id", "text", "spans")
    return out.mapInArrow(_cut_out(length), "id long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)
