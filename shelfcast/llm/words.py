"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of characters other than the six ASCII white-space characters,
with A-Z lower-cased.  All helpers take a block of texts at once: UTF-8 bytes
end to end plus offsets, as an Arrow string column stores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space that parts words: tab, line feed, vertical tab, form feed, return, space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: One odd factor for each place in a run of words.
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a string column: (first row, bytes, offsets); null is an empty text.

    A block holds whole texts: up to ``block_bytes`` and 65,000 of them, or one longer text.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
            last = min(last, first + 65_000)
            yield row + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last
        row += len(chunk)


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word starts and ends."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each text the number of words before it
    (one entry more than texts)."""
    n = len(data)
    starts, stops = word_places(data, offsets)
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    h = (total[stops] - total[starts]) * down[starts]
    return mix(h + (stops - starts).astype(np.uint64) * _PLACE[0]), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one hash for its whole sequence; one without words has none.
    """
    runs = np.zeros(0, np.uint64)
    if len(words) >= size:
        m = len(words) - size + 1
        runs = np.zeros(m, np.uint64)
        for k in range(size):
            runs += words[k : k + m] * (_PLACE[k % 5] + np.uint64(2 * (k // 5)))
        runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = words[a:b] * _PLACE[: b - a] if b - a <= 5 else mix(words[a:b] + np.arange(b - a, dtype=np.uint64))
            sets.append(mix(short.sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets
