"""Predicts the words of running text bit by bit, by mixing what hashed contexts have seen.

Frequent words, the end of a text and "any other word" are the leaves of a Huffman tree, so a word is a
row of branches.  Three contexts predict each branch: the word before, the two words before, and the
last very common word, which tells language and subject.  Together with the branch's own share they
are mixed on the logistic scale, with weights chosen by how much each context has seen.  The result is
refined by how often such predictions came true.  Branches that few words of the corpus pass have no
outcomes to speak of in any one context; they go by their own share.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import functions as F

#: Branches passed by fewer than one word in so many are not predicted by context.
PASSED = 1 << 10
#: Words that count as very common.
COMMON = 256
#: Slots of each context's table: a power of two near a sixteenth of the corpus, within these bounds.
LEAST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 21
SLOT_BLOCK = 1 << 14
CONTEXTS = 3
#: Words that a counting task should have at least, for its table to be worth sending.
TASK_WORDS = 1 << 24
#: Words taken at a time: the mixing has learnt from all earlier ones.
STEP = 4096
#: Neighbouring slots that a context has for a block of the tree, so that a word's branches are found close together.
BLOCK = 32
RATE = 0.05
#: What a context's outcomes are raised by; predictions are kept as whole multiples of 1 / SCALE.
PRIOR, SCALE = np.float32(0.05), 1024
#: Mixed predictions lie between -LIMIT and LIMIT, in FINE steps a unit; they are refined in coarser ones.
LIMIT, FINE, COARSE = 12, 64, 32
GRID = 2 * LIMIT * FINE + 1


class Tree(NamedTuple):
    """Symbols as rows of branches.  The last two symbols are the end of a text and any other word."""

    hashes: np.ndarray  # of the frequent words, ascending: symbol by place
    group: np.ndarray  # of a symbol: those with the same predicted branches
    first: np.ndarray  # where a group's branches start in ``branches``, and one entry more
    branches: np.ndarray  # 2 * node + side
    block: np.ndarray  # of each branch's node: the node on top of its block of five levels
    inside: np.ndarray  # and its place in that block, from 1
    share: np.ndarray  # of each branch's node, on the logistic scale
    rest: np.ndarray  # log-probability of a symbol's branches that contexts do not predict
    common: np.ndarray  # whether a symbol is a very common word


class Mixer(NamedTuple):
    """Predictions by context, case and slot; weights by gate; by grid step and side the log-probability."""

    predictions: Broadcast[np.ndarray]
    weights: np.ndarray
    logs: np.ndarray


def grow_tree(hashes: np.ndarray, counts: np.ndarray, ends: int, others: int) -> Tree:
    """The Huffman tree of the frequent words (ascending hashes), ends and other words."""
    weight = np.maximum(np.r_[counts, ends, others], 1).astype(np.int64)
    leaves = len(weight)
    parent, side, total = np.zeros(2 * leaves - 1, np.int64), np.zeros(2 * leaves - 1, np.int64), np.zeros(2 * leaves - 1, np.int64)
    total[:leaves] = weight
    heap = list(zip(weight.tolist(), range(leaves), strict=True))
    heapq.heapify(heap)
    for node in range(leaves, 2 * leaves - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        side[right] = 1
        total[node] = a + b
        heapq.heappush(heap, (a + b, node))
    ones = np.zeros(leaves - 1)
    right = np.flatnonzero(side)
    ones[parent[right] - leaves] = total[right]
    share = np.log(ones / (total[leaves:] - ones)).astype(np.float32)

    often, root = total * PASSED >= total[-1], 2 * leaves - 2
    top, rest = np.arange(leaves), np.zeros(leaves)
    while len(below := np.flatnonzero(~often[parent[top]] & (top != root))):
        at = top[below]
        rest[below] += np.log(total[at] / total[parent[at]])
        top[below] = parent[at]
    at, group = np.unique(top, return_inverse=True)
    owner, owners, steps = np.arange(len(at)), [], []
    while len(at):
        owners.append(owner)
        steps.append(2 * (parent[at] - leaves) + side[at])
        inner = parent[at] != root
        at, owner = parent[at][inner], owner[inner]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    common = np.zeros(leaves, bool)
    common[np.argsort(-counts, kind="stable")[:COMMON]] = True
    first, branches = np.searchsorted(owner[order], np.arange(owner.max() + 2)), np.concatenate(steps)[order].astype(np.uint32)
    # Nodes come before the one above them.
    blocks = {root - leaves: (root - leaves, 1)}
    for node in np.unique(branches >> 1)[-2::-1].tolist():
        block, inside = blocks[parent[node + leaves] - leaves]
        inside = 2 * inside + int(side[node + leaves])
        blocks[node] = (block, inside) if inside < BLOCK else (node, 1)
    block, inside = np.array([blocks[node] for node in (branches >> 1).tolist()], np.uint32).reshape(-1, 2).T.copy()
    return Tree(hashes, group.astype(np.int32), first, branches, block, inside, share[branches >> 1], rest.astype(np.float32), common)


def symbol_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a binary column end to end, and where each row starts (one entry more)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(column) and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return np.frombuffer(data.tobytes(), np.int32), (offsets - offsets[0]) // 4


def _pick(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]`` for places inside the table, which "clip" takes on trust: twice as fast."""
    return table.take(places, mode="clip")


def _contexts(tree: Tree, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of every context before every word, for STEP words at a time.  Before a text stands an end."""
    end = latest = np.int32(len(tree.hashes))
    for first in range(0, len(symbols), STEP):
        last = min(first + STEP, len(symbols))
        starts = bounds[slice(*np.searchsorted(bounds, [first - 1, last]))] - first
        near = symbols[max(first - 2, 0) : last - 1]
        near = np.r_[np.full(last - first + 1 - len(near), end), near]
        earlier, before = near[:-1].copy(), near[1:]
        begins = starts[starts >= 0]
        before[begins] = earlier[begins] = end
        earlier[starts[starts < last - first - 1] + 1] = end
        # The latest very common word stands before a place that is marked, and so does a text's start.
        marked = _pick(tree.common, before)
        marked[begins] = True
        at = np.maximum.accumulate(np.where(marked, np.arange(1, len(before) + 1), 0))
        common = _pick(np.r_[latest, before], at)
        latest = common[-1]
        keys = np.stack([before, earlier, common]).astype(np.uint64)
        keys[1] += (keys[0] << np.uint64(24)) + np.uint64(1 << 60)
        keys[2] += np.uint64(1 << 61)
        keys *= np.uint64(0x9E3779B97F4A7C15)
        yield ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def _branches(tree: Tree, symbols: np.ndarray, bounds: np.ndarray, slots: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Some words at a time: the first one's place, each word's number of branches, then by branch
    its place in the tree's list, its side and its slot in every context's table."""
    shift, sides = np.uint32(33 - slots.bit_length()), (tree.branches & np.uint32(1)).astype(np.intp)
    spreads, sizes = tree.block * np.uint32(0x9E3779B1), np.diff(tree.first)
    for first, contexts in zip(range(0, len(symbols), STEP), _contexts(tree, symbols, bounds), strict=True):
        part = _pick(tree.group, symbols[first : first + STEP])
        many = _pick(sizes, part)
        ends = np.cumsum(many)
        branch = np.repeat(_pick(tree.first, part) - ends + many, many)
        branch += np.arange(len(branch))
        spread, inside, slot = _pick(spreads, branch), _pick(tree.inside, branch), []
        for context in contexts:
            mixed = np.repeat(context, many)
            mixed ^= spread
            mixed *= np.uint32(0x85EBCA6B)
            mixed >>= shift
            mixed ^= inside
            slot.append(mixed.astype(np.intp))
        yield first, many, branch, _pick(sides, branch), slot


def _predictions(counts: np.ndarray) -> np.ndarray:
    """What each slot's outcomes (context, slot, side) predict, on the logistic scale, in three cases: all
    of them, one less of side 0, one less of side 1.  The two lowest bits say how much was seen."""
    found = np.empty((len(counts), 3, counts.shape[1]), np.int16)
    for table, cases in zip(counts, found, strict=True):
        for case, values in enumerate(cases):
            zeros, ones = np.maximum(table[:, 0] - (case == 1), 0), np.maximum(table[:, 1] - (case == 2), 0)
            x = np.clip(np.log((ones + PRIOR) / (zeros + PRIOR)), -16, 16) * (SCALE - 1)
            seen = zeros + ones
            values[:] = (x.astype(np.int16) & ~3) | ((seen > 0).astype(np.int16) + (seen > 3) + (seen > 30))
    return found.reshape(len(counts), -1)


def _mix(tree: Tree, predictions: np.ndarray, weights: np.ndarray, branch: np.ndarray, case: np.ndarray, slots: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """What the node's share and each context predict, the gate, and the grid step of the mixture."""
    place, inputs, gate = case * (predictions.shape[1] // 3), [_pick(tree.share, branch)], np.int16(0)
    for table, slot in zip(predictions, slots, strict=True):
        value = _pick(table, slot + place)
        gate = gate * np.int16(4) + (value & np.int16(3))
        inputs.append(value * np.float32(1 / SCALE))
    gate, mixed = gate.astype(np.intp), np.zeros(len(branch), np.float32)
    for w, x in zip(weights, inputs, strict=True):
        part = _pick(w, gate)
        part *= x
        mixed += part
    np.clip(mixed, -LIMIT, LIMIT, out=mixed)
    mixed *= np.float32(FINE)
    mixed += np.float32(LIMIT * FINE + 0.5)
    return inputs, gate, mixed.astype(np.int32).astype(np.intp)


def _pack(counts: np.ndarray) -> bytes:
    """Counts with their lowest bytes first, then the next ones: mostly zeros, which a shuffle compresses."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(-1)


def _count(shared: Broadcast[Tree], slots: int) -> Callable:
    """Outcomes of a task's texts by context, slot and side, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        counts = np.zeros((CONTEXTS, 2 * slots), np.int32)
        for batch in batches:
            symbols, bounds = symbol_rows(batch.column(0))
            for _, _, _, side, places in _branches(tree, np.minimum(symbols, len(tree.rest) - 1), bounds, slots):
                one = np.ones(len(side), np.int32)
                for table, slot in zip(counts, places, strict=True):
                    np.add.at(table, 2 * slot + side, one)
        blocks = counts.reshape(-1, 2 * SLOT_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, len(used) // 64 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([_pack(blocks[b]) for b in some], pa.binary())], ["block", "counts"])

    return run


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of a task's rows (block, counts), with the sum of its counts as floats."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[block] = total.get(block, 0) + _unpack(counts.as_buffer())
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([c.astype(np.float32).tobytes() for c in total.values()], pa.binary())], ["block", "counts"])


def _learn(shared: Broadcast[Tree], found: Broadcast[np.ndarray]) -> Callable:
    """Weights and refinement learnt online from every branch of a task's texts: one row of numbers.

    A branch's own outcome is taken out of the counts, as if its text were new.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, predictions, gates = shared.value, found.value, np.arange(4**CONTEXTS)
        seen = np.stack([gates >= 0, *(gates // 4 ** (CONTEXTS - 1 - k) % 4 > 0 for k in range(CONTEXTS))])
        weights = (seen / seen.sum(axis=0)).astype(np.float32)
        past, hits, steps = np.full(weights.shape, 1e-6), np.zeros(len(gates)), np.zeros(2 * GRID, np.int64)
        errors = (np.arange(2) - _grid()[:, None]).reshape(-1)
        for batch in batches:
            symbols, bounds = symbol_rows(batch.column(0))
            for _, _, branch, side, slots in _branches(tree, np.minimum(symbols, len(tree.rest) - 1), bounds, predictions.shape[1] // 3):
                inputs, gate, step = _mix(tree, predictions, weights, branch, 1 + side, slots)
                step += step
                step += side
                error = _pick(errors, step)
                now = np.bincount(gate, minlength=len(gates))
                slope = np.stack([np.bincount(gate, error * x, len(gates)) for x in inputs]) / np.maximum(now, 20)
                past += slope**2
                weights += (RATE * slope / np.sqrt(past)).astype(np.float32)
                hits += now
                steps += np.bincount(step, minlength=2 * GRID)
        values = np.concatenate([hits, (weights * hits).reshape(-1), steps])
        yield pa.RecordBatch.from_arrays([pa.array([values.tolist()])], ["values"])

    return run


def _grid() -> np.ndarray:
    """The probability of side 1 at each grid step, before it is refined."""
    return 1 / (1 + np.exp(-np.linspace(-LIMIT, LIMIT, GRID)))


def fit_mixer(texts: DataFrame, tree: Broadcast[Tree], tokens: int) -> Mixer:
    """Count, then learn to mix, over a binary column of symbols.  The result's size is bounded."""
    slots = min(max(1 << (tokens // 16).bit_length(), LEAST_SLOTS), MOST_SLOTS)
    blocks = CONTEXTS * slots // SLOT_BLOCK
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, tokens // TASK_WORDS)
    found = texts.coalesce(tasks).mapInArrow(_count(tree, slots), "block long, counts binary").repartition(min(blocks, 16), "block")
    counts = np.zeros((blocks, 2 * SLOT_BLOCK), np.float32)
    for row in found.mapInArrow(_add_blocks, "block long, counts binary").collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.float32)
    predictions = texts.sparkSession.sparkContext.broadcast(_predictions(counts.reshape(CONTEXTS, -1, 2)))
    del counts
    learnt = texts.mapInArrow(_learn(tree, predictions), "values array<double>").select(F.posexplode("values").alias("at", "value"))
    gates = 4**CONTEXTS
    values = np.zeros(gates * (CONTEXTS + 2) + 2 * GRID)
    for at, value in learnt.groupBy("at").agg(F.sum("value")).collect():
        values[at] = value
    hits, weights, steps = np.split(values, [gates, gates * (CONTEXTS + 2)])
    weights = weights.reshape(CONTEXTS + 1, gates)
    weights = np.where(hits > 0, weights / np.maximum(hits, 1), 1 / (CONTEXTS + 1)).astype(np.float32)
    # Refined by what came true at all grid steps near by.
    near, chance = np.arange(GRID) // COARSE, _grid()
    zeros, ones = (np.bincount(near, steps[k::2]) for k in (0, 1))
    hoped = np.bincount(near, chance * (steps[::2] + steps[1::2]))
    drift = ((ones - hoped) / (zeros + ones + 20))[near]
    chance = np.clip(chance + drift / 2, chance / 4, 1 - (1 - chance) / 4)
    return Mixer(predictions, weights, np.log(np.stack([1 - chance, chance], axis=1)).reshape(-1))


def word_logs(tree: Tree, mixer: Mixer, symbols: np.ndarray, bounds: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """The log-probability of every symbol after those before it.  Where ``trained`` says that a
    text is in the counts, each word's own outcome is taken out."""
    logs = tree.rest[symbols].astype(float)
    own, predictions = np.repeat(trained.astype(np.intp), np.diff(bounds)), mixer.predictions.value
    for first, many, branch, side, slots in _branches(tree, symbols, bounds, predictions.shape[1] // 3):
        case = np.repeat(own[first : first + STEP], many)
        case *= 1 + side
        step = _mix(tree, predictions, mixer.weights, branch, case, slots)[2]
        step += step
        step += side
        total = np.zeros(len(step) + 1)
        np.cumsum(_pick(mixer.logs, step), out=total[1:])
        ends = np.cumsum(many)
        logs[first : first + STEP] += total[ends] - total[ends - many]
    return logs
