"""The mixed branch predictions make a proper distribution over words."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelfcast.llm import word_mixing as mixing


def mixer_of(tree, texts, bounds):
    """Counts and random weights, as if learnt from ``texts``."""
    slots, pick = mixing.LEAST_SLOTS, np.random.default_rng(2)
    counts = np.zeros((mixing.CONTEXTS, slots, 2), np.float32)
    for _, _, _, side, places in mixing._branches(tree, texts, bounds, slots):
        for table, slot in zip(counts, places, strict=True):
            np.add.at(table, (slot, side), 1)
    chance = mixing._grid()
    weights = pick.random((mixing.CONTEXTS + 1, 4**mixing.CONTEXTS)).astype(np.float32)
    return mixing.Mixer(SimpleNamespace(value=mixing._predictions(counts)), weights, np.log(np.stack([1 - chance, chance], axis=1)).reshape(-1))


def test_next_words_add_up_to_one_and_do_not_depend_on_neighbouring_texts():
    pick = np.random.default_rng(1)
    counts = np.sort(pick.integers(2, 5000, 3000))[::-1]
    tree = mixing.grow_tree(np.arange(3000, dtype=np.uint64), counts, 40, 700)
    texts = np.r_[pick.integers(0, 3002, 9000), 3000].astype(np.int32)
    mixer = mixer_of(tree, texts, np.array([0, 4500, 9001]))
    for before in (texts[:3], texts[:0]):
        size = len(before) + 1
        each = np.concatenate([np.r_[before, s] for s in range(3002)]).astype(np.int32)
        bounds = np.arange(3003) * size
        logs = mixing.word_logs(tree, mixer, each, bounds, np.zeros(3002, bool))
        assert np.isclose(np.exp(logs[size - 1 :: size]).sum(), 1, atol=1e-4)
        alone = mixing.word_logs(tree, mixer, each[-size:], np.array([0, size]), np.zeros(1, bool))
        assert np.allclose(alone, logs[-size:])


def test_packed_counts_come_back():
    counts = np.array([0, 1, 255, 256, 70_000, 2**31 - 1], np.int32)
    assert mixing._unpack(mixing._pack(counts)).tolist() == counts.tolist()


def test_weights_are_learnt_from_every_branch():
    pick = np.random.default_rng(3)
    tree = mixing.grow_tree(np.arange(500, dtype=np.uint64), np.sort(pick.integers(2, 5000, 500))[::-1], 40, 700)
    words = np.r_[pick.integers(0, 502, 9000), 500].astype(np.int32)
    mixer = mixer_of(tree, words, np.array([0, len(words)]))
    batch = pa.RecordBatch.from_arrays([pa.array([words.tobytes()], pa.binary())], ["symbols"])
    (learnt,) = mixing._learn(SimpleNamespace(value=tree), mixer.predictions)(iter([batch]))
    values, gates = np.array(learnt.column(0)[0].as_py()), 4**mixing.CONTEXTS
    branches = np.diff(tree.first)[tree.group[words]].sum()
    assert branches > 2 * len(words)
    assert values[:gates].sum() == values[gates * (mixing.CONTEXTS + 2) :].sum() == branches


def test_a_words_branches_lie_in_few_blocks_of_slots():
    pick = np.random.default_rng(4)
    tree = mixing.grow_tree(np.arange(2000, dtype=np.uint64), np.sort(pick.integers(2, 5000, 2000))[::-1], 40, 700)
    words = np.r_[pick.integers(0, 2002, 5000), 2000].astype(np.int32)
    for _, many, _, _, places in mixing._branches(tree, words, np.array([0, len(words)]), mixing.LEAST_SLOTS):
        owner = np.repeat(np.arange(len(many)), many)
        for slot in places:
            blocks = np.unique(np.stack([owner, slot // 32]), axis=1)[0]
            assert (np.bincount(blocks) <= -(-many // 5)).all()
            assert len(np.unique(np.stack([owner, slot]), axis=1)[0]) > 0.99 * len(owner)
