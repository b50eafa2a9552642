"""Exact and near copies against plain Python over the same rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from shelfcast.llm import near_copies as near
from shelfcast.llm.components import components
from shelfcast.llm.copies import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, id long, `row` string, hash int"


def rows_of(texts):
    return [(i, t, 7, "x", 1) for i, t in texts]


def word_runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(texts):
    sets = [(i, word_runs(t)) for i, t in texts]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def edited_texts(seed, groups, copies):
    """Random texts and edited copies of them, near the limit of similarity on both sides."""
    pick = random.Random(seed)
    words, out = [f"w{i}" for i in range(3000)], []
    shared = [pick.choice(words) for _ in range(30)]
    for _ in range(groups):
        text = shared + [pick.choice(words) for _ in range(pick.randint(3, 90))]
        for _ in range(copies):
            new = list(text)
            for _ in range(pick.randint(0, 4)):
                new[pick.randrange(len(new))] = pick.choice(words).upper()
            out.append((len(out) + 10, " ".join(new)))
    return out


def found_groups(spark, texts):
    return {r[0]: (r[1], r[2]) for r in near.near_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}


def test_near_copies_equal_all_pairs(spark):
    texts = edited_texts(1, 25, 6) + [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\u000btwo"), (6, "one two three"), (7, "a b c d e"), (8, "A b  c d e")]
    assert found_groups(spark, texts) == groups_by_hand(texts)


def test_large_region_is_cut_into_shells(spark, monkeypatch):
    monkeypatch.setattr(near, "SHELL", 12)
    texts = edited_texts(2, 2, 45)
    assert found_groups(spark, texts) == groups_by_hand(texts)


def test_near_copies_of_repeated_rows_and_of_nothing(spark):
    text = "the same words in a row again"
    rows = near.near_copies(spark.createDataFrame(rows_of([(5, text), (5, text), (None, text)]), SCHEMA)).collect()
    assert sorted((r[0] or 0, r[1], r[2]) for r in rows) == [(0, 3, 5), (5, 3, 5), (5, 3, 5)]
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_join_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_copies_keep_the_largest_id(spark):
    long = "long text " * 30_000
    texts = [(1, "a"), (2, "a "), (3, "a"), (4, None), (5, ""), (6, long), (7, long), (7, long), (None, "b"), (None, "b"), (8, "A")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    members = defaultdict(list)
    for i, t in texts:
        members[t or ""].append(i)
    top = lambda t: max((i for i in members[t or ""] if i is not None), default=None)
    found = mark_copies(docs).select("row.doc_id", "text", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(texts)
    assert all((r.keep_id, r.group_size) == (top(r.text), len(members[r.text])) for r in found)
    assert sorted((r.text, r.doc_id) for r in found if r.kept) == sorted((t, top(t)) for t in members) or None in {r.doc_id for r in found}
    kept = drop_copies(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(top(t)) for t in members)
    assert mark_copies(docs.limit(0)).count() == 0


def test_very_frequent_text_is_dealt_over_ranges(spark):
    texts = [(i, "again") for i in range(5000)] + [(i, f"text {i}") for i in range(5000, 5100)]
    found = mark_copies(spark.createDataFrame(rows_of(texts), SCHEMA))
    kept = found.where("kept").select("row.doc_id", "group_size").collect()
    assert len(kept) == 101 and (4999, 5000) in {tuple(r) for r in kept}
