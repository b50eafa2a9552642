"""Runs, repeated passages and filled middles against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfcast.llm import repeated_passages as passages
from shelfcast.llm.fill_middle import draws, fill_in_middle, restored
from shelfcast.llm.periodic_runs import digest_runs, periodic_runs

SCHEMA = "doc_id long, text string, id long, `key` string, spans int"
#: Made up: texts of all kinds of white space, marks, letters of several bytes, and nothing.
ODD = [None, "", " ", "one", " one two\n", "a\u000bb c", "x <M> y", "é 中 😀 " * 30, "a " * 2000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in texts], SCHEMA)


def runs_by_hand(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and not any(words[i : i + length - p] == words[i + p : i + length] for p in range(1, q)):
                found.add((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeated_words(seed):
    pick = random.Random(seed)
    words = [pick.choice("abc") for _ in range(pick.randint(0, 60))]
    for _ in range(3):
        period, at = [pick.choice("abcd") for _ in range(pick.randint(1, 70))], pick.randint(0, len(words))
        words[at:at] = (period * 8)[: int(len(period) * pick.uniform(2, 7))]
    return " ".join(words)


def test_runs_equal_direct_search(spark):
    texts = [*enumerate(ODD), *((100 + i, repeated_words(i)) for i in range(150)), (100, repeated_words(0)), (None, "a a a a a a")]
    found = periodic_runs(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    expected = []
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((str(doc), len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_strongest_run_is_chosen_exactly(spark):
    words = "a a a a a a b c d e f g " + "p q " * 6 + "r s " * 6 + "t"
    row = digest_runs(frame(spark, [(1, words), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 0, 6, 1, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,6,1\n12,12,2\n24,12,2\n").hexdigest()
    assert tuple(row[1])[1:6] == (0, None, None, None, None) and row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(frame(spark, [])).count() == 0


def cut_by_hand(texts, length, keep_first):
    data = [(t or "").encode() for _, t in texts]
    places = {}
    for k in sorted(range(len(texts)), key=lambda k: (texts[k][0] is not None, texts[k][0] or 0)):
        for a in range(len(data[k]) - length + 1):
            places.setdefault(data[k][a : a + length], []).append((k, a))
    keep = [bytearray(b"\1" * len(d)) for d in data]
    for found in places.values():
        for k, a in found[1:] if keep_first else found if len(found) > 1 else []:
            keep[k][a : a + length] = bytes(length)
    return sorted((str(i), bytes(b for b, k in zip(d, flags) if k)) for (i, _), d, flags in zip(texts, data, keep))


def shared_parts(seed, length):
    pick = random.Random(seed)
    letters = lambda n: "".join(pick.choice("abcdeé ") for _ in range(n))
    pool = [letters(pick.randint(length - 5, 4 * length)) for _ in range(12)]
    texts = [(None, letters(9)), (1, None), (2, ""), (3, "ab" * length), (4, pool[0]), (5, pool[0]), (6, "é" * 3 * length)]
    for i in range(7, 60):
        parts = []
        for _ in range(pick.randint(0, 5)):
            part, a, b = pick.choice(pool), *sorted(pick.choices(range(4 * length), k=2))
            parts += [letters(pick.randint(0, 2 * length)), part[a:b]]
        texts.append((i, "".join(parts)))
    return texts


@pytest.mark.parametrize(("group", "length", "keep_first"), [(2000, 50, False), (2000, 24, True), (2, 130, False), (2, 50, True)])
def test_repeated_passages_equal_all_pairs(spark, monkeypatch, group, length, keep_first):
    monkeypatch.setattr(passages, "GROUP", group)  # 2: passages of most anchors are counted
    texts = shared_parts(length, length)
    found = passages.cut_repeats(frame(spark, texts), length, keep_first).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in found) == cut_by_hand(texts, length, keep_first)
    sizes = {str(i): len((t or "").encode()) for i, t in texts}
    assert all(len(r.kept) + sum(s.end - s.start for s in r.removed) == sizes[str(r.doc_id)] for r in found)


def test_repeated_rows_are_copies_of_each_other(spark):
    text = "".join(chr(97 + k * k % 23) for k in range(90))
    found = passages.cut_repeats(frame(spark, [(1, text), (1, text), (2, "short")]), 40).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == [(1, b""), (1, b""), (2, b"short")]
    assert passages.cut_repeats(frame(spark, []), 40).count() == 0


def test_middles_are_cut_at_drawn_units_and_read_back(spark):
    pick = random.Random(5)
    texts = [*enumerate(ODD), *((i, "".join(pick.choices(["a", "é", " ", "\n", " ", "<P"], k=pick.randint(1, 90)))) for i in range(20, 400)), (None, "a b c")]
    made = fill_in_middle(frame(spark, texts))
    found = made.withColumn("back", restored(made["output"], made["form"])).collect()
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(i), t or "") for i, t in texts)
    texts = {i: t or "" for i, t in texts}
    for r in found:
        text = texts[r.doc_id]
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = draws(42, r.doc_id)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50
        expected = ("plain", None, None, text)
        if not plain:
            form = "spm" if h[3] % 100 < 80 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected = (form, len(prefix), len(middle), output)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
