"""Nearest vectors, the language model and the quality rules on small tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language_model import score_texts
from shelfcast.llm.quality import fit_rules, score_quality
from shelfcast.llm.top_vectors import search_block, top_vectors

VECTORS = "vec_id long, embedding array<float>, score int"


def best_by_hand(vectors, query, k):
    own = np.floor(64 * np.array(dict(vectors)[query], dtype=np.float32).astype(float))
    scores = [(-int(np.floor(64 * np.array(v, dtype=np.float32).astype(float)) @ own), i) for i, v in vectors if i != query]
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in pick.normal(size=10) * (1 + i % 3)]) for i in range(300)]
    vectors += [(i, vectors[i % 7][1]) for i in range(300, 330)]
    odd = [(900, None), (901, [1.0] * 9 + [None]), (902, [float("nan")] * 10), (903, [float("-inf")] * 10), (None, [1.0] * 10), (904, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], VECTORS)
    found = {}
    for q, rank, i, score in top_vectors(table, F.col("vec_id") % 100 == 0, k=5).collect():
        found.setdefault(q, []).append((rank, i, score))
    assert {q: sorted(r) for q, r in found.items()} == {q: best_by_hand(vectors, q, 5) for q in (0, 100, 200, 300)}


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [2.0], 1), (2, [2.0], 1)], VECTORS)
    assert [tuple(r) for r in top_vectors(table, F.col("vec_id") == 0, k=20).orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, 8192)]
    assert top_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_is_exact_beyond_doubles():
    big = np.array([[2**30, 1], [2**30, 2]], dtype=np.int64)
    (_, ids, scores), = search_block(np.array([9]), big[:1], np.array([1, 2]), big, 2)
    assert ids.tolist() == [2, 1] and scores.tolist() == [2**60 + 2, 2**60 + 1]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["".join(pick.choice(["ka", "to", "ri", "me", "su", "no"]) for _ in range(pick.randint(1, 4))) for _ in range(400)]
    return [" ".join(pick.choices(words, [1 / (i + 1) for i in range(400)], k=pick.randint(20, 120))) for _ in range(300)]


def test_language_model_counts_and_beats_plain_counts(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1000, None, "x"), (1010, "Katori  kaToRi unseen-Wordé", "x"), (1011, "", "x"), (1011, "", "x")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, word string"), F.col("doc_id") % 10 == 0).toPandas()
    assert len(found) == len(rows) and found["score"].between(-1e9, 0).all()
    seen = Counter()
    for i, t, _ in rows:
        if i % 10:
            seen.update([*(t or "").lower().split(), None])
    total, base = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    for row in found.itertuples():
        said = [*(dict((r[0], r[1]) for r in rows)[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(said), sum(seen[w] > 0 for w in said), total)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 0.1) / base) for w in said), rel_tol=1e-9)
    held_out = found[found["held_out"]]
    assert held_out["score"].sum() > 1.1 * held_out["base_score"].sum()


def test_language_model_charges_long_words_by_length(spark, texts):
    # Made-up text without white space.
    pick = random.Random(7)
    long = ["".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (2000, 8000)]
    rows = [(10 * i + 1, t) for i, t in enumerate(texts)] + [(10, long[0]), (20, long[1]), (30, f"{long[0]} {long[0]}")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0).where("held_out").toPandas()
    short, longer, twice = found.sort_values("doc_id")["score"]
    assert short < -2000 and 3.5 < longer / short < 4.5 and math.isclose(twice, short, rel_tol=0.01)


def test_language_model_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.col("doc_id") % 10 == 0).count() == 0
    alone = score_texts(spark.createDataFrame([(0, "only held out")], "doc_id long, text string"), F.lit(True)).first()
    assert alone["train_tokens"] == 0 and alone["score"] <= 0


def test_quality_rules_hold_on_new_texts(spark, texts):
    bad = [t.replace(" ", "*** ") if i % 2 else " ".join(w for w in t.split() for _ in range(3)) for i, t in enumerate(texts)]
    rows = [(i, t, int(i < 300), 1) for i, t in enumerate(texts + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score int")
    learnt = F.col("doc_id") % 3 != 1
    rules = fit_rules(table, table.where(learnt))
    scored = score_quality(table, rules).where(~learnt)
    right = scored.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 0.97 * scored.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, rules).collect())
    assert fit_rules(table, table.where("quality = 1")).rules == []
