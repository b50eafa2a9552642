"""Texts to token ids and back.

Texts of usual length are encoded run by run: white space parts what may merge, so each run
without white space is encoded once per worker and looked up afterwards.  A long text is cut into
halves again and again; the pieces are encoded in parallel, wherever the cuts fall, and joined
like a tree.  At each join a window around the cut is encoded anew and grows until it agrees with
both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import partitions
from .vocabulary import drops_space, tokenizer

#: Characters above which a text is cut.
LONG = 40_000
#: Runs that a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Tokens in a row that must be the same on both sides of a seam.
AGREE = 8

Tokens = list[tuple[int, int, int]]  # (start, end, id) by place in the whole text


def _common_run(a: Tokens, b: Tokens, backwards: bool) -> tuple[int, int] | None:
    """Where ``a`` and ``b`` first (or last, in b) hold the same AGREE tokens."""
    places = {t: i for i, t in enumerate(a)}
    steps = range(len(b) - AGREE, -1, -1) if backwards else range(len(b) - AGREE + 1)
    for j in steps:
        i = places.get(b[j])
        if i is not None and a[i : i + AGREE] == b[j : j + AGREE]:
            return i, j
    return None


def join_tokens(text: str, left: Tokens, right: Tokens, begin: int, end: int, encode: Callable[[str], Tokens], window: int = 32) -> Tokens:
    """The tokens of ``text[begin:end]`` from those of two neighbouring parts.

    Tokens next to each other in some encoding may always follow each other, so once the window
    shares a run of tokens with either side, the three fit together as one encoding.
    """
    while True:
        first, last = max(0, len(left) - window), min(len(right), window)
        a = left[first][0] if first else begin
        b = right[last - 1][1] if last < len(right) else end
        middle = [(s + a, e + a, i) for s, e, i in encode(text[a:b])]
        if not first and last == len(right):
            return middle
        before = _common_run(left[first:], middle, False) if first else (0, 0)
        after = _common_run(right[:last], middle, True) if last < len(right) else (last, len(middle))
        if before and after and before[1] + AGREE * bool(first) <= after[1]:
            return left[: first + before[0]] + middle[before[1] : after[1]] + right[after[0] :]
        window *= 4


def _encode(file: str) -> Callable[[str], Tokens]:
    found = tokenizer(file)

    def run(text: str) -> Tokens:
        e = found.encode(text, add_special_tokens=False)
        return [(a, b, i) for (a, b), i in zip(e.offsets, e.ids, strict=True)]

    return run


def _short_texts(file: str) -> Callable:
    """Per text: its ids as decimals with a space between, and the decoded text."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found, by_run = tokenizer(file), drops_space(file)
        ids: dict[str, str] = {}
        decoded: dict[str, str] = {}

        def learn(runs: list[str]) -> None:
            coded = [e.ids for e in found.encode_batch_fast(runs, add_special_tokens=False)]
            for r, i, d in zip(runs, coded, found.decode_batch(coded, skip_special_tokens=False), strict=True):
                ids[r] = " ".join(map(str, i)) + " " if i else ""
                decoded[r] = d + " " if i else ""

        for texts in batches:
            rows = []
            for first in range(0, len(texts), 500):
                part = [t or "" for t in texts[first : first + 500]]
                split = [t.replace("\n", " ").split(" ") for t in part] if by_run else [[t] for t in part]
                if len(ids) > REMEMBERED or not by_run:
                    ids.clear()
                    decoded.clear()
                learn(list(set().union(*split).difference(ids)))
                rows += [("".join(map(ids.__getitem__, s))[:-1], "".join(map(decoded.__getitem__, s))[:-1]) for s in split]
            yield _digests(rows)

    return run


def _digests(rows: list[tuple[str, str]]) -> pd.DataFrame:
    sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
    return pd.DataFrame([(i.count(" ") + bool(i), sha(i), sha(d)) for i, d in rows], columns=["n_tokens", "ids_sha256", "decoded_sha256"])


def _pieces(file: str) -> Callable:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encode(file)
        for texts in batches:
            yield pd.Series([[x for token in encode(t) for x in token] for t in texts])

    return run


def _join_pieces(file: str) -> Callable:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("piece")
        text, encode, parts, begin = "".join(pdf["text"]), _encode(file), [], 0
        for piece, flat in zip(pdf["text"], pdf["tokens"], strict=True):
            flat = [int(x) for x in flat]
            parts.append((begin, begin + len(piece), [(a + begin, b + begin, i) for a, b, i in zip(flat[::3], flat[1::3], flat[2::3], strict=True)]))
            begin += len(piece)
        while len(parts) > 1:
            pairs = [(a[0], b[1], join_tokens(text, a[2], b[2], a[0], b[1], encode)) for a, b in zip(parts[::2], parts[1::2], strict=False)]
            parts = pairs + parts[len(pairs) * 2 :]
        ids = [i for _, _, i in parts[0][2]]
        out = _digests([(" ".join(map(str, ids)), tokenizer(file).decode(ids, skip_special_tokens=False))])
        out.insert(0, "id", pdf["id"].iloc[0])
        return out.loc[out.index.repeat(pdf["copies"].iloc[0])]

    return run


def token_digests(docs: DataFrame, file: str, id_col: str = "doc_id", text_col: str = "text", long: int = LONG) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    ``file`` is a tokenizer's JSON file, readable on every executor.  No special tokens are added.
    A null text is empty: no tokens, digests of the empty string.  Repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    digests = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    columns = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
    short = rows.where(F.length("text") <= long).withColumn("d", F.pandas_udf(_short_texts(file), digests)("text")).select("id", "d.*")
    cut = rows.where(F.length("text") > long).groupBy("id", "text").agg(F.count("*").alias("copies"))
    halvings = F.ceil(F.log2(F.length("text") / long)).cast("int")
    size = F.ceil(F.length("text") / F.pow(F.lit(2), halvings)).cast("int")
    cut = cut.withColumn("size", size).withColumn("key", F.xxhash64("text"))
    cut = cut.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / F.col("size")).cast("int"))))
    cut = cut.select("id", "key", "copies", "piece", F.substring("text", F.col("piece") * F.col("size") + 1, F.col("size")).alias("text"))
    cut = cut.repartition(partitions(docs), "id", "key", "piece").withColumn("tokens", F.pandas_udf(_pieces(file), "array<int>")("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    joined = cut.groupBy("id", "key").applyInPandas(_join_pieces(file), f"id {id_type}, {digests}")
    return short.select(columns).union(joined.select(columns)).withColumnRenamed("id", id_col)
