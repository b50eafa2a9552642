"""Exact nearest vectors by inner product, with segment statistics to skip candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import partitions

#: Vectors in a packed block.
BLOCK = 1024
#: Segments a vector is cut into, coarse to fine.
LEVELS = (4, 16)


def _pack() -> Callable:
    """(id, vector) rows to packed blocks of vectors of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list] = {}

        def block(parts: list) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
            columns = [pa.array([vectors.shape[1]]), pa.array([ids.tobytes()]), pa.array([vectors.astype(np.int64).tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["width", "ids", "vectors"])

        for batch in batches:
            lists = batch.column(1)
            ids, widths, flat = batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                parts = kept.setdefault(int(width), [])
                parts.append((ids[at], flat[starts[at][:, None] + np.arange(width)]))
                if sum(len(p[0]) for p in parts) >= BLOCK:
                    yield block(parts)
                    kept.pop(int(width))
        for parts in kept.values():
            yield block(parts)

    return run


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the scaled mean and deviation.

    For two vectors, the product of these rows bounds their inner product from above, just as
    the distance between the rows bounds their distance from below.
    """
    out = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        out += [part.mean(axis=1) * np.sqrt(part.shape[1]), part.std(axis=1) * np.sqrt(part.shape[1])]
    return np.stack(out, axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: (place of the query, ids, scores) of its k best vectors of the block.

    Bounds from few wide segments come first.  The k vectors of highest bound are scored, which
    gives a floor; finer segments and then exact scores are computed only for those that can
    still reach it.
    """
    wide = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * queries.shape[1] >= 2**52
    exact, q_exact = (vectors, queries) if wide else (vectors.astype(np.float64), queries.astype(np.float64))
    x, q = vectors.astype(np.float64), queries.astype(np.float64)
    levels = [(_statistics(q, s), _statistics(x, s)) for s in LEVELS]
    slack = 1e-9 * (1 + np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1])
    coarse = levels[0][0] @ levels[0][1].T
    for i in range(len(q)):
        other = ids != query_ids[i]
        bound = np.where(other, coarse[i], -np.inf)
        first = np.argpartition(-bound, k)[:k] if len(bound) > k else np.arange(len(bound))
        first = first[other[first]]
        floor = (exact[first] @ q_exact[i]).min() if len(first) == k else -np.inf
        alive = np.flatnonzero(other & (bound >= floor - slack))
        for stats_q, stats_x in levels[1:]:
            alive = alive[stats_x[alive] @ stats_q[i] >= floor - slack]
        scores = exact[alive] @ q_exact[i]
        at = np.flatnonzero(scores >= floor)
        top = at[_best(ids[alive[at]], scores[at], k)]
        yield i, ids[alive[top]], scores[top].astype(np.int64)


def _search(k: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                load = lambda data, w=row.width: np.frombuffer(data, np.int64).reshape(-1, w)
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                found = list(search_block(query_ids, load(row.queries), ids, load(row.vectors), k))
                yield pd.DataFrame(
                    {"query_id": np.repeat(query_ids, [len(f[1]) for f in found]), "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])}
                )

    return run


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of every query.

    Components become floor(scale * x).  Every row but those with the query's own id is a
    candidate, ties go to the smaller id, and a query with fewer candidates returns them all.
    Vectors that are null, empty or hold a null or non-finite component take no part, nor do rows
    without an id; vectors are compared with those of equal length.  Of queries with the same id,
    the one with the smallest vector counts.

    Both sides are packed into blocks; every block of queries meets every block of vectors once,
    and only each pair's k best leave the task.
    """
    whole = F.col(vector_col)
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(whole) > 0) & finite)
    cells = F.transform(whole, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), cells.alias("vector"), is_query.alias("asks"))
    schema = "width long, ids binary, vectors binary"
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = asked.mapInArrow(_pack(), schema).toDF("width", "query_ids", "queries")
    blocks = rows.select("id", "vector").mapInArrow(_pack(), schema)
    # Every block of vectors goes to one lane, every block of queries to all of them.
    lanes = partitions(vectors)
    blocks = blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    queries = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("lane", F.col("lane").cast("long"))
    pairs = blocks.join(queries, ["width", "lane"]).drop("lane")
    found = pairs.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
