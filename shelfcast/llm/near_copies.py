"""Groups of documents whose sets of word shingles overlap, found exactly.

Jaccard distance is a metric, so texts can be parted into regions around pivots and each
region joined by itself.  Unrelated texts all lie at distance 1 from each other, which
pivots alone cannot part; the regions are therefore drawn from shared rare shingles:

1. Every shingle that several texts hold is counted.  With a text's shingles in order of
   rarity, two texts that reach the similarity share one among the first few of each.
2. The smallest text holding such a shingle is its pivot; texts connected through pivots
   form a region, so every wanted pair lies within one region.
3. A region is joined exactly.  A large one is cut into shells by distance to its pivot,
   and by the triangle inequality a shell only meets shells that lie near enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .lineage import partitions, settle
from .words import mix, shingle_sets, text_blocks, word_hashes

#: Shingles in more than one of so many documents are common: counted first and not regrouped.
COMMON_SHARE = 1000
#: Texts of a region that one task compares at a time.
SHELL = 1500


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, set sizes, set digests, all hashes set by set."""
    for row, data, offsets in text_blocks(column):
        sets = shingle_sets(*word_hashes(data, offsets), size)
        sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
        ends = np.cumsum(sizes)
        yield row, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64), hashes


def _profile(size: int) -> Callable:
    """(id, text) to (id, n, node, common): set size and digest; on the first row of a block
    also the hashes that many of its texts hold, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, nodes, common = batch.column(0), [], [], []
            for _, sizes, digests, hashes in _sets(batch.column(1), size):
                n.append(sizes)
                nodes.append(digests)
                values, counts = np.unique(hashes, return_counts=True)
                often = counts > max(1, len(sizes) // COMMON_SHARE)
                common += [[{"token": t, "docs": c} for t, c in zip(values[often].view(np.int64).tolist(), counts[often].tolist(), strict=True)]] + [None] * (len(sizes) - 1)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.concatenate(n)), pa.array(np.concatenate(nodes)), pa.array(common, pa.list_(pa.struct([("token", pa.int64()), ("docs", pa.int64())])))],
                    ["id", "n", "node", "common"],
                )

    return run


def _deal(size: int, buckets: int, common: np.ndarray) -> Callable:
    """Texts to packed postings: one row per block of texts and bucket of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, digests, hashes in _sets(batch.column(0), size):
                rows = []
                owner = np.repeat(np.arange(len(sizes)), sizes)
                first = np.zeros(len(sizes), bool)
                first[np.unique(digests, return_index=True)[1]] = True
                at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
                # Common hashes need no regrouping, so they may go to any bucket.
                bucket = np.where(known, (np.uint64(digests[0] & 0xFFFFFFFF) + owner.astype(np.uint64)) % np.uint64(buckets), hashes % np.uint64(buckets)).astype(np.int64)
                bucket = 2 * bucket + known
                order = np.argsort(np.where(first[owner], bucket, 2 * buckets), kind="stable")[: int(first[owner].sum())]
                bucket, hashes, owner = bucket[order], hashes[order], owner[order].astype(np.uint16)
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else []
                for a, b in zip(cuts, [*cuts[1:], len(bucket)], strict=True):
                    used, place = np.unique(owner[a:b], return_inverse=True)
                    rows.append((int(bucket[a]) // 2, bool(bucket[a] % 2), hashes[a:b].tobytes(), place.astype(np.uint16).tobytes(), digests[used].tobytes(), sizes[used].astype(np.int32).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "common", "hashes", "owners", "nodes", "sizes"])

    return run


def _shared(pdf: pd.DataFrame) -> pd.DataFrame:
    """The postings of one bucket whose hash several texts hold, with the number of texts."""
    out = []
    for common, part in pdf.groupby("common"):
        hashes = np.frombuffer(b"".join(part["hashes"]), np.int64)
        lengths = [len(x) // 8 for x in part["nodes"]]
        shift = np.repeat(np.cumsum(lengths) - lengths, [len(x) // 8 for x in part["hashes"]])
        place = np.frombuffer(b"".join(part["owners"]), np.uint16) + shift
        nodes, sizes = np.frombuffer(b"".join(part["nodes"]), np.int64), np.frombuffer(b"".join(part["sizes"]), np.int32)
        if common:
            docs = np.full(len(hashes), np.iinfo(np.int32).max)
            order = np.arange(len(hashes))
        else:
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            order = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        order = order[np.lexsort((nodes[place[order]], hashes[order]))]
        token, node = hashes[order], nodes[place[order]]
        keep = np.ones(len(order), bool)
        keep[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])  # copies of one set count once
        order, token, node = order[keep], token[keep], node[keep]
        if not common:
            _, which, docs = np.unique(token, return_inverse=True, return_counts=True)
            docs = docs[which]
        else:
            docs = docs[: len(order)]
        keep = docs > 1
        out.append(pd.DataFrame({"node": node[keep], "n": sizes[place[order]][keep], "token": token[keep], "docs": docs[keep]}))
    return pd.concat(out)


def _overlaps(tokens: list[np.ndarray]) -> np.ndarray:
    """The number of tokens that each two of the sets share."""
    k = len(tokens)
    owner = np.repeat(np.arange(k), [len(t) for t in tokens])
    _, token, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    owner, starts = owner[order], np.cumsum(count) - count
    shared = np.zeros((k, k), np.float32)
    often = np.flatnonzero(count > max(8, k // 16))
    for part in np.array_split(often, len(often) // 2048 + 1):  # tokens of many sets: a product of dense columns
        columns = np.zeros((k, len(part)), np.float32)
        for j, t in enumerate(part):
            columns[owner[starts[t] : starts[t] + count[t]], j] = 1
        shared += columns @ columns.T
    for c in range(2, max(8, k // 16) + 1):  # of few: the pairs themselves
        for part in np.array_split(at := starts[count == c], len(at) * c * c // 2_000_000 + 1):
            held = owner[part[:, None] + np.arange(c)]
            np.add.at(shared.reshape(-1), (held[:, :, None] * k + held[:, None, :]).reshape(-1), np.float32(1))
    return shared


def _join_region(percent: int) -> Callable:
    """Exact links of one region or of two shells, as a forest: each text with its root."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("node")
        nodes, n = pdf["node"].to_numpy(), pdf["n"].to_numpy().astype(np.int64)
        shared = _overlaps([np.asarray(t) for t in pdf["tokens"]]).astype(np.int64)
        linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
        np.fill_diagonal(linked, True)
        root = np.arange(len(n))
        while True:
            least = np.where(linked, root[None, :], len(n)).min(axis=1)
            least = least[least]
            if (least == root).all():
                break
            root = least
        own = root != np.arange(len(n))
        return pd.DataFrame({"a": nodes[own], "b": nodes[root[own]]})

    return run


def _shells(nodes: DataFrame, percent: int) -> DataFrame:
    """Deal the texts of every region to the comparisons they take part in: (region, x, y).

    Regions of up to SHELL texts are one comparison.  In larger ones the texts are ordered by
    distance to the region's pivot and cut into shells; two shells are compared unless the gap
    between their distances rules out every pair.
    """
    size = F.count("*").over(Window.partitionBy("region"))
    nodes = settle(nodes.withColumn("many", size > SHELL))
    small = nodes.where("not many").select("region", F.lit(0).alias("x"), F.lit(0).alias("y"), "node", "n", "tokens")
    large = nodes.where("many")
    if large.isEmpty():
        return small
    pivots = large.where("node = region").select("region", F.col("n").alias("pn"), F.col("tokens").alias("pt"))
    shared = F.size(F.array_intersect("tokens", "pt"))
    placed = large.join(pivots, "region").withColumn("far", 1 - shared / (F.col("n") + F.col("pn") - shared)).drop("pn", "pt")
    placed = settle(placed.withColumn("shell", F.floor((F.row_number().over(Window.partitionBy("region").orderBy("far", "node")) - 1) / SHELL).cast("int")))
    spans = placed.groupBy("region", "shell").agg(F.min("far").alias("lo"), F.max("far").alias("hi"))
    other = spans.select("region", F.col("shell").alias("y"), F.col("lo").alias("lo2"))
    pairs = spans.join(other, "region").where((F.col("shell") <= F.col("y")) & (F.col("lo2") - F.col("hi") <= 1 - percent / 100 + 1e-9))
    pairs = pairs.select("region", F.col("shell").alias("x"), "y").withColumn("shell", F.explode(F.array_distinct(F.array("x", "y"))))
    return small.union(placed.join(pairs, ["region", "shell"]).select("region", "x", "y", "node", "n", "tokens"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    A document's set holds its distinct runs of ``size`` lower-cased words; fewer words make one
    run.  Two documents are linked when they share at least ``percent`` per cent of the union of
    their sets.  ``component_id`` is the smallest id reachable over links, the own id included.

    Null and blank texts have an empty set and are linked with nothing.  Repeated rows stay and
    get the same component.  A null id never becomes a component's id unless the component has no
    other.  Sets are told apart by 64-bit digests.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = settle(rows.mapInArrow(_profile(size), "id long, n long, node long, common array<struct<token: long, docs: long>>"))
    members = profile.select("id", "n", "node")
    least = members.count() // COMMON_SHARE
    common = profile.select(F.explode("common").alias("c")).groupBy("c.token").agg(F.sum("c.docs").alias("docs")).where(F.col("docs") > max(least, 100))
    # At most COMMON_SHARE times the mean set size: each takes part in more than 1 / COMMON_SHARE of all sets.
    common = np.sort(common.select("token").toPandas()["token"].to_numpy().astype(np.int64).view(np.uint64))

    buckets = partitions(docs)
    packed = rows.select("text").mapInArrow(_deal(size, buckets, common), "bucket long, common boolean, hashes binary, owners binary, nodes binary, sizes binary")
    shared = packed.groupBy("bucket").applyInPandas(_shared, "node long, n int, token long, docs int")

    # With n - s of n shingles held by no other text, s others remain; the first n - ceil(n * percent / 100) + 1 count.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    # A set: copies of a text in different blocks send the same common shingles.
    nodes = shared.groupBy("node", "n").agg(F.sort_array(F.collect_set(F.struct("docs", "token"))).alias("held"))
    nodes = nodes.withColumn("rare", (first - (F.col("n") - F.size("held"))).cast("int")).where("rare > 0")
    nodes = settle(nodes.select("node", "n", "rare", F.col("held.token").alias("tokens")))

    rare = nodes.select("node", F.explode(F.slice("tokens", F.lit(1), F.col("rare"))).alias("token"))
    pivots = rare.groupBy("token").agg(F.min("node").alias("pivot"), F.count("*").alias("texts")).where("texts > 1")
    regions = components(rare.join(pivots, "token").select("node", "pivot"))
    placed = nodes.join(regions, "node").select(F.col("root").alias("region"), "node", "n", "tokens")
    links = _shells(placed, percent).groupBy("region", "x", "y").applyInPandas(_join_region(percent), "a long, b long")

    texts = members.where("n > 0").groupBy("node").agg(F.min("id").alias("first"))
    texts = settle(texts.join(components(links), "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")))
    groups = texts.groupBy("root").agg(F.min("first").alias("component_id"))
    found = texts.join(groups, "root").select("node", "component_id")
    blank = members.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    joined = members.where("n > 0").join(found, "node", "left").select("id", "n", "component_id")
    return joined.union(blank).toDF(id_col, "n_shingles", "component_id")
