"""Exact copies of texts, found by sorting whole texts over sampled ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import partitions, settle

#: A text that fills more than one in so many rows has its rows dealt over several ranges.
FREQUENT_SHARE = 256


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, keep_id, group_size, kept, text): every input row with the group of its text.

    Texts are equal when they are identical; a null text counts as empty.  Of each group the
    row with the largest id stays, exactly one even if that id is repeated.  ``row`` holds the
    input columns, so that no column name can clash.

    The rows are range-partitioned by sampled splitters and sorted by text, so that equal texts
    lie side by side and whole texts are compared with their neighbours.  Splitters hold the
    start of a text and its hash, which bounds what the sampling sends to the driver.  A very
    frequent text is summed up beforehand and its rows get several ranges.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    counts = settle(rows.groupBy("hash").count())
    least = F.lit(max(1000, (counts.agg(F.sum("count")).first()[0] or 0) // FREQUENT_SHARE))
    often = counts.where(F.col("count") > least).select("hash")
    # Fewer than FREQUENT_SHARE texts, together no longer than so many texts of mean length.
    totals = rows.join(F.broadcast(often), "hash", "left_semi").groupBy("text").agg(F.max("id").alias("top"), F.count("*").alias("total"))
    totals = settle(totals)
    rows = rows.join(F.broadcast(totals), "text", "left")
    part = F.when(F.col("total").isNotNull(), F.pmod(F.xxhash64("id"), F.ceil(F.col("total") / least))).otherwise(0)
    keys = ["start", "hash", "part"]
    rows = rows.withColumn("start", F.substring("text", 1, 16)).withColumn("part", part)
    rows = rows.repartitionByRange(partitions(docs), *keys)
    equal = Window.partitionBy(*keys, "text")
    newest = equal.orderBy(F.col("id").desc_nulls_last())
    marked = rows.select(
        "row", "id", "text",
        F.coalesce("top", F.max("id").over(equal)).alias("keep_id"),
        F.coalesce("total", F.count("*").over(equal)).alias("group_size"),
        F.row_number().over(newest).alias("place"),
    )
    stays = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return marked.select("row", "keep_id", "group_size", stays.alias("kept"), "text")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, unchanged."""
    return mark_copies(docs, id_col, text_col).where("kept").select("row.*")
