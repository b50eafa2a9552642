"""Ready-made jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``labels``.

Every job takes (spark, folder), reads ``<folder>/<table>.parquet`` and returns a DataFrame with one
row per document, page or piece, or the best vectors of each query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .copies import mark_copies
from .fill_middle import fill_in_middle, restored
from .language_model import score_texts
from .main_text import main_text
from .near_copies import near_copies
from .packing import pack_documents
from .quality import fit_rules, score_quality
from .repeated_passages import cut_repeats
from .secrets import KINDS, secret_spans
from .token_ids import token_digests
from .top_vectors import top_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A fold from 0 that depends on the id alone."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return top_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share three quarters of their five-word runs."""
    return near_copies(_table(spark, folder, "documents"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by kind, with a digest of the unchecked kinds."""
    found = secret_spans(_table(spark, folder, "documents").select("doc_id", "text"), name="found")
    plain = KINDS[:3]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*plain))), 256)
    return found.select("doc_id", *map(count, plain), base.alias("base_sha256"), written(F.col("found")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return token_digests(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one to keep."""
    marked = mark_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", F.sha2("text", 256).alias("text_sha256"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_table(spark, folder, "pages"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"), fold("doc_id", 10) == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from the labels of two folds of three."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    rules = fit_rules(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, rules)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a text whose middle comes last, with digests of it and of the text read back."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text, name: F.sha2(text, 256).alias(name)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output"), "output_sha256"), digest(restored(F.col("output"), F.col("form")), "restored_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs elsewhere in passages of 400 bytes, and a digest of the rest."""
    cut = cut_repeats(_table(spark, folder, "documents"), 400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
