"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents for the next one, with the columns
of ``documents``; the last returns the pieces of the packed sequences.  ``folder`` holds the table
``labels``, which the quality stage learns from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.copies import drop_copies
from shelfcast.llm.near_copies import near_copies
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import fit_rules, score_quality
from shelfcast.llm.secrets import redact_secrets


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    rules = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_quality(docs, rules, name="_score_of_text")
    return scored.where("_score_of_text >= 0.5").drop("_score_of_text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts linked by high overlap, keep the document with the smallest id.

    Rows without an id are kept: nothing tells them apart.
    """
    others = near_copies(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents to training sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again.

    Results go to a new folder in the session's shared checkpoint folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    target, docs = f"{shared.rstrip('/')}/corpus-{uuid.uuid4()}", spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
