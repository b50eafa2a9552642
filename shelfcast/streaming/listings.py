"""Streaming listing pages: stock position and item catalogue kept current.

Pages arrive in any order.  Each batch stores its pages under
``item_group=/batch_id=`` folders; the groups it touches are then re-scanned
from all their stored pages, so a group switches to a newer run only when
that run is complete, and records of failed or incomplete runs never appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import stored
from ..config import DEFAULT_CONFIG, Config
from ..operators.changes import one_record_per_code
from ..operators.inventory import stock_position
from ..sinks import files
from ..sources import pages as pg
from ..sources.tables import conform, schema_of
from .common import run_batches, stream_table

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _store_pages(batch: DataFrame, batch_id: int, pages_path: str) -> list[str]:
    """Store the batch's pages; return the item groups it touched."""
    batch = batch.cache()
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**DYNAMIC).partitionBy(
        "item_group", "batch_id"
    ).parquet(pages_path)
    groups = [r["item_group"] for r in batch.select("item_group").distinct().collect()]
    batch.unpersist()
    return groups


def _stored_pages(spark: SparkSession, batch: DataFrame, pages_path: str, groups: list[str]) -> DataFrame:
    """All stored pages of the groups.  The batch's schema keeps group names text: ``01`` is not ``1``."""
    pages = spark.read.schema(batch.schema).parquet(pages_path)
    return pages.where(F.col("item_group").isin(*groups)).select(*batch.columns)


def maintain_stock_position(
    spark: SparkSession, source_folder: str, rules: DataFrame, target: str, cfg: Config = DEFAULT_CONFIG,
    available_now: bool = True, max_files_per_trigger=None,
):
    """Keep ``<target>/_state/bins`` (kept by item group) on each group's
    latest complete run; the position is computed over it.

    Each run also stores one row that is not ``listed``, so that an empty run
    replaces the group's earlier records."""
    pages_path = f"{target}/_state/bin_pages"
    bins_path = f"{target}/_state/bins"

    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = _store_pages(batch, batch_id, pages_path)
        if not groups:
            return
        parsed = pg.parsed_pages(_stored_pages(spark, batch, pages_path, groups), pg.BIN_RECORD)
        latest = pg.ranked_complete_runs(pg.page_runs(parsed)).where(F.col("run_rank") == 1).checkpoint()
        records = pg.run_records(parsed, latest).withColumn("listed", F.lit(True))
        records = records.unionByName(latest.select(*pg.RUN_KEYS, F.lit(False).alias("listed")), allowMissingColumns=True)
        stored.load(records, bins_path, by="item_group")

    stream = stream_table(spark, source_folder, "bin_pages", max_files_per_trigger)
    return run_batches(stream, handle, f"{target}/_checkpoints/bin_pages", available_now, "bin_pages")


def streamed_stock_position(spark: SparkSession, target: str, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The stock position over every group's current run; no rows before a run is complete."""
    path = f"{target}/_state/bins"
    if stored.rows(spark, path):
        bins = conform(stored.read(spark, path).where("listed"), schema_of("bins"))
    else:
        bins = spark.createDataFrame([], schema_of("bins"))
    return stock_position(bins, rules, cfg)


def maintain_item_catalog(
    spark: SparkSession, source_folder: str, catalog: DataFrame, target: str, available_now: bool = True, max_files_per_trigger=None
):
    """Keep ``<target>/tables/item_master.parquet`` equal to ``catalog`` with every
    completed run upserted.

    ``<target>/_state/applied`` holds, per item group, every code's record from
    the latest complete run listing it."""
    pages_path = f"{target}/_state/item_pages"
    applied_path = f"{target}/_state/applied"

    def handle(batch: DataFrame, batch_id: int) -> None:
        groups = _store_pages(batch, batch_id, pages_path)
        if not groups:
            return
        parsed = pg.parsed_pages(_stored_pages(spark, batch, pages_path, groups), pg.ITEM_RECORD)
        complete = pg.page_runs(parsed).where("complete")
        records = pg.run_records(parsed, complete, extra=("last_fetched_at",))
        per_run = one_record_per_code(records, ("item_group", "fetch_id", "last_fetched_at", "item_code"))
        latest = per_run.groupBy("item_group", "item_code").agg(
            F.max_by(F.struct("item_name", "brand", "last_fetched_at", "fetch_id"), F.struct("last_fetched_at", "fetch_id")).alias("_r")
        )
        stored.load(latest.select("item_group", "item_code", "_r.*"), applied_path, by="item_group")
        files.load_table(streamed_item_catalog(spark, target, catalog), f"{target}/tables", "item_master")

    stream = stream_table(spark, source_folder, "item_pages", max_files_per_trigger)
    return run_batches(stream, handle, f"{target}/_checkpoints/item_pages", available_now, "item_pages")


def streamed_item_catalog(spark: SparkSession, target: str, catalog: DataFrame) -> DataFrame:
    """The catalogue after applying every completed run in fetch order: each
    code takes its record from the latest run listing it, else keeps its row."""
    if not stored.rows(spark, f"{target}/_state/applied"):
        return catalog.select("item_code", "item_name", "brand")
    applied = stored.read(spark, f"{target}/_state/applied")
    latest = applied.groupBy("item_code").agg(
        F.max_by(F.struct("item_name", "brand"), F.struct("last_fetched_at", "fetch_id")).alias("_r")
    ).select("item_code", F.col("_r.item_name").alias("_new_name"), F.col("_r.brand").alias("_new_brand"), F.lit(True).alias("_listed"))
    both = catalog.select("item_code", "item_name", "brand").join(latest, "item_code", "full")
    listed = F.col("_listed").isNotNull()
    return both.select(
        "item_code",
        F.when(listed, F.col("_new_name")).otherwise(F.col("item_name")).alias("item_name"),
        F.when(listed, F.col("_new_brand")).otherwise(F.col("brand")).alias("brand"),
    )
