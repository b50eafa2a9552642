"""Streaming jobs fed file by file, stopped and restarted, against the batch jobs."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.operators import history
from shelfcast.sinks import files
from shelfcast.sources.tables import Inputs
from shelfcast.streaming import listings, sales

from helpers import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, key, parts, folder, name):
    """Write a table as ``parts`` files (by a hash of ``key``) under ``folder/name.parquet``."""
    staged = df.withColumn("_part", F.abs(F.hash(key)) % parts)
    return [staged.where(F.col("_part") == p).drop("_part") for p in range(parts)]


def test_monthly_stream_matches_history(spark, scratch_dir):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for p in _split(i.sales, "invoice", 3, source, "invoice_lines"):
        p.write.mode("append").parquet(f"{source}/invoice_lines.parquet")
        sales.maintain_monthly_sales(spark, source, i.channel_map, target)
    got = sales.monthly_sales_table(spark, target)
    assert _rows(got) == _rows(history.monthly_sales_history(i.sales, i.channel_map))


def test_monthly_stream_replayed_batch_changes_nothing(spark, scratch_dir):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    i.sales.write.parquet(f"{source}/invoice_lines.parquet")
    sales.maintain_monthly_sales(spark, source, i.channel_map, target)
    before = _rows(sales.monthly_sales_table(spark, target))
    # A stop after the batch's writes but before its commit: the batch runs again.
    commits = os.path.join(target, "_checkpoints", "monthly_sales", "commits")
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    sales.maintain_monthly_sales(spark, source, i.channel_map, target)
    assert _rows(sales.monthly_sales_table(spark, target)) == before


def test_stock_stream_matches_batch(spark, scratch_dir):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for p in _split(i.bin_pages, "page_offset", 3, source, "bin_pages"):
        p.write.mode("append").parquet(f"{source}/bin_pages.parquet")
        listings.maintain_stock_position(spark, source, i.warehouse_rules, target)
    got = listings.streamed_stock_position(spark, target, i.warehouse_rules)
    assert _rows(got) == _rows(jobs.stock_refresh(spark, folder, target=os.path.join(scratch_dir, "batch")))


def test_catalog_stream_keeps_unlisted_items(spark, scratch_dir):
    folder = data_dir("sf0.01")
    got = jobs.stream_item_catalog(spark, folder, target=scratch_dir)
    catalog = Inputs(spark, folder).items
    assert got.select("item_code").distinct().count() == got.count()
    assert catalog.join(got, "item_code", "left_anti").count() == 0


def _page(run, group, offset, hour, codes):
    """A made-up listing page; ``codes`` None makes a failed one."""
    data = [{"item_code": c, "warehouse": "W", "actual_qty": 5.0, "item_name": c, "brand": "New"} for c in codes or []]
    body = json.dumps({"error": "refused"} if codes is None else {"data": data})
    return run, group, offset, datetime(2027, 1, 1, hour), 200, body


PAGE = "fetch_id BIGINT, item_group STRING, page_offset BIGINT, fetched_at TIMESTAMP, status_code INT, body STRING"


def test_stock_stream_switches_groups_to_their_newest_complete_run(spark, scratch_dir):
    rules = spark.createDataFrame(
        [("uae", "include", "W", False), ("qat", "include", "W", False)], "region STRING, mode STRING, pattern STRING, is_prefix BOOLEAN"
    )
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")

    def arrive(*pages):
        spark.createDataFrame(pages, PAGE).coalesce(1).write.mode("append").parquet(f"{source}/bin_pages.parquet")
        listings.maintain_stock_position(spark, source, rules, target)
        return {r["item_code"] for r in listings.streamed_stock_position(spark, target, rules).collect()}

    assert arrive(_page(1, "1", 0, 1, None)) == set()
    assert arrive(_page(2, "01", 0, 2, ["A"]), _page(2, "01", 500, 2, []), _page(3, "1", 0, 2, ["B"])) == {"A"}
    assert arrive(_page(3, "1", 500, 2, [])) == {"A", "B"}
    assert arrive(_page(4, "01", 0, 3, [])) == {"B"}


def test_catalog_stream_writes_the_catalogue(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    old = spark.createDataFrame([("A", "a", "Old"), ("B", "b", "Old")], "item_code STRING, item_name STRING, brand STRING")
    old.write.parquet(f"{source}/item_master.parquet")
    spark.createDataFrame([_page(1, "1", 0, 1, None)], PAGE).write.parquet(f"{source}/item_pages.parquet")
    assert _rows(jobs.stream_item_catalog(spark, source, target)) == _rows(old)
    pages = [_page(2, "1", 0, 2, ["B", "C"]), _page(2, "1", 500, 2, [])]
    spark.createDataFrame(pages, PAGE).coalesce(1).write.mode("append").parquet(f"{source}/item_pages.parquet")
    jobs.stream_item_catalog(spark, source, target)
    assert _rows(files.read_stored(spark, f"{target}/tables", "item_master")) == [("A", "a", "Old"), ("B", "B", "New"), ("C", "C", "New")]
