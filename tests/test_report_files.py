"""The files that single report jobs leave behind, read back with their row order."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.functions.dates import parse_as_of
from shelfcast.operators import reports
from shelfcast.sinks import files

from helpers import data_dir


def _written(spark, root, name, column="item_code"):
    """The column's values over all part files, in the order of the files."""
    rows = spark.read.option("header", True).csv(files.dated_path(f"{root}/reports", name, parse_as_of(None)))
    parts = rows.select(column, F.input_file_name().alias("part"), F.monotonically_increasing_id().alias("at")).collect()
    return [r[column] for r in sorted(parts, key=lambda r: (r["part"].rsplit("/", 1)[1], r["at"]))]


@pytest.mark.parametrize("name", ["reorder_point_report", "combined_forecast_report", "danger_zone_report", "purchase_plan_publish"])
def test_dated_csv_is_ordered_by_item(spark, scratch_dir, name):
    rows = getattr(jobs, name)(spark, data_dir("sf0.01"), target=scratch_dir)
    assert _written(spark, scratch_dir, name) == sorted(r["item_code"] for r in rows.select("item_code").collect())


def test_demand_csv_is_ordered_by_brand_and_demand(spark, scratch_dir):
    rows = jobs.demand_report_qat(spark, data_dir("sf0.01"), target=scratch_dir)
    wanted = [r["item_code"] for r in rows.orderBy(*reports.demand_report_order("qat")).collect()]
    assert wanted and _written(spark, scratch_dir, "demand_report_qat") == wanted


def test_brand_job_writes_csv_collection_and_marker(spark, scratch_dir):
    brands = jobs.brand_rollup(spark, data_dir("sf0.01"), target=scratch_dir)
    assert _written(spark, scratch_dir, "brand_rollup", "rank_by_value") == [str(k + 1) for k in range(brands.count())]
    assert spark.read.json(f"{scratch_dir}/snapshots/brands").count() == brands.count()
    assert json.loads(spark.read.text(f"{scratch_dir}/snapshots/_meta").first()[0])["collections"] == ["brands"]


def test_sku_job_replaces_the_collection(spark, scratch_dir):
    jobs.sku_snapshot(spark, data_dir("sf0.01"), target=scratch_dir)
    skus = jobs.sku_snapshot(spark, data_dir("sf0.001"), target=scratch_dir)
    assert spark.read.json(f"{scratch_dir}/snapshots/skus").count() == skus.count()


def test_plan_publishes_only_on_request(spark, scratch_dir):
    jobs.purchase_plan_publish(spark, data_dir("sf0.001"), target=scratch_dir)
    assert not files.path_exists(spark, f"{scratch_dir}/snapshots")
    jobs.purchase_plan_publish(spark, data_dir("sf0.001"), publish=True, target=scratch_dir)
    assert json.loads(spark.read.text(f"{scratch_dir}/snapshots/_meta").first()[0])["collections"] == ["skus", "brands"]


def test_page_scan_lists_groups_without_a_complete_run(spark, scratch_dir):
    pages = [(1, "good", 0, 200, '{"data": []}'), (2, "bad", 0, 403, '{"error": "refused"}')]
    frame = spark.createDataFrame(pages, "fetch_id BIGINT, item_group STRING, page_offset BIGINT, status_code INT, body STRING")
    frame.withColumn("fetched_at", F.lit("2027-01-01").cast("timestamp")).write.parquet(f"{scratch_dir}/in/item_pages.parquet")
    assert jobs.scan_item_pages(spark, f"{scratch_dir}/in", target=f"{scratch_dir}/out").count() == 0
    listed = spark.read.option("header", True).csv(f"{scratch_dir}/out/incomplete_groups").collect()
    assert [r["item_group"] for r in listed] == ["bad"]
