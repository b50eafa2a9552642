"""Properties that hold for any tables: partitioning does not change results,
report item sets nest, demand grows with the horizon, snapshots replace."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.operators import forecast
from shelfcast.sinks import files
from shelfcast.sources.tables import Inputs

from helpers import data_dir


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=23), salt=st.integers(min_value=0, max_value=1000))
def test_partitioning_does_not_change_the_forecast(spark, parts, salt):
    i = Inputs(spark, data_dir("sf0.01"))
    base = sorted(map(tuple, forecast.region_forecast(i.sales, i.channel_map).collect()))
    shuffled = i.sales.repartition(parts, (F.hash("invoice") + F.lit(salt)) % parts)
    assert sorted(map(tuple, forecast.region_forecast(shuffled, i.channel_map).collect())) == base


def test_plan_items_are_shortage_items(spark):
    folder = data_dir("sf0.01")
    plan = jobs.purchase_plan_publish(spark, folder).select("item_code")
    danger = jobs.danger_zone_report(spark, folder).select("item_code")
    assert plan.join(danger, "item_code", "left_anti").count() == 0


def test_demand_grows_with_horizon(spark):
    report = jobs.demand_report_uae(spark, data_dir("sf0.01")).where(
        (F.col("uae_monthly_forecast") >= 0) & F.col("uae_stock").isNotNull()
    )
    cols = [f"uae_{h}_month_demand" for h in (3, 4, 5, 6, 9)]
    for row in report.select(*cols).collect():
        assert list(row) == sorted(row)


def test_rollup_sums_to_dashboard_total(spark):
    folder = data_dir("sf0.01")
    brands = jobs.brand_rollup(spark, folder).agg(F.sum("total_value")).first()[0]
    plan_total = jobs.purchase_plan_publish(spark, folder).agg(F.sum("total_value")).first()[0]
    assert abs(brands - plan_total) < 1e-6


def test_duplicates_compare_values(spark):
    from shelfcast.operators.audits import duplicate_sales_lines
    from shelfcast.sources.tables import SALES_SCHEMA

    base = ("A", "I1", None, "G", "C", None, "CO", 1.0, 2.0, 2.0, None, 0.0, 0.0, None, 2.0)
    rows = [base, base[:11] + (-0.0,) + base[12:], ("B",) + base[1:], ("B",) + base[1:], ("b",) + base[1:]]
    got = sorted((r["item_code"], r["copies"]) for r in duplicate_sales_lines(spark.createDataFrame(rows, SALES_SCHEMA)).collect())
    assert got == [("A", 2), ("B", 2)]


def test_republished_snapshot_drops_absent_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "skus")
    docs = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "doc_key STRING, v DOUBLE")
    files.publish_snapshot(docs, path, "doc_key")
    files.publish_snapshot(docs.where("doc_key = 'A'"), path, "doc_key")
    assert [r["_key"] for r in spark.read.json(path).collect()] == ["A"]


def test_dated_csv_rerun_overwrites(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    for _ in range(2):
        path = files.export_dated_csv(df, scratch_dir, "r", jobs.parse_as_of(None), [F.col("x")])
    assert spark.read.option("header", True).csv(path).count() == 2
