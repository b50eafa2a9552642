"""Loads, the full cycle, restarts and publishing, written to fresh folders."""

from __future__ import annotations

import json
import os

import pytest

from shelfcast import jobs, stored
from shelfcast.plans import cycle
from shelfcast.sinks import files
from shelfcast.sources.tables import Inputs

from helpers import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_table_modes(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    first = files.load_table(df, scratch_dir, "t")
    assert (first.rows_before, first.rows_loaded) == (0, 2)
    again = files.load_table(df, scratch_dir, "t", "append")
    assert (again.rows_before, again.rows_loaded) == (2, 2)
    with pytest.raises(Exception):
        files.load_table(df, scratch_dir, "t", "errorifexists")
    before = files.read_stored(spark, scratch_dir, "t")
    assert before.count() == stored.rows(spark, files.table_location(scratch_dir, "t")) == 4
    # A frame may read the table it replaces, and frames read before stay readable.
    files.load_table(before.where("x = 1"), scratch_dir, "t")
    assert files.read_stored(spark, scratch_dir, "t").count() == 2 and before.count() == 4


def test_full_cycle_outputs(spark, scratch_dir):
    folder = data_dir("sf0.01")
    report = {r["output"]: r["row_count"] for r in jobs.full_cycle(spark, folder, target=scratch_dir, publish=True).collect()}
    assert set(report) == set(cycle.FULL_CYCLE_OUTPUTS)
    target = cycle.Target(scratch_dir)
    for name, n in report.items():
        assert files.read_stored(spark, target.tables, name).count() == n
    # Reports are computed from the reloaded tables.
    inputs = Inputs(spark, folder).with_tables(
        items=files.read_stored(spark, target.tables, "item_master"), bins=files.read_stored(spark, target.tables, "bins")
    )
    assert report["purchase_plan_publish"] == jobs.Core(inputs).plan().count()
    assert report["item_master"] == jobs.scan_item_pages(spark, folder).count()
    csv_path = files.dated_path(target.reports, "demand_report_uae", jobs.parse_as_of(None))
    assert spark.read.option("header", True).csv(csv_path).count() == report["demand_report_uae"]
    marker = json.loads(spark.read.text(f"{target.snapshots}/_meta").collect()[0][0])
    assert marker["collections"] == ["skus", "brands"]
    skus = spark.read.json(f"{target.snapshots}/skus")
    assert skus.count() == skus.select("_key").distinct().count()


def test_restart_after_stop_matches_one_run(spark, scratch_dir):
    folder = data_dir("sf0.01")
    clean, broken = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "broken")
    expected = _rows(jobs.full_cycle(spark, folder, target=clean))

    class Stop(RuntimeError):
        pass

    def stop(name, n):
        if name == "demand_report_qat":
            raise Stop(name)

    with pytest.raises(Stop):
        cycle.full_cycle(spark, Inputs(spark, folder), cycle.Target(broken), on_output=stop)
    spark.createDataFrame([("half",)], "value STRING").write.mode("append").text(
        files.dated_path(cycle.Target(broken).reports, "danger_zone_report", jobs.parse_as_of(None))
    )
    assert _rows(jobs.full_cycle(spark, folder, target=broken)) == expected
    for name in cycle.FULL_CYCLE_OUTPUTS:
        a = files.read_stored(spark, cycle.Target(clean).tables, name)
        b = files.read_stored(spark, cycle.Target(broken).tables, name)
        assert _rows(a) == _rows(b), name
    path = files.dated_path(cycle.Target(broken).reports, "danger_zone_report", jobs.parse_as_of(None))
    assert spark.read.option("header", True).csv(path).count() == dict(expected)["danger_zone_report"]


def test_rerun_reuses_only_outputs_of_the_same_run(spark, scratch_dir):
    folder = data_dir("sf0.01")
    forecast = os.path.join(scratch_dir, "_work", "region_forecast.parquet")
    first = _rows(jobs.full_cycle(spark, folder, target=scratch_dir))
    state = stored.current(spark, forecast)
    assert _rows(jobs.full_cycle(spark, folder, target=scratch_dir)) == first
    assert stored.current(spark, forecast) == state
    later = _rows(jobs.full_cycle(spark, folder, target=scratch_dir, as_of="2026-11-30 12:00:00"))
    assert stored.current(spark, forecast).number > state.number and later != first


def test_sales_import_and_upsert(spark, scratch_dir):
    folder = data_dir("sf0.01")
    imported = jobs.sales_import(spark, folder, target=os.path.join(scratch_dir, "imp"))
    n_new = imported.count()
    stored = Inputs(spark, folder).sales
    merged = jobs.sales_invoice_upsert(spark, folder, target=os.path.join(scratch_dir, "ups"))
    new_invoices = imported.select("invoice").distinct()
    kept = stored.join(new_invoices, "invoice", "left_anti").count()
    assert merged.count() == kept + n_new
