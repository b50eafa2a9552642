"""Physical plans: one scan of the sales lines per report, filters pushed to
the scan, no Python functions anywhere."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import jobs

from helpers import data_dir

REPORTS = [
    "region_forecast",
    "demand_report_uae",
    "combined_forecast_report",
    "danger_zone_report",
    "purchase_plan_publish",
    "reorder_point_report",
    "monthly_sales_history",
    "abc_classification",
    "forecast_backtest",
    "approx_customer_reach",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_single_sales_scan_and_no_python(spark, capsys, monkeypatch, name):
    # The plan behind a report, before its rows are computed for the dated CSV.
    monkeypatch.setattr(jobs, "_dated", lambda rows, *_: rows)
    monkeypatch.setattr(jobs.cycle, "write_plan", lambda spark, plan, *_, **__: plan)
    text = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")), capsys)
    sales_scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*invoice_lines\.parquet\]", text)
    assert len(sales_scans) == 1, text
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_window_filter_reaches_the_scan(spark, capsys):
    text = _plan(jobs.region_forecast(spark, data_dir("sf0.01")), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(posting_date,2026-07-01\)", text), text
    assert "ReadSchema: struct<item_code:string,posting_date:date,customer_group:string,company:string,stock_qty:double>" in text


def test_many_repeated_lines_do_not_move_the_others(spark):
    from shelfcast.operators.audits import duplicate_sales_lines
    from shelfcast.sources.tables import SALES_SCHEMA

    names = [c.name for c in StructType.fromDDL(SALES_SCHEMA)]
    rows = spark.range(420_000).select((F.col("id") % 210_000).cast("string").alias("item_code"))
    sales = rows.select(*[F.col(n) if n == "item_code" else F.lit(None).alias(n) for n in names]).to(StructType.fromDDL(SALES_SCHEMA))
    found = duplicate_sales_lines(sales)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.groupBy("copies").count().collect() == [(2, 210_000)]


def test_invoices_are_told_apart_without_sums(spark):
    from shelfcast.operators.history import vat_summary_monthly
    from shelfcast.sources.tables import SALES_SCHEMA

    line = lambda invoice, company: ("A", invoice, None, "G", "C", None, company, 1.0, 2.0, 2.0, None, 0.5, 0.0, None, 2.0)
    found = vat_summary_monthly(spark.createDataFrame([line("1", None), line("1", None), line("2", None), line(None, None), line(None, "CO")], SALES_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_invoice = re.findall(r"HashAggregate\(keys=\[[^\]]*invoice#[^\]]*\], functions=\[(.*?)\]", plan)
    assert by_invoice and not any(by_invoice)
    assert sorted((r["company"] or "", r["line_count"], r["invoice_count"], r["gross"]) for r in found.collect()) == [("", 4, 2, 8.0), ("CO", 1, 0, 2.0)]
