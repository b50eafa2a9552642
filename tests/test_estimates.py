"""Sketch estimates against exact answers, and forecasts at past month-ends
against the plain forecast run with that clock."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.functions.dates import month_end_noon
from shelfcast.operators import backtest, history
from shelfcast.sources.tables import Inputs

from helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _region_lines(spark, folder):
    i = Inputs(spark, folder)
    lines = history.in_slow_window(i.sales, None, jobs.DEFAULT_CONFIG)
    return history.region_lines(lines, i.channel_map).toPandas()


def test_customer_reach_within_bound(spark, folder):
    exact = _region_lines(spark, folder).dropna(subset=["item_code"]).groupby(["item_code", "region"])["customer"].nunique()
    got = jobs.approx_customer_reach(spark, folder).toPandas().set_index(["item_code", "region"])["customers_estimate"]
    assert set(got.index) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.05 * n, 1)


def test_monthly_invoices_within_bound(spark, folder):
    sales = Inputs(spark, folder).sales.withColumn("month", F.trunc("posting_date", "month")).toPandas()
    exact = sales.groupby(["company", "month"], dropna=False)["invoice"].nunique()
    got = {(r["company"], r["month"]): r["invoices_estimate"] for r in jobs.approx_monthly_invoices(spark, folder).collect()}
    assert len(got) == len(exact)
    for (company, month), n in exact.items():
        key = (None if pd.isna(company) else company, month)
        assert abs(got[key] - n) <= max(0.02 * n, 1)


def test_amount_quantiles_within_one_percent(spark, folder):
    lines = _region_lines(spark, folder).dropna(subset=["item_code"])
    lines = lines[lines["amount"] > 0].assign(brand_code=lambda d: d["item_code"].str[:4])
    got = jobs.approx_amount_quantiles(spark, folder).toPandas().set_index(["brand_code", "region"])
    for key, values in lines.groupby(["brand_code", "region"])["amount"]:
        v = sorted(values)
        for q, col in ((0.5, "p50_amount"), (0.9, "p90_amount")):
            exact = v[max(math.ceil(q * len(v)) - 1, 0)]
            assert abs(got.loc[key, col] - exact) <= 0.01 * abs(exact)
        assert got.loc[key, "value_count"] == len(v)


def test_heavy_hitters_exact_shares(spark, folder):
    lines = _region_lines(spark, folder)
    totals = lines.groupby("region").size()
    shares = lines.dropna(subset=["item_code"]).groupby(["region", "item_code"]).size() / totals
    expected = {k for k, s in shares.items() if s >= 0.01}
    got = {(r["region"], r["item_code"]): r["share_estimate"] for r in jobs.approx_heavy_hitters(spark, folder).collect()}
    assert set(got) == expected
    for k, s in got.items():
        assert abs(s - shares[k]) <= 0.001


@pytest.mark.parametrize("origin", [date(2025, 7, 1), date(2026, 2, 1), date(2026, 4, 1)])
def test_rolling_history_equals_forecast_at_that_clock(spark, origin):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    cols = ["uae_monthly_forecast", "uae_4_month_forecast", "qat_monthly_forecast", "qat_4_month_forecast"]
    daily = backtest.daily_units(i.sales, i.channel_map)
    origins = [date(2025, 7, 1), date(2026, 2, 1), date(2026, 4, 1), date(2026, 12, 1)]
    rolled = backtest.forecasts_at_origins(daily, origins).where(F.col("origin_month") == origin).select("item_code", *cols)
    direct = jobs.region_forecast(spark, folder, as_of=month_end_noon(origin.year, origin.month)).select("item_code", *cols)
    assert sorted(map(tuple, rolled.collect())) == sorted(map(tuple, direct.collect()))


def test_smoothed_forecast_matches_recurrence(spark):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    lines = history.region_lines(i.sales.where(F.col("item_code").isNotNull()), i.channel_map).where(F.col("channel").isNotNull())
    monthly = (
        lines.withColumn("month", F.trunc("posting_date", "month"))
        .where((F.col("month") >= F.lit(date(2025, 7, 1))) & (F.col("month") <= F.lit(date(2026, 11, 1))))
        .groupBy("item_code", "region", "month").agg(F.sum("stock_qty").alias("u"))
        .toPandas()
    )
    months = pd.date_range("2025-07-01", "2026-11-01", freq="MS").date
    expected = {}
    for (code, region), g in monthly.groupby(["item_code", "region"]):
        by = dict(zip(g["month"], g["u"].fillna(0.0)))
        level = by.get(months[0], 0.0)
        for m in months[1:]:
            level = 0.3 * by.get(m, 0.0) + 0.7 * level
        expected[(code, region)] = level
    got = {(r["item_code"], r["region"]): (r["smoothed_monthly"], r["months"]) for r in jobs.smoothed_forecast(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (level, n) in got.items():
        assert n == len(months) and level == pytest.approx(expected[k], abs=1e-6)
