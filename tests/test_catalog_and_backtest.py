"""Catalogue upserts, the backtest and the seasonal forecast against plain
Python versions built from the same tables."""

from __future__ import annotations

import calendar
import json
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.functions.dates import month_end_noon
from shelfcast.operators import history
from shelfcast.sources.tables import Inputs

from helpers import data_dir


def runs_by_group(pdf: pd.DataFrame):
    """Per group: [(order key, records)] of complete runs."""
    pdf = pdf.drop_duplicates()
    out: dict[str, list] = {}
    for (group, fetch), run in pdf.groupby(["item_group", "fetch_id"]):
        if run["page_offset"].duplicated().any():
            continue
        records, complete = [], False
        for body in run.sort_values("page_offset")["body"]:
            try:
                data = json.loads(body).get("data")
            except (ValueError, AttributeError):
                data = None
            if not isinstance(data, list):
                break
            if not data:
                complete = True
                break
            records.extend(data)
        if complete:
            out.setdefault(group, []).append(((run["fetched_at"].max(), fetch), records))
    return out


def best_per_code(records):
    best = {}
    for r in records:
        key = (r.get("item_name") is not None, r.get("item_name") or "", r.get("brand") is not None, r.get("brand") or "")
        code = r.get("item_code")
        if code not in best or key > best[code][0]:
            best[code] = (key, (r.get("item_name"), r.get("brand")))
    return {c: v for c, (_, v) in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_upsert_and_stream(spark, scratch_dir, scale):
    folder = data_dir(scale)
    i = Inputs(spark, folder)
    catalog = {r["item_code"]: (r["item_name"], r["brand"]) for r in i.items.collect()}
    runs = runs_by_group(i.item_pages.toPandas())

    latest_records = [rec for group_runs in runs.values() for rec in max(group_runs, key=lambda x: x[0])[1]]
    listed = best_per_code(latest_records)
    expected = {c: (*v, False, False) for c, v in catalog.items()}
    expected.update({c: (*v, c in catalog, c not in catalog) for c, v in listed.items()})
    got = {r["item_code"]: tuple(r)[1:] for r in jobs.item_catalog_upsert(spark, folder, target=f"{scratch_dir}/u").collect()}
    assert got == expected

    applied = {}
    for key, records in sorted((run for group_runs in runs.values() for run in group_runs), key=lambda x: x[0]):
        applied.update(best_per_code(records))
    streamed = dict(catalog)
    streamed.update(applied)
    got = {r["item_code"]: tuple(r)[1:] for r in jobs.stream_item_catalog(spark, folder, target=f"{scratch_dir}/s").collect()}
    assert got == streamed


def test_backtest_one_origin_by_hand(spark):
    folder = data_dir("sf0.01")
    i = Inputs(spark, folder)
    origin = date(2026, 3, 1)
    fc = jobs.region_forecast(spark, folder, as_of=month_end_noon(2026, 3)).toPandas()
    nxt = date(2026, 4, 1)
    last = date(2026, 4, calendar.monthrange(2026, 4)[1])
    lines = history.region_lines(i.sales.where(F.col("item_code").isNotNull()), i.channel_map)
    actual = (
        lines.where(F.col("channel").isNotNull() & F.col("posting_date").between(nxt, last))
        .groupBy("region", "item_code").agg(F.sum(F.coalesce("stock_qty", F.lit(0.0))).alias("a"))
        .toPandas()
    )
    got = {r["region"]: r for r in jobs.forecast_backtest(spark, folder).where(F.col("origin_month") == origin).collect()}
    for region in ("uae", "qat"):
        f = dict(zip(fc["item_code"], fc[f"{region}_monthly_forecast"]))
        a = {k: v for k, v in zip(actual[actual.region == region]["item_code"], actual[actual.region == region]["a"])}
        items = set(f) | set(a)
        errs = [f.get(k, 0.0) - a.get(k, 0.0) for k in items]
        row = got[region]
        assert row["item_count"] == len(items)
        assert row["actual_units"] == pytest.approx(sum(a.values()), abs=1e-6)
        assert row["forecast_units"] == pytest.approx(sum(f.values()), abs=1e-6)
        assert row["mae"] == pytest.approx(sum(abs(e) for e in errs) / len(items), abs=1e-9)
        assert row["bias"] == pytest.approx(sum(errs) / len(items), abs=1e-9)


def test_seasonal_forecast_shape(spark):
    out = jobs.seasonal_forecast(spark, data_dir("sf0.01")).toPandas()
    assert sorted(out["target_month"].unique()) == [date(2027, 1, 1), date(2027, 2, 1), date(2027, 3, 1), date(2027, 4, 1)]
    assert not out.duplicated(["item_code", "region", "target_month"]).any()
    known = out.dropna(subset=["level", "seasonal_index"])
    assert (abs(known["forecast_units"] - known["level"] * known["seasonal_index"]) < 1e-9).all()
