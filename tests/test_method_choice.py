"""The choice of a forecast method against a month-by-month computation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_range
from shelfcast.functions.exprs import SCALE
from shelfcast.operators import backtest
from shelfcast.operators.method_choice import METHODS, forecast_method_choice, seasonal_share
from shelfcast.sources.tables import Inputs

from helpers import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def monthly(inputs):
    """Units per region, item and month, with the items' counting lines."""
    units = defaultdict(dict)
    months = backtest.monthly_units(backtest.daily_units(inputs.sales.where("posting_date < '2026-12-01'"), inputs.channel_map)).collect()
    for r in months:
        for region in ("uae", "qat"):
            if r[f"_n_{region}"]:
                units[r.item_code, region][r.month] = r[f"_ch_{region}"] / SCALE
    return units, min(r.month for r in months)


def said(units, totals, first, month):
    """What the four methods forecast for a month."""
    past = lambda n: sum(units.get(m, 0.0) for m in [m for m in month_range(date(2020, 1, 1), month) if m < month][-n:])
    level = None
    for m in month_range(backtest.HISTORY_START, month)[:-1]:
        x = units.get(m, 0.0)
        level = x if level is None else 0.3 * x + 0.7 * level
    return past(3) / 3, past(6) / 6, level or 0.0, past(3) * seasonal_share(totals, first, month, 3)


def test_choice_equals_month_by_month_computation(inputs, monthly):
    units, first = monthly
    totals = {region: defaultdict(float) for region in ("uae", "qat")}
    for (_, region), series in units.items():
        for m, x in series.items():
            totals[region][m] += x
    found = forecast_method_choice(inputs.sales, inputs.channel_map).collect()
    assert {(r.item_code, r.region) for r in found} == set(units)
    year, chosen = month_range(date(2025, 12, 1), date(2026, 11, 1)), set()
    for r in found:
        series = units[r.item_code, r.region]
        forecasts = [said(series, totals[r.region], first, m) for m in [*year, date(2026, 12, 1)]]
        errors = [sum(abs(f[k] - series.get(m, 0.0)) for f, m in zip(forecasts, year)) / 12 for k in range(4)]
        assert [r[f"{m}_error"] for m in METHODS] == pytest.approx(errors, abs=2e-6)
        best = next(k for k in range(4) if errors[k] <= min(errors) + 1e-6)
        assert r.best_method == METHODS[best] and r.next_units == pytest.approx(forecasts[-1][best], abs=2e-6)
        chosen.add(r.best_method)
    assert chosen == set(METHODS)


@pytest.mark.parametrize("month", [date(2025, 12, 1), date(2026, 9, 1)])
def test_seasonal_share_is_the_seasonal_forecast(inputs, monthly, month):
    units, first = monthly
    known = inputs.sales.where(F.col("posting_date") < F.lit(month))
    found = backtest.seasonal_forecast(known, inputs.channel_map, month, horizon=1).collect()
    for region in ("uae", "qat"):
        totals = defaultdict(float)
        for (_, where), series in units.items():
            for m, x in series.items():
                totals[m] += x if where == region and m < month else 0.0
        share = seasonal_share(totals, first, month, 3)
        recent = [m for m in month_range(first, month) if m < month][-3:]
        for r in found:
            if r.region == region:
                assert (r.forecast_units or 0.0) == pytest.approx(share * sum(units[r.item_code, region].get(m, 0.0) for m in recent), abs=1e-6)


def test_later_lines_change_nothing(inputs):
    choose = lambda sales: sorted(map(tuple, forecast_method_choice(sales, inputs.channel_map, "2026-07-15").collect()))
    assert choose(inputs.sales) == choose(inputs.sales.where("posting_date < '2026-07-01'")) != []
