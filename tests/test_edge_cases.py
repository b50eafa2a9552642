"""Replenishment rules on a small hand-made table set with known answers.

The rows are made up for this test: two companies (CO_UAE, CO_QAT) plus one
in no region, overlapping warehouse rules, NULL and negative quantities, a
sale exactly on a window cut-off, a code with '/' next to its '-' twin, and
an item sold but not catalogued.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shelfcast.config import Config
from shelfcast.operators import forecast, inventory, reports

AS_OF = datetime(2024, 5, 31, 12, 0, 0)
CFG = Config()

ITEMS = [
    ("AAAA-1", None, None),
    ("AAAA-2", None, "Zeta"),
    ("AAAA-3", None, "Alpha"),
    ("BBBB-1", None, "Beta"),
    ("BBBB/1", None, "Beta"),
    ("CCCC-1", None, "Gamma"),
    ("CCCC-2", None, "Gamma"),
    ("DDDD-1", None, "Delta"),
]

SALES = [
    ("AAAA-1", date(2024, 4, 10), "CO_UAE", "Individual", 9.0),
    ("AAAA-1", date(2024, 4, 11), "CO_UAE", "Staff", 5.0),
    ("AAAA-1", date(2024, 4, 12), "CO_QAT", "B2B", 3.0),
    ("AAAA-2", date(2024, 3, 1), "CO_UAE", "Market Place", 12.0),
    ("AAAA-2", date(2024, 2, 29), "CO_UAE", "Market Place", 6.0),
    ("AAAA-3", date(2024, 5, 1), "CO_UAE", "VIP", 6.0),
    ("AAAA-3", date(2024, 5, 2), "CO_UAE", "VIP", -2.0),
    ("BBBB-1", date(2024, 5, 5), "CO_UAE", "B2B", 3.0),
    ("BBBB/1", date(2024, 6, 15), "CO_QAT", "Individual", 3.0),
    ("CCCC-1", date(2024, 1, 15), "CO_UAE", "VIP", 7.0),
    ("CCCC-2", date(2024, 5, 1), "CO_OTHER", "VIP", 4.0),
    ("DDDD-1", date(2023, 11, 30), "CO_UAE", "VIP", 8.0),
    ("ZZZZ-1", date(2024, 5, 1), "CO_UAE", "VIP", 1.0),
]

STOCK = [
    ("AAAA-1", "UAE-MAIN", 1.0, 10.0),
    ("AAAA-1", "TRANSIT", 1.0, 20.0),
    ("AAAA-1", "RETURNS", 50.0, 0.0),
    ("AAAA-2", "UAE-MAIN", 2.0, 5.0),
    ("AAAA-2", "DHW-1", 4.0, 5.0),
    ("AAAA-3", "UAE-MAIN", 0.0, 8.0),
    ("AAAA-3", "QAT-MAIN", 9.0, 8.0),
    ("BBBB/1", "QAT-MAIN", 100.0, 7.0),
    ("CCCC-1", "UAE-MAIN", -1.0, 4.0),
    ("CCCC-2", None, 5.0, 3.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    items = spark.createDataFrame(ITEMS, "item_code STRING, item_name STRING, brand STRING")
    sales = spark.createDataFrame(
        SALES, "item_code STRING, posting_date DATE, company STRING, customer_group STRING, stock_qty DOUBLE"
    )
    bins = spark.createDataFrame(
        [(c, w, q, 0.0, r, None) for c, w, q, r in STOCK],
        "item_code STRING, warehouse STRING, actual_qty DOUBLE, reserved_qty DOUBLE, valuation_rate DOUBLE, stock_value DOUBLE",
    )
    groups = [("showroom", "Individual"), ("showroom", "VIP"), ("ecommerce", "Market Place"), ("distribution", "B2B")]
    channel_map = spark.createDataFrame(
        [(r, co, ch, g) for r, co in (("uae", "CO_UAE"), ("qat", "CO_QAT")) for ch, g in groups],
        "region STRING, company STRING, channel STRING, customer_group STRING",
    )
    rules = spark.createDataFrame(
        [
            ("uae", "exclude", "QAT-MAIN", False),
            ("uae", "exclude", "RETURNS", False),
            ("uae", "exclude", "DHW", True),
            ("qat", "include", "QAT-MAIN", False),
            ("qat", "include", "TRANSIT", False),
            ("qat", "include", "DHW", True),
        ],
        "region STRING, mode STRING, pattern STRING, is_prefix BOOLEAN",
    )
    fc = forecast.region_forecast(sales, channel_map, AS_OF, CFG)
    position = inventory.stock_position(bins, rules, CFG)
    details = inventory.item_details(items, bins)
    return {"items": items, "sales": sales, "bins": bins, "fc": fc, "position": position, "details": details}


def by_code(df, *cols):
    return {r["item_code"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_forecast_rates_and_item_set(tables):
    fc = by_code(tables["fc"], "uae_units_sold", "uae_monthly_forecast", "qat_monthly_forecast", "slow_uae_forecast_10_months")
    assert set(fc) == {"AAAA-1", "AAAA-2", "AAAA-3", "BBBB-1", "BBBB/1", "CCCC-1", "CCCC-2", "ZZZZ-1"}
    assert fc["AAAA-1"] == (14.0, 3.0, 1.0, 15)
    assert fc["AAAA-2"] == (12.0, 4.0, 0.0, 30)
    assert fc["AAAA-3"][0] == 4.0 and fc["AAAA-3"][1] == pytest.approx(4 / 3) and fc["AAAA-3"][3] == 7
    assert fc["BBBB-1"] == (3.0, 1.0, 0.0, 5)
    assert fc["BBBB/1"] == (0.0, 0.0, 1.0, 0)
    assert fc["CCCC-1"] == (None, 0.0, 0.0, 12)
    assert fc["CCCC-2"] == (0.0, 0.0, 0.0, 0)
    assert fc["ZZZZ-1"][0] == 1.0 and fc["ZZZZ-1"][3] == 2


def test_stock_position_and_valuation(tables):
    pos = by_code(tables["position"], "uae_total_qty", "qat_total_qty")
    assert pos == {"AAAA-1": (2.0, 1.0), "AAAA-2": (2.0, 4.0), "AAAA-3": (0.0, 9.0), "CCCC-1": (-1.0, None)}
    rates = by_code(tables["details"], "valuation_rate")
    assert rates["AAAA-1"] == (15.0,) and rates["BBBB-1"] == (0.0,) and rates["BBBB/1"] == (7.0,)
    assert len(rates) == len(ITEMS)


def test_demand_and_shortage(tables):
    t = tables
    uae = by_code(reports.demand_report(t["fc"], t["position"], t["details"], "uae", CFG), "uae_6_month_demand")
    assert uae["AAAA-1"] == (16.0,) and uae["AAAA-2"] == (22.0,) and uae["AAAA-3"] == (8.0,)
    assert uae["BBBB-1"] == (None,) and uae["CCCC-1"] == (1.0,) and "ZZZZ-1" not in uae
    danger = by_code(reports.danger_zone(t["fc"], t["position"], t["details"], CFG), "uae_2_month_demand", "qat_2_month_demand")
    assert set(danger) == {"AAAA-1", "AAAA-2", "AAAA-3", "BBBB-1", "BBBB/1", "CCCC-1", "ZZZZ-1"}
    assert danger["AAAA-2"] == (6.0, -4.0) and danger["AAAA-3"] == (3.0, -9.0) and danger["BBBB/1"] == (0.0, 2.0)


def test_purchase_plan_snapshots_and_rollup(tables):
    t = tables
    plan = reports.purchase_plan(t["fc"], t["position"], t["details"], CFG)
    values = by_code(plan, "total_value")
    assert values == {"AAAA-1": (75.0,), "AAAA-2": (10.0,), "BBBB-1": (0.0,), "BBBB/1": (14.0,), "CCCC-1": (4.0,), "ZZZZ-1": (None,)}
    skus = by_code(reports.sku_snapshot(plan, CFG), "total_value", "brand_code")
    assert len(skus) == 5 and skus["BBBB-1"] == (14.0, "BBBB")
    brands = {r["brand_code"]: (r["brand"], r["total_value"], r["rank_by_value"]) for r in reports.brand_rollup(plan, CFG).collect()}
    assert brands == {"AAAA": ("Zeta", 85.0, 1), "BBBB": ("Beta", 14.0, 2), "CCCC": ("Gamma", 4.0, 3), "ZZZZ": (None, 0.0, 4)}
    head = reports.dashboard_summary(reports.sku_snapshot(plan, CFG), CFG).collect()[0]
    assert (head["total_value"], head["total_brands"], head["total_skus"]) == (103.0, 4, 5)
    assert head["total_value_text"] == "AED 103"


def test_reorder_points(tables):
    points = by_code(forecast.reorder_point(tables["sales"], AS_OF, CFG), "reorder_point")
    assert points == {"AAAA-1": (12,), "AAAA-2": (8,), "AAAA-3": (3,), "BBBB-1": (2,), "BBBB/1": (2,), "CCCC-2": (3,)}
