"""Reports by region against the two-region reports and plain Python."""

from __future__ import annotations

import math
import statistics
from datetime import date

import pytest

from shelfcast import jobs
from shelfcast.operators import orders
from shelfcast.sources.tables import  Inputs

from helpers import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sale(code, day, units, company="U", group="g"):
    return (code, "i", day, group, "c", "m", company, units, *[1.0] * 7)


def test_plan_without_orders_is_the_purchase_plan(spark):
    folder = data_dir("sf0.01")
    none = spark.createDataFrame([], "item_code STRING, region STRING, units DOUBLE")
    plan = jobs.open_order_plan(spark, folder, purchase_orders=none).drop("uae_on_order", "qat_on_order")
    assert rows(plan) == rows(jobs.purchase_plan(spark, folder)) != []


def test_last_months_plan_counts_as_ordered(spark):
    core = jobs.Core(Inputs(spark, data_dir("sf0.01")))
    known = core.inputs.sales.where("posting_date <= '2026-11-30'")
    then = jobs.Core(core.inputs.with_tables(sales=known), "2026-11-30 12:00:00").plan().collect()
    ordered = [(r.item_code, region, max(r[f"{region}_2_month_demand"], 0.0)) for r in then for region in ("uae", "qat")]
    given = spark.createDataFrame(ordered, "item_code STRING, region STRING, units DOUBLE")
    parts = (core.inputs.sales, core.inputs.channel_map, core.position, core.details)
    assert rows(orders.open_order_plan(*parts)) == rows(orders.open_order_plan(*parts, orders=given)) != []
