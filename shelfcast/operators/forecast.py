"""Trailing-average demand forecasts.

All regions, channels and both look-back windows come out of one pass over
the sales lines: each line is tagged with its region and channel from the
broadcast channel lookup, and a single ``groupBy(item_code)`` computes every
conditional sum.  Spark aggregates partially before the shuffle, so the item
that holds a tenth of all lines sends one row per map task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import window_start
from ..functions.exprs import EXACT, exact, round_up, unscale
from .rules import channel_col, is_col, tag_sales

SALES_COLUMNS = ("item_code", "posting_date", "company", "customer_group", "stock_qty")


def recent_sales(sales: DataFrame, as_of, months: int) -> DataFrame:
    """Lines with an item code inside the trailing window (a filter the scan pushes down)."""
    start = window_start(as_of, months)
    return sales.where(F.col("item_code").isNotNull() & (F.col("posting_date") >= F.lit(start)))


def channel_sums(sales: DataFrame, channel_map: DataFrame, as_of, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Exact (decimal) unit sums per item: per region, all groups and each
    channel, over the fast and the slow window.

    Columns ``{r}_units_sold``, ``{r}_{c}_sales`` (fast window; NULL when the
    item has no fast-window line at all, 0 when none matches) and the same with
    ``_6m`` (slow window).  The company test sits inside the sums, not in a
    filter: the item set is every item sold by any company in the slow window.
    """
    lines = recent_sales(sales.select(*SALES_COLUMNS), as_of, cfg.slow_months)
    tagged = tag_sales(lines, channel_map, cfg)
    fast = F.col("posting_date") >= F.lit(window_start(as_of, cfg.fast_months))
    zero = F.lit(0).cast(EXACT)
    qty = F.coalesce(exact("stock_qty"), zero)
    aggs = []
    for r in cfg.regions:
        in_r = F.col(is_col(r))
        tests = [(f"{r}_units_sold", in_r)]
        tests += [(f"{r}_{c}_sales", F.col(channel_col(r)) == F.lit(c)) for c in cfg.channels]
        for name, test in tests:
            matched = F.when(test, qty).otherwise(zero)
            aggs.append(F.sum(F.when(fast, matched)).alias(name))
        for name, test in tests:
            aggs.append(F.sum(F.when(test, qty).otherwise(zero)).alias(f"{name}_6m"))
    return tagged.groupBy("item_code").agg(*aggs)


def region_forecast(sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per item sold in the slow window: channel sums and forecasts per region.

    ``{r}_monthly_forecast`` = fast-window channel units / fast months;
    ``{r}_4_month_forecast`` rounds it up over the fast horizon; the ``_6m``
    rate and the slow forecast do the same over the slow window.  Rates are
    doubles and the ceiling is taken after the multiplication, so 2/3*3 stays 2.
    """
    sums = channel_sums(sales, channel_map, as_of, cfg)
    cols = [F.col("item_code")]
    for r in cfg.regions:
        names = [f"{r}_units_sold"] + [f"{r}_{c}_sales" for c in cfg.channels]
        channel_total = sum((F.coalesce(F.col(f"{r}_{c}_sales"), F.lit(0)) for c in cfg.channels), F.lit(0))
        slow_total = sum((F.col(f"{r}_{c}_sales_6m") for c in cfg.channels), F.lit(0))
        rate = unscale(channel_total) / F.lit(float(cfg.fast_months))
        slow_rate = unscale(slow_total) / F.lit(float(cfg.slow_months))
        cols += [unscale(F.col(n)).alias(n) for n in names]
        cols += [unscale(F.col(f"{n}_6m")).alias(f"{n}_6m") for n in names]
        cols += [
            rate.alias(f"{r}_monthly_forecast"),
            round_up(rate * F.lit(float(cfg.fast_horizon))).alias(f"{r}_{cfg.fast_horizon}_month_forecast"),
            slow_rate.alias(f"{r}_monthly_forecast_6m"),
            round_up(slow_rate * F.lit(float(cfg.slow_horizon))).alias(f"slow_{r}_forecast_{cfg.slow_horizon}_months"),
        ]
    return sums.select(*cols)


def reorder_point(sales: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items selling at least ``reorder_min_units`` in the fast window, over
    every company and customer group, with the point that covers
    ``reorder_cover_months`` of the monthly rate (rounded up)."""
    lines = recent_sales(sales.select("item_code", "posting_date", "stock_qty"), as_of, cfg.fast_months)
    units = (
        lines.groupBy("item_code")
        .agg(unscale(F.sum(F.coalesce(exact("stock_qty"), F.lit(0).cast(EXACT)))).alias("units_sold"))
        .where(F.col("units_sold") >= F.lit(cfg.reorder_min_units))
    )
    rate = F.col("units_sold") / F.lit(float(cfg.fast_months))
    return units.select(
        "item_code",
        "units_sold",
        rate.alias("monthly_forecast"),
        (rate * F.lit(float(cfg.fast_horizon))).alias(f"forecast_{cfg.fast_horizon}_month"),
        round_up(rate * F.lit(float(cfg.reorder_cover_months))).alias("reorder_point"),
    )
