"""The purchase plan net of units already on order.

Both the plan and the stand-in for orders come from one scan of the sales lines: the sums of two
run clocks are taken side by side, the earlier one without the lines posted after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import minus_months, parse_as_of, window_start
from ..functions.exprs import EXACT, brand_code, exact, unscale
from .forecast import SALES_COLUMNS, recent_sales
from .reports import demand, with_details_and_stock
from .rules import channel_col, tag_sales


def rates_at_two_clocks(sales: DataFrame, channel_map: DataFrame, as_of, earlier, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per item and region the monthly rate at ``as_of`` (``{r}_monthly_forecast``) and the one
    that was known at ``earlier`` (``{r}_earlier_rate``).

    ``_now`` and ``_then`` tell whether the item was sold in the slow window of either clock.
    """
    now, then = parse_as_of(as_of), parse_as_of(earlier)
    lines = tag_sales(recent_sales(sales.select(*SALES_COLUMNS), min(now, then), cfg.slow_months), channel_map, cfg)
    posted = F.col("posting_date")
    known = posted <= F.lit(then.date())

    def inside(clock: datetime, months: int) -> Column:
        test = posted >= F.lit(window_start(clock, months))
        return test & known if clock is then else test

    units = F.coalesce(exact("stock_qty"), F.lit(0).cast(EXACT))
    aggs = [F.max(inside(now, cfg.slow_months)).alias("_now"), F.max(inside(then, cfg.slow_months)).alias("_then")]
    for r in cfg.regions:
        for clock, name in ((now, f"{r}_monthly_forecast"), (then, f"{r}_earlier_rate")):
            test = F.col(channel_col(r)).isin(*cfg.channels) & inside(clock, cfg.fast_months)
            aggs.append((unscale(F.sum(F.when(test, units).otherwise(0))) / F.lit(float(cfg.fast_months))).alias(name))
    return lines.groupBy("item_code").agg(*aggs)


def open_order_plan(
    sales: DataFrame, channel_map: DataFrame, position: DataFrame, details: DataFrame, as_of=None, orders: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Items whose demand, net of units on order and summed over regions, reaches the threshold.

    ``orders`` holds open purchase orders: (item_code, region, units), any number of rows per item.
    Without it, the plan of one month earlier counts as ordered: its sales as known then, today's
    stock, and each region's demand where it is above zero.
    """
    now = parse_as_of(as_of)
    h = cfg.shortage_horizon
    base = with_details_and_stock(rates_at_two_clocks(sales, channel_map, now, minus_months(now, 1), cfg), position, details, cfg, catalogued_only=False, fill_zero=True)
    if orders is None:
        then = {r: demand(F.col(f"{r}_earlier_rate"), h, F.col(f"{r}_stock")) for r in cfg.regions}
        planned = F.col("_then") & (sum(then.values(), F.lit(0.0)) >= F.lit(cfg.purchase_threshold))
        on_order = {r: F.when(planned, F.greatest(then[r], F.lit(0.0))).otherwise(F.lit(0.0)) for r in cfg.regions}
    else:
        sums = [unscale(F.sum(F.when(F.col("region") == r, exact("units")))).alias(f"_ordered_{r}") for r in cfg.regions]
        base = base.join(orders.groupBy("item_code").agg(*sums), "item_code", "left")
        on_order = {r: F.coalesce(F.col(f"_ordered_{r}"), F.lit(0.0)) for r in cfg.regions}
    rows = base.where("_now").select("*", *[on_order[r].alias(f"{r}_on_order") for r in cfg.regions])
    rows = rows.select("*", *[(demand(F.col(f"{r}_monthly_forecast"), h, F.col(f"{r}_stock")) - F.col(f"{r}_on_order")).alias(f"{r}_net_demand") for r in cfg.regions])
    net = sum((F.col(f"{r}_net_demand") for r in cfg.regions), F.lit(0.0))
    return rows.where(net >= F.lit(cfg.purchase_threshold)).select(
        "item_code", brand_code("item_code", cfg.brand_code_length).alias("brand_code"), "item_name", "brand", "valuation_rate",
        *[f"{r}_on_order" for r in cfg.regions], *[f"{r}_net_demand" for r in cfg.regions],
        (net * F.col("valuation_rate")).alias("total_value"),
    )
