"""Estimates over the sales lines, each in one aggregation pass.

Where groups are few and large, sketches do the work: HyperLogLog++
(``approx_count_distinct``) for distinct invoices per company and month and the
Greenwald-Khanna summary (``percentile_approx``) for amount quantiles per brand
and region.  Both merge partial sketches per map task, so a hot item or
customer costs one sketch per task, not a shuffle of its lines.  Where groups
are many and small (customers per item), exact counting is the cheaper way to
meet the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.exprs import brand_code, month_start
from .history import in_slow_window, region_lines
from .rules import guarded_broadcast

# Relative standard deviation of the invoice-count sketch: the stated bound of
# 2% per company and month is 5 sigma.  Those groups are few and large, which is
# where a sketch pays.
INVOICE_RSD = 0.004
# Rank accuracy of the quantile summary: a rank error of 1 in 100,000 values.
QUANTILE_ACCURACY = 100_000


def approx_customer_reach(sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct customers per item and region over the slow window, with exact line counts.

    There is one group per item and region, most with few customers.  A
    sketch tight enough for the error bound would carry kilobytes of registers
    per group, so the count is exact instead: Spark removes repeated
    (item, region, customer) triples on the map side, shuffles them by the
    triple (spreading even the busiest item), and counts per group.  An exact
    count is within any stated error.
    """
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group", "customer"), as_of, cfg)
    rl = region_lines(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    return rl.groupBy("item_code", "region").agg(
        F.count_distinct("customer").cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_amount_quantiles(sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Estimated median and 90th percentile of positive line amounts per brand code and region."""
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group", "amount"), as_of, cfg)
    rl = region_lines(lines.where(F.col("item_code").isNotNull() & (F.col("amount") > 0)), channel_map, cfg)
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rl.groupBy(brand_code("item_code", cfg.brand_code_length).alias("brand_code"), "region").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("value_count")
    )
    return agg.select(
        "brand_code", "region", F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p90_amount"), "value_count"
    )


def heavy_hitters(
    sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG, min_share: float = 0.01
) -> DataFrame:
    """Items holding at least ``min_share`` of a region's slow-window lines.

    Line counts per item and region are combined per map task before the
    shuffle (one pass over the lines), and region totals come from those
    counts, so the shares are exact.
    """
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group"), as_of, cfg)
    counts = region_lines(lines, channel_map, cfg).groupBy("region", "item_code").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.checkpoint()
    totals = counts.groupBy("region").agg(F.sum("_n").alias("_total"))
    shares = counts.where(F.col("item_code").isNotNull()).join(guarded_broadcast(totals, cfg.broadcast_row_limit), "region")
    share = F.col("_n") / F.col("_total")
    return shares.where(share >= F.lit(min_share)).select("region", "item_code", share.alias("share_estimate"))


def approx_monthly_invoices(sales: DataFrame) -> DataFrame:
    """Estimated distinct invoices per company and month, with exact line counts."""
    return sales.groupBy("company", month_start("posting_date").alias("month")).agg(
        F.approx_count_distinct("invoice", INVOICE_RSD).cast("double").alias("invoices_estimate"),
        F.count(F.lit(1)).alias("line_count"),
    )
