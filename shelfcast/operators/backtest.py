"""Forecasts at many month-ends, their accuracy, and smoothed and seasonal variants.

Sales lines are aggregated once into daily unit totals per item (exact
decimals, per region and channel).  The forecast of any origin month-end is a
sum over those daily rows: each daily row is fanned out to the origins whose
slow window contains it, which keeps the work proportional to items x days
instead of lines x origins.  Monthly series are rolled up from the same rows.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import minus_months, month_end_noon, month_range, parse_as_of, window_start
from ..functions.exprs import EXACT, brand_code, exact, month_start, round_up, unscale
from .rules import channel_col, guarded_broadcast, tag_sales

HISTORY_START = date(2025, 7, 1)


def daily_units(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per item and posting date: exact channel units per region (``_ch_r``),
    and the number of lines counting for a channel of the region (``_n_r``)."""
    lines = sales.select("item_code", "posting_date", "company", "customer_group", "stock_qty").where(
        F.col("item_code").isNotNull()
    )
    tagged = tag_sales(lines, channel_map, cfg)
    zero = F.lit(0).cast(EXACT)
    q = F.coalesce(exact("stock_qty"), zero)
    aggs = []
    for r in cfg.regions:
        counting = F.col(channel_col(r)).isNotNull()
        aggs.append(F.sum(F.when(counting, q).otherwise(zero)).alias(f"_ch_{r}"))
        aggs.append(F.count(F.when(counting, F.lit(1))).alias(f"_n_{r}"))
    return tagged.groupBy("item_code", "posting_date").agg(*aggs)


def posted_since(sales: DataFrame, origin: date, cfg: Config) -> DataFrame:
    """The lines that a forecast at the month-end of ``origin`` or later can use; the
    filter reaches the scan."""
    start = minus_months(datetime.combine(origin, time()), cfg.slow_months + 1).date()
    return sales.where(F.col("posting_date") >= F.lit(start))


def monthly_units(daily: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Daily rows rolled up to calendar months."""
    aggs = []
    for r in cfg.regions:
        aggs += [F.sum(f"_ch_{r}").alias(f"_ch_{r}"), F.sum(f"_n_{r}").alias(f"_n_{r}")]
    return daily.groupBy("item_code", month_start("posting_date").alias("month")).agg(*aggs)


def _origin_windows(origins: list[date], cfg: Config, more: list[date] | None = None) -> tuple[list[date], Column]:
    """Window start dates of all origins and the dates in ``more`` (sorted), and a literal
    array of (origin month, fast segment, slow segment): a window of an origin holds
    exactly the segments numbered at or above its start's segment."""
    starts = {}
    for o in origins:
        as_of = month_end_noon(o.year, o.month)
        starts[o] = (window_start(as_of, cfg.fast_months), window_start(as_of, cfg.slow_months))
    bounds = sorted({d for pair in starts.values() for d in pair} | set(more or ()))
    entries = [
        F.struct(
            F.lit(o).alias("origin_month"),
            F.lit(bounds.index(fast) + 1).alias("_fast_seg"),
            F.lit(bounds.index(slow) + 1).alias("_slow_seg"),
        )
        for o, (fast, slow) in starts.items()
    ]
    return bounds, F.array(*entries)


def forecasts_at_origins(daily: DataFrame, origins: list[date], cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """``region_forecast``'s monthly rates and fast forecasts for each origin
    month, as if run at that month's last day at noon.

    The window start dates of all origins cut the timeline into at most
    2 x origins + 1 segments.  Daily rows are summed per item and segment, and
    each segment row is copied to the origins whose slow window holds it (an
    array filter and explode, no join), so at most segments x origins rows per
    item reach the final aggregation."""
    bounds, windows = _origin_windows(origins, cfg)
    segment = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("posting_date")))
    segments = daily.groupBy("item_code", segment.alias("_seg")).agg(
        *[F.sum(f"_ch_{r}").alias(f"_ch_{r}") for r in cfg.regions]
    )
    holding = F.filter(windows, lambda o: F.col("_seg") >= o["_slow_seg"])
    fanned = segments.select("*", F.explode(holding).alias("_o")).select("*", "_o.*").drop("_o")
    zero = F.lit(0).cast(EXACT)
    aggs = [F.sum(F.when(F.col("_seg") >= F.col("_fast_seg"), F.col(f"_ch_{r}")).otherwise(zero)).alias(f"_fast_{r}") for r in cfg.regions]
    per_origin = fanned.groupBy("origin_month", "item_code").agg(*aggs)
    cols = []
    for r in cfg.regions:
        rate = unscale(F.col(f"_fast_{r}")) / F.lit(float(cfg.fast_months))
        cols += [rate.alias(f"{r}_monthly_forecast"), round_up(rate * F.lit(float(cfg.fast_horizon))).alias(f"{r}_{cfg.fast_horizon}_month_forecast")]
    return per_origin.select("origin_month", "item_code", *cols)


def rolling_forecast_history(
    sales: DataFrame, channel_map: DataFrame, first: date = HISTORY_START, last: date = date(2026, 12, 1), cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The forecast every month-end from ``first`` to ``last`` would have produced, per item."""
    return forecasts_at_origins(daily_units(posted_since(sales, first, cfg), channel_map, cfg), month_range(first, last), cfg)


def backtest_pairs(
    sales: DataFrame, channel_map: DataFrame, first: date = date(2025, 12, 1), last: date = date(2026, 11, 1), cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """(origin, region, item, forecast, actual) pairs: the fast monthly rate at
    each origin month-end against the next month's channel units.

    Sales are read once.  Window starts and the bounds of the next months cut the timeline into
    segments; units are summed per item and segment, and a segment's row goes to every origin
    whose slow window or next month holds it.
    """
    origins = month_range(first, last)
    after = {o: (minus_months(datetime.combine(o, time()), -1).date(), minus_months(datetime.combine(o, time()), -2).date()) for o in origins}
    ends = [day for pair in after.values() for day in pair]
    bounds, windows = _origin_windows(origins, cfg, ends)
    nexts = F.create_map(*[x for o, (a, b) in after.items() for x in (F.lit(o), F.array(F.lit(bounds.index(a) + 1), F.lit(bounds.index(b) + 1)))])
    segment = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("posting_date")))
    units = [f"_{kind}_{r}" for r in cfg.regions for kind in ("ch", "n")]
    segments = daily_units(posted_since(sales, first, cfg), channel_map, cfg).groupBy("item_code", segment.alias("_seg")).agg(*[F.sum(u).alias(u) for u in units])
    in_next = lambda o: (F.col("_seg") >= nexts[o["origin_month"]][0]) & (F.col("_seg") < nexts[o["origin_month"]][1])
    fanned = segments.select("*", F.explode(F.filter(windows, lambda o: (F.col("_seg") >= o["_slow_seg"]) | in_next(o))).alias("_o"))
    fanned = fanned.withColumn("_next", in_next(F.col("_o"))).select("*", "_o.*").drop("_o")
    zero = F.lit(0).cast(EXACT)
    aggs = [F.max(F.col("_seg") >= F.col("_slow_seg")).alias("_known")]
    for r in cfg.regions:
        aggs += [
            F.sum(F.when(F.col("_seg") >= F.col("_fast_seg"), F.col(f"_ch_{r}")).otherwise(zero)).alias(f"_fast_{r}"),
            F.sum(F.when(F.col("_next"), F.col(f"_ch_{r}")).otherwise(zero)).alias(f"_actual_{r}"),
            F.sum(F.when(F.col("_next"), F.col(f"_n_{r}")).otherwise(zero)).alias(f"_lines_{r}"),
        ]
    sides = [
        F.when(F.col("_known") | (F.col(f"_lines_{r}") > 0), F.struct(
            F.lit(r).alias("region"),
            (unscale(F.col(f"_fast_{r}")) / F.lit(float(cfg.fast_months))).alias("forecast"),
            unscale(F.col(f"_actual_{r}")).alias("actual"),
        ))
        for r in cfg.regions
    ]
    pairs = fanned.groupBy("origin_month", "item_code").agg(*aggs)
    return pairs.select("origin_month", "item_code", F.inline(F.array_compact(F.array(*sides)))).select("origin_month", "region", "item_code", "forecast", "actual")


def _accuracy(count_name: str) -> list[Column]:
    err = F.col("forecast") - F.col("actual")
    abs_actual = F.sum(F.abs(F.col("actual")))
    return [
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.when(abs_actual != 0, F.sum(F.abs(err)) / abs_actual).alias("wape"),
    ]


def forecast_backtest(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG, **origins) -> DataFrame:
    """Per origin month and region: pairs, forecast and actual units, MAE, bias and WAPE."""
    pairs = backtest_pairs(sales, channel_map, cfg=cfg, **origins)
    count, mae, bias, wape = _accuracy("item_count")
    return pairs.groupBy("origin_month", "region").agg(
        count, F.sum("forecast").alias("forecast_units"), F.sum("actual").alias("actual_units"), mae, bias, wape
    )


def forecast_accuracy_by_brand(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG, **origins) -> DataFrame:
    """Forecast error per brand code and region over all backtest origins."""
    pairs = backtest_pairs(sales, channel_map, cfg=cfg, **origins)
    return pairs.groupBy(brand_code("item_code", cfg.brand_code_length).alias("brand_code"), "region").agg(*_accuracy("pair_count"))


def _series(monthly: DataFrame, first: date, last: date, cfg: Config) -> DataFrame:
    """Per item and region with a counting line in [first, last]: the monthly
    channel units of every month in that range, in month order (0 when none)."""
    in_range = monthly.where((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    per_region = F.array(
        *[
            F.when(F.col(f"_n_{r}") > 0, F.struct(F.lit(r).alias("region"), unscale(F.col(f"_ch_{r}")).alias("units")))
            for r in cfg.regions
        ]
    )
    rows = in_range.select("item_code", "month", F.explode(per_region).alias("_r")).where(F.col("_r").isNotNull())
    grouped = rows.groupBy("item_code", "_r.region").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "_r.units"))).alias("_by_month")
    )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    series = F.transform(months, lambda m: F.coalesce(F.element_at(F.col("_by_month"), m), F.lit(0.0)))
    return grouped.select("item_code", "region", series.alias("series"))


def smoothed_forecast(
    sales: DataFrame, channel_map: DataFrame, as_of=None, alpha: float = 0.3, first: date = HISTORY_START, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Exponentially smoothed monthly demand per item and region, from the
    first history month through the month before ``as_of``'s month.

    A series holds one value per month (bounded by the history span), so the
    recurrence runs as an array fold inside each row.
    """
    run = parse_as_of(as_of)
    last = minus_months(run.replace(day=1), 1).date()
    lines = sales.where(F.col("posting_date") >= F.lit(first))
    series = _series(monthly_units(daily_units(lines, channel_map, cfg), cfg), first, last, cfg)
    a = F.lit(float(alpha))
    level = F.aggregate(F.slice("series", F.lit(2), F.size("series")), F.col("series")[0], lambda acc, x: a * x + (F.lit(1.0) - a) * acc)
    return series.select(
        "item_code",
        "region",
        F.size("series").cast("bigint").alias("months"),
        level.alias("smoothed_monthly"),
    ).select("*", round_up(F.col("smoothed_monthly") * F.lit(float(cfg.fast_horizon))).alias(f"forecast_{cfg.fast_horizon}_month"))


def seasonal_forecast(
    sales: DataFrame, channel_map: DataFrame, as_of=None, horizon: int = 4, first: date | None = None, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Seasonally adjusted forecast per item, region and coming month, from all
    history, or from the month ``first`` on.

    Each region gets a calendar-month index: its mean channel units in that
    calendar month over the mean of all complete months.  An item's level is
    its last ``fast_months`` complete months of units divided by the sum of
    those months' indices (its deseasonalised monthly rate).  The forecast of
    each of the next ``horizon`` months is level x that month's index.
    """
    run = parse_as_of(as_of)
    month_of_run = run.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    next_month = minus_months(month_of_run, -1)
    # The run's own month counts as complete when the run is on its last day.
    is_last_day = (next_month.date() - run.date()).days == 1
    last = (month_of_run if is_last_day else minus_months(month_of_run, 1)).date()
    targets = [minus_months(datetime.combine(last, time()), -(i + 1)).date() for i in range(horizon)]
    monthly = monthly_units(daily_units(sales, channel_map, cfg), cfg).checkpoint()
    first = first or monthly.agg(F.min("month")).first()[0] or last
    series = _series(monthly, min(first, last), last, cfg)
    months = month_range(min(first, last), last)

    exploded = series.select("item_code", "region", F.posexplode("series").alias("_i", "units"))
    by_month = exploded.select(
        "item_code", "region", "units", F.element_at(F.array(*[F.lit(m) for m in months]), F.col("_i") + 1).alias("month")
    )
    region_month = by_month.groupBy("region", "month").agg(F.sum("units").alias("_units"))
    calendar = region_month.groupBy("region", F.month("month").alias("_cal")).agg(F.avg("_units").alias("_cal_mean"))
    overall = region_month.groupBy("region").agg(F.avg("_units").alias("_mean"))
    index = calendar.join(overall, "region").select(
        "region", "_cal", F.when(F.col("_mean") != 0, F.col("_cal_mean") / F.col("_mean")).alias("seasonal_index")
    )
    index = guarded_broadcast(index, cfg.broadcast_row_limit)

    recent = months[-cfg.fast_months:]
    trailing = by_month.where(F.col("month").isin(*recent)).withColumn("_cal", F.month("month"))
    level = (
        trailing.join(index, ["region", "_cal"])
        .groupBy("item_code", "region")
        .agg(F.sum("units").alias("_units"), F.sum("seasonal_index").alias("_idx"))
        .select("item_code", "region", F.when(F.col("_idx") > 0, F.col("_units") / F.col("_idx")).alias("level"))
    )

    fanned = level.select("*", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target_month"))
    out = fanned.withColumn("_cal", F.month("target_month")).join(index, ["region", "_cal"], "left")
    forecast = F.col("level") * F.col("seasonal_index")
    return out.select(
        "item_code",
        "region",
        "target_month",
        "level",
        "seasonal_index",
        forecast.alias("forecast_units"),
        round_up(forecast).alias("forecast_rounded"),
    )


def forecast_trend_gap(fc: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Fast against slow monthly rate per item and region, to flag accelerating or fading demand."""
    per_region = []
    for r in cfg.regions:
        fast, slow = F.col(f"{r}_monthly_forecast"), F.col(f"{r}_monthly_forecast_6m")
        per_region.append(
            F.struct(
                F.lit(r).alias("region"),
                fast.alias("fast_rate"),
                slow.alias("slow_rate"),
                (fast - slow).alias("gap"),
                F.when(slow != 0, fast / slow).alias("ratio"),
                F.col(f"slow_{r}_forecast_{cfg.slow_horizon}_months").alias(f"slow_forecast_{cfg.slow_horizon}_months"),
                round_up(fast * F.lit(float(cfg.slow_horizon))).alias(f"fast_forecast_{cfg.slow_horizon}_months"),
            )
        )
    return fc.select("item_code", F.explode(F.array(*per_region)).alias("_r")).select("item_code", "_r.*")
