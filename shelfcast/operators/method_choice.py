"""Which forecast predicted each item's past year best.

Every forecast of a month looks at earlier months only.  An item's monthly units are one array,
and folds over it give what each method would have said at every month of the past year, so the
sales are read once instead of once per month and method.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import minus_months, month_range, parse_as_of
from ..functions.exprs import SCALE
from .backtest import HISTORY_START, _series, daily_units, monthly_units

METHODS = ("fast", "slow", "smoothed", "seasonal")

#: Errors and units that differ by less are equal.
CLOSE = 1e-6


def seasonal_share(totals: dict[date, float], first: date, target: date, months: int) -> float:
    """What ``seasonal_forecast`` gives for ``target``, per unit sold in the ``months`` before.

    ``totals`` holds a region's units by month.  An item's units are divided by the indices of
    their calendar months and multiplied by the target's; 0 if that month's index isn't known.
    """
    past = [m for m in month_range(first, target) if m < target]
    mean = sum(totals.get(m, 0.0) for m in past) / max(len(past), 1)
    if mean == 0:
        return 0.0
    index = {}
    for calendar_month in {m.month for m in past}:
        values = [totals.get(m, 0.0) for m in past if m.month == calendar_month]
        index[calendar_month] = sum(values) / len(values) / mean
    recent = sum(index[m.month] for m in past[-months:])
    return index.get(target.month, 0.0) / recent if recent > 0 else 0.0


def forecast_method_choice(
    sales: DataFrame, channel_map: DataFrame, as_of=None, alpha: float = 0.3, months: int = 12, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per item and region the mean absolute error of each method over the ``months`` before
    ``as_of``'s month, the best method, and what it says for ``as_of``'s month.

    ``fast`` and ``slow`` are the trailing means of the two windows in whole months; ``smoothed``
    and ``seasonal`` are the forecasts of those names.  Of equal errors the first method wins.
    Items have a row once a line has counted for the region; lines of ``as_of``'s month and later
    change nothing.
    """
    now = parse_as_of(as_of).date().replace(day=1)
    back = lambda n: minus_months(datetime.combine(now, time()), n).date()
    monthly = monthly_units(daily_units(sales.where(F.col("posting_date") < F.lit(now)), channel_map, cfg), cfg).checkpoint()
    # One row per calendar month.
    totals = {r["month"]: r for r in monthly.groupBy("month").agg(*[F.sum(f"_ch_{r}").alias(r) for r in cfg.regions]).collect()}
    first = min(totals, default=now)
    start = min(first, HISTORY_START, back(months + cfg.slow_months))
    series = _series(monthly, start, back(1), cfg)
    length = len(month_range(start, back(1)))

    targets = [*(back(n) for n in range(months, 0, -1)), now]
    shares = F.create_map(*[
        x for r in cfg.regions
        for x in (F.lit(r), F.array(*[F.lit(seasonal_share({m: row[r] / SCALE for m, row in totals.items()}, first, t, cfg.fast_months)) for t in targets]))
    ])
    places = F.sequence(F.lit(length - months), F.lit(length))  # of the targets in the series
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    before = lambda t, n: total(F.slice("series", t - (n - 1), F.lit(n)))
    history = len(month_range(start, HISTORY_START)) - 1
    level = lambda acc, x: F.when(F.size(acc) == 0, x).otherwise(F.lit(alpha) * x + F.lit(1 - alpha) * F.element_at(acc, -1))
    levels = F.aggregate(F.slice("series", history + 1, max(length - history, 0)), F.array().cast("array<double>"), lambda acc, x: F.concat(acc, F.array(level(acc, x))))
    rows = series.withColumn("_levels", levels).withColumn("_shares", F.element_at(shares, F.col("region")))
    rows = rows.select(
        "item_code", "region", "series",
        F.transform(places, lambda t: before(t, cfg.fast_months) / float(cfg.fast_months)).alias("fast"),
        F.transform(places, lambda t: before(t, cfg.slow_months) / float(cfg.slow_months)).alias("slow"),
        F.transform(places, lambda t: F.coalesce(F.get("_levels", t - history - 1), F.lit(0.0))).alias("smoothed"),
        F.transform(places, lambda t: before(t, cfg.fast_months) * F.get("_shares", t - (length - months))).alias("seasonal"),
    )

    def clean(x: Column) -> Column:
        return F.when(F.abs(x) < CLOSE, 0.0).otherwise(x)

    actual = F.slice("series", length - months + 1, months)
    errors = {m: total(F.zip_with(F.slice(m, 1, months), actual, lambda f, a: F.abs(f - a))) / float(months) for m in METHODS}
    rows = rows.select("item_code", "region", *[clean(e).alias(f"{m}_error") for m, e in errors.items()], *[F.element_at(m, -1).alias(m) for m in METHODS])
    least = F.least(*[F.col(f"{m}_error") for m in METHODS])
    best = F.coalesce(*[F.when(F.col(f"{m}_error") <= least + CLOSE, F.lit(m)) for m in METHODS])
    said = F.coalesce(*[F.when(best == m, F.col(m)) for m in METHODS])
    return rows.select("item_code", "region", *[f"{m}_error" for m in METHODS], best.alias("best_method"), clean(said).alias("next_units"))
