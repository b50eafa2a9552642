"""Replenishment reports built from the forecast, stock position and item details.

Inputs are the item-grain tables: ``fc`` (``region_forecast``), ``position``
(``stock_position``) and ``details`` (``item_details``), all keyed by
``item_code``.  Each is an aggregate, so the joins here shuffle one row per
item at most, never sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.exprs import (
    brand_code,
    doc_key,
    exact_sum,
    format_amount,
    format_count,
    format_signed,
    round_up,
)
from .ranking import ordered_rank


def _stock_cols(cfg: Config, fill_zero: bool) -> list[Column]:
    cols = []
    for r in cfg.regions:
        c = F.col(f"{r}_total_qty")
        cols.append((F.coalesce(c, F.lit(0.0)) if fill_zero else c).alias(f"{r}_stock"))
    return cols


def with_details_and_stock(
    fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config, catalogued_only: bool, fill_zero: bool
) -> DataFrame:
    """Forecast rows with item details (inner join: catalogued only; left: all)
    and stock (left join; missing stock NULL or 0)."""
    base = fc.join(details, "item_code", "inner" if catalogued_only else "left")
    base = base.join(position, "item_code", "left")
    return base.select("*", *_stock_cols(cfg, fill_zero))


def demand(rate: Column, horizon: int, stock: Column) -> Column:
    """Rounded-up forecast over ``horizon`` months minus stock, in doubles."""
    return round_up(rate * F.lit(float(horizon))) - stock


def demand_report(
    fc: DataFrame, position: DataFrame, details: DataFrame, region: str, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Demand of one region at every planning horizon, for catalogued items.

    Demand is NULL when the item has no stock row, and negative for a surplus.
    """
    base = with_details_and_stock(fc, position, details, cfg, catalogued_only=True, fill_zero=False)
    r = region
    sums = [F.col(f"{r}_units_sold").alias("units_sold")]
    sums += [F.col(f"{r}_{c}_sales") for c in cfg.channels]
    sums += [F.col(f"{r}_units_sold_6m").alias("units_sold_6m")]
    sums += [F.col(f"{r}_{c}_sales_6m") for c in cfg.channels]
    rate = F.col(f"{r}_monthly_forecast")
    demands = [demand(rate, h, F.col(f"{r}_stock")).alias(f"{r}_{h}_month_demand") for h in cfg.demand_horizons]
    return base.select(
        "item_code",
        brand_code("item_code", cfg.brand_code_length).alias("brand_code"),
        *sums,
        f"{r}_monthly_forecast",
        f"{r}_monthly_forecast_6m",
        f"slow_{r}_forecast_{cfg.slow_horizon}_months",
        "item_name",
        "brand",
        "valuation_rate",
        *demands,
        *[f"{x}_stock" for x in cfg.regions],
    )


def demand_report_order(region: str, cfg: Config = DEFAULT_CONFIG) -> list[Column]:
    """CSV order: brand code, then the sort horizon's demand descending (NULL last), then item code."""
    return [
        F.col("brand_code").asc_nulls_first(),
        F.col(f"{region}_{cfg.sort_horizon}_month_demand").desc_nulls_last(),
        F.col("item_code").asc(),
    ]


def combined_forecast(fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Both regions' rates, fast and sort-horizon forecasts and stock, for every forecast item."""
    base = with_details_and_stock(fc, position, details, cfg, catalogued_only=False, fill_zero=False)
    h = cfg.sort_horizon
    head = []
    for r in cfg.regions:
        head += [f"{r}_monthly_forecast", f"{r}_{cfg.fast_horizon}_month_forecast"]
    longer = [round_up(F.col(f"{r}_monthly_forecast") * F.lit(float(h))).alias(f"{r}_{h}_month_forecast") for r in cfg.regions]
    return base.select(
        "item_code", *head, "item_name", "brand", "valuation_rate", *longer, *[f"{r}_stock" for r in cfg.regions]
    )


def shortage_base(
    fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG, horizon: int | None = None
) -> DataFrame:
    """Every forecast item with details, stock (missing as 0) and each region's
    demand over the shortage horizon (``{r}_{H}_month_demand``)."""
    h = horizon or cfg.shortage_horizon
    base = with_details_and_stock(fc, position, details, cfg, catalogued_only=False, fill_zero=True)
    demands = [demand(F.col(f"{r}_monthly_forecast"), h, F.col(f"{r}_stock")).alias(f"{r}_{h}_month_demand") for r in cfg.regions]
    return base.select(
        "item_code",
        brand_code("item_code", cfg.brand_code_length).alias("brand_code"),
        "item_name",
        "valuation_rate",
        "brand",
        *[f"{r}_monthly_forecast" for r in cfg.regions],
        *demands,
        *[f"{r}_stock" for r in cfg.regions],
    )


def danger_zone(fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items short over the shortage horizon in any region; a surplus elsewhere does not cancel it."""
    h = cfg.shortage_horizon
    base = shortage_base(fc, position, details, cfg)
    short = None
    for r in cfg.regions:
        test = F.col(f"{r}_{h}_month_demand") > 0
        short = test if short is None else short | test
    return base.where(short)


def purchase_plan(
    fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG, horizon: int | None = None
) -> DataFrame:
    """Items whose demand summed over regions reaches the purchase threshold,
    valued at unit cost; one region's surplus offsets another's shortage."""
    h = horizon or cfg.shortage_horizon
    base = shortage_base(fc, position, details, cfg, h)
    net = sum((F.col(f"{r}_{h}_month_demand") for r in cfg.regions[1:]), F.col(f"{cfg.regions[0]}_{h}_month_demand"))
    return base.where(net >= F.lit(cfg.purchase_threshold)).select(
        "item_code",
        "brand_code",
        "item_name",
        "brand",
        "valuation_rate",
        *[f"{r}_{h}_month_demand" for r in cfg.regions],
        (net * F.col("valuation_rate")).alias("total_value"),
    )


def sku_snapshot(plan: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One document per key (item code with '/' as '-'); on a collision the
    greatest original code wins.  ``brand_code`` keeps the original code's prefix."""
    h = cfg.shortage_horizon
    fields = ["brand_code", "item_name", "brand", "valuation_rate", *[f"{r}_{h}_month_demand" for r in cfg.regions], "total_value"]
    winner = (
        plan.withColumn("doc_key", doc_key("item_code"))
        .groupBy("doc_key")
        .agg(F.max_by(F.struct(*fields), F.col("item_code")).alias("_w"))
    )
    return winner.select("doc_key", F.col("doc_key").alias("item_code"), *[F.col(f"_w.{f}").alias(f) for f in fields])


def brand_rollup(plan: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Order value per brand code, with the brand text of its smallest item
    code that has one, ranked by value (largest first, then brand code)."""
    totals = plan.groupBy("brand_code").agg(
        F.coalesce(exact_sum("total_value"), F.lit(0.0)).alias("total_value"),
        F.min_by("brand", F.when(F.col("brand").isNotNull(), F.col("item_code"))).alias("brand"),
    )
    ranked = ordered_rank(
        totals,
        [F.col("total_value").desc(), F.col("brand_code").asc_nulls_first()],
        rank_col="rank_by_value",
        broadcast_limit=cfg.broadcast_row_limit,
    )
    return ranked.select("brand_code", "brand", "total_value", "rank_by_value")


def dashboard_summary(skus: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures over the published SKU documents, with display text."""
    agg = skus.agg(
        F.coalesce(exact_sum("total_value"), F.lit(0.0)).alias("total_value"),
        F.count_distinct("brand_code").alias("total_brands"),
        F.count(F.lit(1)).alias("total_skus"),
    )
    return agg.select(
        "total_value",
        "total_brands",
        "total_skus",
        format_amount(F.col("total_value"), cfg.currency).alias("total_value_text"),
        format_count(F.col("total_skus")).alias("total_skus_text"),
    )


def brand_drilldown(skus: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Dashboard drill-down in flat form: one row per SKU document with its
    brand's value, rank and SKU count, its rank inside the brand by value, and
    display text (signed demand per region, currency amounts, surplus flags)."""
    h = cfg.shortage_horizon
    brands = brand_rollup(skus, cfg).select(
        "brand_code",
        F.col("brand").alias("brand_name"),
        F.col("total_value").alias("brand_value"),
        F.col("rank_by_value").alias("brand_rank"),
    )
    counts = skus.groupBy("brand_code").agg(F.count(F.lit(1)).alias("sku_count"))
    # A brand can hold very many SKUs: rank them range-partitioned, not in one task per brand.
    rows = ordered_rank(
        skus,
        [F.col("total_value").desc_nulls_last(), F.col("doc_key").asc()],
        by=("brand_code",),
        rank_col="sku_rank",
        broadcast_limit=cfg.broadcast_row_limit,
    )
    out = rows.join(brands, "brand_code").join(counts, "brand_code")
    display = []
    for r in cfg.regions:
        d = F.col(f"{r}_{h}_month_demand")
        display += [format_signed(d).alias(f"{r}_text"), (d < 0).alias(f"{r}_surplus")]
    return out.select(
        "brand_rank",
        "brand_code",
        "brand_name",
        "brand_value",
        format_amount(F.col("brand_value"), cfg.currency).alias("brand_value_text"),
        "sku_count",
        "sku_rank",
        "doc_key",
        "item_name",
        *[f"{r}_{h}_month_demand" for r in cfg.regions],
        F.col("valuation_rate").alias("cost"),
        F.col("total_value").alias("value"),
        *display,
        format_amount(F.col("valuation_rate"), cfg.currency).alias("cost_text"),
        format_amount(F.col("total_value"), cfg.currency).alias("value_text"),
    )


def transfer_suggestions(fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items short in one region and in surplus in the other: units to move
    from the surplus, and units still to buy."""
    h = cfg.shortage_horizon
    if len(cfg.regions) != 2:
        raise ValueError("transfers are suggested between exactly two regions")
    a, b = cfg.regions
    base = shortage_base(fc, position, details, cfg)
    da, db = F.col(f"{a}_{h}_month_demand"), F.col(f"{b}_{h}_month_demand")
    a_short = (da > 0) & (db < 0)
    b_short = (db > 0) & (da < 0)
    shortage = F.when(a_short, da).otherwise(db)
    surplus = F.when(a_short, -db).otherwise(-da)
    moved = F.least(shortage, surplus)
    return base.where(a_short | b_short).select(
        "item_code",
        F.when(a_short, F.lit(b)).otherwise(F.lit(a)).alias("from_region"),
        F.when(a_short, F.lit(a)).otherwise(F.lit(b)).alias("to_region"),
        moved.alias("transfer_qty"),
        (shortage - moved).alias("buy_qty"),
        "valuation_rate",
        (moved * F.col("valuation_rate")).alias("transfer_value"),
    )


def stock_cover(fc: DataFrame, position: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Months of the monthly rate that stock covers, per forecast item and region."""
    base = fc.join(position, "item_code", "left")
    per_region = []
    for r in cfg.regions:
        rate = F.col(f"{r}_monthly_forecast")
        stock = F.coalesce(F.col(f"{r}_total_qty"), F.lit(0.0))
        cover = F.when(rate > 0, stock / rate)
        below = F.coalesce(cover < 2, F.lit(False)) | ((rate > 0) & (stock <= 0))
        per_region.append(
            F.struct(
                F.lit(r).alias("region"),
                rate.alias("monthly_rate"),
                stock.alias("stock"),
                cover.alias("cover_months"),
                below.alias("below_two_months"),
            )
        )
    exploded = base.select("item_code", F.explode(F.array(*per_region)).alias("_r"))
    return exploded.select("item_code", "_r.*")


def region_demands(fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each catalogued item's demand (``demand_{H}m``) per region, as rows of one joined base."""
    base = with_details_and_stock(fc, position, details, cfg, catalogued_only=True, fill_zero=False)
    per_region = []
    for r in cfg.regions:
        rate, stock = F.col(f"{r}_monthly_forecast"), F.col(f"{r}_stock")
        demands = [demand(rate, h, stock).alias(f"demand_{h}m") for h in cfg.demand_horizons]
        per_region.append(F.struct(F.lit(r).alias("region"), *demands))
    return base.select(
        "item_code",
        brand_code("item_code", cfg.brand_code_length).alias("brand_code"),
        "valuation_rate",
        F.inline(F.array(*per_region)),
    )


def overstock(demands: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Catalogued items whose stock exceeds the sort horizon's demand in a region."""
    surplus = -F.col(f"demand_{cfg.sort_horizon}m")
    return demands.where(surplus > 0).select(
        "item_code",
        "region",
        "brand_code",
        surplus.alias("surplus_units"),
        "valuation_rate",
        (surplus * F.col("valuation_rate")).alias("surplus_value"),
    )


def brand_demand_horizons(demands: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per region and brand code: summed demand per horizon, items short at the
    sort horizon and items without stock."""
    s = cfg.sort_horizon
    aggs = [F.count(F.lit(1)).alias("item_count")]
    aggs += [exact_sum(f"demand_{h}m").alias(f"demand_{h}m") for h in cfg.demand_horizons]
    aggs += [
        F.count(F.when(F.col(f"demand_{s}m") > 0, F.lit(1))).alias(f"short_items_{s}m"),
        F.count(F.when(F.col(f"demand_{s}m").isNull(), F.lit(1))).alias("missing_stock_items"),
    ]
    return demands.groupBy("region", "brand_code").agg(*aggs)


def horizon_sweep(
    fc: DataFrame, position: DataFrame, details: DataFrame, cfg: Config = DEFAULT_CONFIG, horizons=range(1, 13)
) -> DataFrame:
    """Plan size and value for each shortage horizon, from one pass over the
    item-grain base: the horizons become rows (explode), not separate jobs."""
    base = with_details_and_stock(fc, position, details, cfg, catalogued_only=False, fill_zero=True)
    hs = base.select(
        "item_code",
        brand_code("item_code", cfg.brand_code_length).alias("brand_code"),
        "valuation_rate",
        *[F.col(f"{r}_monthly_forecast") for r in cfg.regions],
        *[F.col(f"{r}_stock") for r in cfg.regions],
        F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_months"),
    )
    net = None
    for r in cfg.regions:
        d = round_up(F.col(f"{r}_monthly_forecast") * F.col("horizon_months").cast("double")) - F.col(f"{r}_stock")
        net = d if net is None else net + d
    plan = hs.select("horizon_months", "brand_code", net.alias("_net"), "valuation_rate").where(
        F.col("_net") >= F.lit(cfg.purchase_threshold)
    )
    totals = plan.groupBy("horizon_months").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.count_distinct("brand_code").alias("brand_count"),
        exact_sum(F.col("_net") * F.col("valuation_rate")).alias("total_value"),
    )
    # A horizon with an empty plan keeps its row.
    every = fc.sparkSession.createDataFrame([(int(h),) for h in horizons], "horizon_months INT")
    return every.join(totals, "horizon_months", "left").select(
        F.col("horizon_months").cast("bigint"),
        F.coalesce("sku_count", F.lit(0)).cast("bigint").alias("sku_count"),
        F.coalesce("brand_count", F.lit(0)).cast("bigint").alias("brand_count"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
    )
