"""Stock on hand, valuation and warehouse coverage.

Bins are tagged per region by the warehouse rules (a broadcast lookup over the
distinct warehouse names), then aggregated by item in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.exprs import EXACT, brand_code, exact, exact_avg, unscale
from .rules import count_col, tag_bins, warehouse_flags


def item_details(items: DataFrame, bins: DataFrame) -> DataFrame:
    """Every catalogued item with the unweighted mean of its positive
    valuation rates over all its bins (any warehouse), else 0.

    Rates are averaged before the join, so only one row per item crosses the
    shuffle; bins of uncatalogued codes drop out at the left join.
    """
    rates = (
        bins.where(F.col("valuation_rate") > 0)
        .groupBy("item_code")
        .agg(exact_avg("valuation_rate").alias("_rate"))
    )
    return items.select("item_code", "item_name", "brand").join(rates, "item_code", "left").select(
        "item_code", "item_name", "brand", F.coalesce(F.col("_rate"), F.lit(0.0)).alias("valuation_rate")
    )


def _region_sum(value: str, region: str) -> Column:
    return unscale(F.sum(F.when(F.col(count_col(region)), exact(value))))


def stock_position(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """On-hand units per item and region, each region judged by its own rules.

    One row per item with at least one bins row counting for the anchor region
    (even if the units sum to 0).  Other regions' totals are NULL when no row
    counts for them.  Items whose rows count only for a non-anchor region get
    no row at all, which overstates their demand downstream; the reports keep
    that rule on purpose so that their numbers stay comparable.
    """
    tagged = tag_bins(bins.select("item_code", "warehouse", "actual_qty"), rules, cfg)
    aggs = [F.count(F.when(F.col(count_col(cfg.anchor)), F.lit(1))).alias("_anchor_rows")]
    aggs += [_region_sum("actual_qty", r).alias(f"{r}_total_qty") for r in cfg.regions]
    return (
        tagged.groupBy("item_code")
        .agg(*aggs)
        .where(F.col("_anchor_rows") > 0)
        .select("item_code", *[f"{r}_total_qty" for r in cfg.regions])
    )


def available_stock_position(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """As ``stock_position``, but net of reserved units, with the reserved sums alongside."""
    tagged = tag_bins(bins.select("item_code", "warehouse", "actual_qty", "reserved_qty"), rules, cfg)
    free = exact("actual_qty") - F.coalesce(exact("reserved_qty"), F.lit(0).cast(EXACT))
    aggs = [F.count(F.when(F.col(count_col(cfg.anchor)), F.lit(1))).alias("_anchor_rows")]
    for r in cfg.regions:
        aggs.append(unscale(F.sum(F.when(F.col(count_col(r)), free))).alias(f"{r}_available_qty"))
        aggs.append(
            unscale(F.sum(F.when(F.col(count_col(r)), F.coalesce(exact("reserved_qty"), F.lit(0).cast(EXACT)))))
            .alias(f"{r}_reserved_qty")
        )
    cols = [f"{r}_available_qty" for r in cfg.regions] + [f"{r}_reserved_qty" for r in cfg.regions]
    return tagged.groupBy("item_code").agg(*aggs).where(F.col("_anchor_rows") > 0).select("item_code", *cols)


def region_rows(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Bins rows once per region they count for, with a ``region`` column
    (no anchor condition).  A row counting for two regions appears twice."""
    tagged = tag_bins(bins, rules, cfg)
    regions = F.array(*[F.when(F.col(count_col(r)), F.lit(r)) for r in cfg.regions])
    return (
        tagged.select(*bins.columns, F.explode(regions).alias("region"))
        .where(F.col("region").isNotNull())
    )


def region_on_hand(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Units on hand per (item_code, region) over rows counting for the region."""
    rows = region_rows(bins.select("item_code", "warehouse", "actual_qty"), rules, cfg)
    return rows.groupBy("item_code", "region").agg(unscale(F.sum(exact("actual_qty"))).alias("on_hand"))


def stock_valuation_by_region(
    bins: DataFrame, items: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Units and value per region and brand code, valued at each item's mean
    positive valuation rate (rows of uncatalogued items add units, not value)."""
    details = item_details(items, bins).select("item_code", "valuation_rate")
    rows = region_rows(bins.select("item_code", "warehouse", "actual_qty"), rules, cfg)
    valued = rows.join(details, "item_code", "left")
    value = exact(F.col("actual_qty") * F.col("valuation_rate"))
    return (
        valued.groupBy("region", brand_code("item_code", cfg.brand_code_length).alias("brand_code"))
        .agg(
            F.count_distinct("item_code").alias("item_count"),
            unscale(F.sum(exact("actual_qty"))).alias("units"),
            F.coalesce(unscale(F.sum(value)), F.lit(0.0)).alias("value"),
        )
        .select("region", "brand_code", "item_count", "units", "value")
    )


def warehouse_coverage(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per warehouse name (NULL its own row): which regions it counts for,
    its coverage label, bins, distinct items and units."""
    if len(cfg.regions) != 2:
        raise ValueError("warehouse coverage labels (both, <region>_only, none) are defined for two regions")
    first, second = cfg.regions
    flags = warehouse_flags(bins, rules, cfg)
    per_name = bins.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("bin_count"),
        F.count_distinct("item_code").alias("item_count"),
        unscale(F.sum(exact("actual_qty"))).alias("units"),
    )
    joined = per_name.join(flags, per_name["warehouse"].eqNullSafe(flags["warehouse"]), "left").drop(flags["warehouse"])
    a = F.coalesce(F.col(count_col(first)), F.lit(False))
    b = F.coalesce(F.col(count_col(second)), F.lit(False))
    coverage = (
        F.when(a & b, "both").when(a, F.lit(f"{first}_only")).when(b, F.lit(f"{second}_only")).otherwise("none")
    )
    return joined.select(
        "warehouse",
        a.alias(f"counts_{first}"),
        b.alias(f"counts_{second}"),
        coverage.alias("coverage"),
        "bin_count",
        "item_count",
        "units",
    )


def negative_stock(bins: DataFrame, rules: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Bins rows with negative on-hand units and the regions whose stock they reduce."""
    neg = bins.select("item_code", "warehouse", "actual_qty").where(F.col("actual_qty") < 0)
    tagged = tag_bins(neg, rules, cfg)
    return tagged.select(
        "item_code", "warehouse", "actual_qty", *[F.col(count_col(r)).alias(f"counts_{r}") for r in cfg.regions]
    )
