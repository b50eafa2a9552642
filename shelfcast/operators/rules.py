"""Region, channel and warehouse tests, joined in from the mapping tables.

Both mapping tables are configuration: a handful of rows.  They are turned
into small lookups that are broadcast (after a row count proves them small),
so tagging a sales or bins row happens inside the scan stage with no shuffle
of the large side.  Skewed keys (one company, one hot item) therefore never
meet in one task here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import Config


# Join key of the per-region marker rows in ``warehouse_flags``; a control
# character, so no stored warehouse name or pattern equals it.
REGION_MARKER = "\u0000region"


def guarded_broadcast(df: DataFrame, limit: int, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup only when a row count proves it below ``limit``.

    ``bound`` is a frame with at least as many rows as the lookup (the source
    it is aggregated from); counting a stored source reads only file footers.
    Without a bound the lookup is checkpointed, so that the count and the join
    share one computation.  Above the limit it is joined by an ordinary shuffle
    join, which adaptive execution may still turn into a broadcast or split.
    """
    if bound is None:
        df = bound = df.checkpoint()
    return F.broadcast(df) if bound.count() <= limit else df


def is_col(region: str) -> str:
    return f"_is_{region}"


def channel_col(region: str) -> str:
    return f"_channel_{region}"


def count_col(region: str) -> str:
    return f"_counts_{region}"


def channel_lookup(channel_map: DataFrame, cfg: Config) -> DataFrame:
    """One row per company: which regions it sells for, and per region a
    customer-group -> channel map."""
    aggs = []
    for r in cfg.regions:
        in_r = F.col("region") == F.lit(r)
        aggs.append(F.max(in_r).alias(is_col(r)))
        pairs = F.collect_set(F.when(in_r, F.struct("customer_group", "channel")))
        aggs.append(F.map_from_entries(pairs).alias(channel_col(r)))
    return (
        channel_map.where(F.col("company").isNotNull() & F.col("region").isin(*cfg.regions))
        .groupBy("company")
        .agg(*aggs)
    )


def tag_sales(sales: DataFrame, channel_map: DataFrame, cfg: Config) -> DataFrame:
    """Add, per region r, ``_is_r`` (company is r's company, exact match) and
    ``_channel_r`` (the channel of the customer group for r, or NULL).

    Lines of other companies, NULL companies and unmapped groups are kept with
    false / NULL tags, because some reports count them (the item set of the
    forecast takes every company).
    """
    # One lookup row per company, so the map's own row count bounds it.
    lookup = guarded_broadcast(channel_lookup(channel_map, cfg), cfg.broadcast_row_limit, bound=channel_map)
    tagged = sales.join(lookup, on="company", how="left")
    extra = []
    for r in cfg.regions:
        extra.append(F.coalesce(F.col(is_col(r)), F.lit(False)).alias(is_col(r)))
        extra.append(F.try_element_at(F.col(channel_col(r)), F.col("customer_group")).alias(channel_col(r)))
    return tagged.select(*sales.columns, *extra)


def warehouse_flags(warehouses: DataFrame, rules: DataFrame, cfg: Config) -> DataFrame:
    """Per distinct non-NULL warehouse name, ``_counts_r`` for every region.

    A pattern matches when equal to the name (``is_prefix`` false) or a prefix
    of it (true); case and spaces count.  Exclude-mode regions count a name
    that matches none of their patterns, include-mode regions one that matches
    at least one.  Prefix tests become equi-joins on every prefix of the name,
    so no name is compared against every rule.
    """
    names = warehouses.where(F.col("warehouse").isNotNull()).select("warehouse").distinct()
    exact = names.select("warehouse", F.col("warehouse").alias("key"), F.lit(False).alias("is_prefix"))
    prefixes = names.select(
        "warehouse",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.length("warehouse")), lambda i: F.substring("warehouse", 1, i))
        ).alias("key"),
        F.lit(True).alias("is_prefix"),
    )
    # Every name also meets one marker row per region that has rules, so the
    # region's facts (has rules, has include rules) arrive through the same
    # join as its pattern matches and one aggregation decides every flag.
    marker = names.select("warehouse", F.lit(REGION_MARKER).alias("key"), F.lit(False).alias("is_prefix"))
    candidates = exact.unionByName(prefixes).unionByName(marker)
    rule_keys = rules.select(
        F.col("pattern").alias("key"), "is_prefix", "region", F.lower("mode").alias("mode")
    ).where(F.col("region").isin(*cfg.regions))
    region_facts = rule_keys.groupBy("region").agg(
        F.lit(REGION_MARKER).alias("key"),
        F.lit(False).alias("is_prefix"),
        F.when(F.max(F.col("mode") == "include"), F.lit("has_include")).otherwise(F.lit("no_include")).alias("mode"),
    )
    # At most one row per rule plus one per region: bounded by the rule table.
    lookup = guarded_broadcast(
        rule_keys.unionByName(region_facts.select(*rule_keys.columns)),
        cfg.broadcast_row_limit - len(cfg.regions),
        bound=rules,
    )
    matches = candidates.join(lookup, ["key", "is_prefix"])
    aggs = []
    for r in cfg.regions:
        in_r = F.col("region") == F.lit(r)
        has_rules = F.coalesce(F.max(in_r & F.col("mode").isin("has_include", "no_include")), F.lit(False))
        has_include = F.coalesce(F.max(in_r & (F.col("mode") == "has_include")), F.lit(False))
        excluded = F.coalesce(F.max(in_r & (F.col("mode") == "exclude")), F.lit(False))
        included = F.coalesce(F.max(in_r & (F.col("mode") == "include")), F.lit(False))
        aggs.append((has_rules & ~excluded & (included | ~has_include)).alias(count_col(r)))
    return matches.groupBy("warehouse").agg(*aggs)


def tag_bins(bins: DataFrame, rules: DataFrame, cfg: Config) -> DataFrame:
    """Add ``_counts_r`` per region to every bins row (false for a NULL warehouse)."""
    flags = guarded_broadcast(warehouse_flags(bins, rules, cfg), cfg.broadcast_row_limit)
    tagged = bins.join(flags, on="warehouse", how="left")
    extra = [F.coalesce(F.col(count_col(r)), F.lit(False)).alias(count_col(r)) for r in cfg.regions]
    return tagged.select(*bins.columns, *extra)
