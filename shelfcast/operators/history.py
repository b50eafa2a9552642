"""Sales history, rankings and mixes over the invoice lines.

Most of these are one scan of the sales lines and one (partially aggregated)
shuffle; rankings with a limit let Spark keep only the top rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import parse_as_of, window_start
from ..functions.exprs import EXACT, brand_code, exact, exact_total, exact_avg, month_start, unscale
from .ranking import ordered_rank, top_k
from .rules import channel_col, guarded_broadcast, is_col, tag_sales

# Lines whose invoices one task tells apart, on average.
INVOICE_LINES = 2_000_000


def region_lines(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sales lines once per region whose company they carry (exact match), with
    ``region`` and ``channel`` (NULL when the group maps to no channel there)."""
    tagged = tag_sales(sales, channel_map, cfg)
    per_region = F.array(
        *[
            F.when(F.col(is_col(r)), F.struct(F.lit(r).alias("region"), F.col(channel_col(r)).alias("channel")))
            for r in cfg.regions
        ]
    )
    exploded = tagged.select(*sales.columns, F.explode(per_region).alias("_rc")).where(F.col("_rc").isNotNull())
    return exploded.select(*sales.columns, "_rc.region", "_rc.channel")


def in_slow_window(sales: DataFrame, as_of, cfg: Config) -> DataFrame:
    return sales.where(F.col("posting_date") >= F.lit(window_start(as_of, cfg.slow_months)))


def monthly_sales_history(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Units, net amount, lines and distinct invoices per item, region, channel
    ('unmapped' for groups outside the region's channels) and month."""
    lines = sales.select("item_code", "invoice", "posting_date", "company", "customer_group", "stock_qty", "amount")
    rl = region_lines(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    return rl.groupBy(
        "item_code",
        "region",
        F.coalesce(F.col("channel"), F.lit("unmapped")).alias("channel"),
        month_start("posting_date").alias("month"),
    ).agg(
        unscale(F.sum(exact("stock_qty"))).alias("units"),
        unscale(exact_total("amount")).alias("net_amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("invoice").alias("invoice_count"),
    )


def vat_summary_monthly(sales: DataFrame) -> DataFrame:
    """Net sales, VAT, total tax and gross per company and calendar month.

    Distinct invoices are counted apart from the sums, in as many tasks as the
    lines need, so that a task's memory does not grow with the table.
    """

    def total(c: str) -> F.Column:
        return F.coalesce(unscale(exact_total(c)), F.lit(0.0))

    month = month_start("posting_date").alias("month")
    sums = sales.groupBy("company", month).agg(
        total("amount").alias("net_amount"),
        total("vat_5_amount").alias("vat_amount"),
        total("total_tax").alias("total_tax"),
        total("total").alias("gross"),
        F.count(F.lit(1)).alias("line_count"),
    )
    invoices = sales.where(F.col("invoice").isNotNull()).select(F.col("company").alias("_company"), month.alias("_month"), "invoice")
    invoices = invoices.repartition(sales.count() // INVOICE_LINES + 1, "_company", "_month", "invoice").distinct()
    counts = invoices.groupBy("_company", "_month").agg(F.count(F.lit(1)).alias("_invoices"))
    same = F.col("company").eqNullSafe(F.col("_company")) & F.col("month").eqNullSafe(F.col("_month"))
    return sums.join(counts, same, "left").select(*sums.columns, F.coalesce("_invoices", F.lit(0)).cast("long").alias("invoice_count"))


def item_lifecycle(sales: DataFrame, items: DataFrame) -> DataFrame:
    """First and last sale, active months, lines and units per item, and whether it is catalogued."""
    per_item = (
        sales.where(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(
            F.min("posting_date").alias("first_sale_date"),
            F.max("posting_date").alias("last_sale_date"),
            F.count_distinct(month_start("posting_date")).alias("active_months"),
            F.count(F.lit(1)).alias("line_count"),
            unscale(F.sum(exact("stock_qty"))).alias("total_units"),
        )
    )
    catalogue = items.select("item_code").distinct().withColumn("catalogued", F.lit(True))
    return per_item.join(catalogue, "item_code", "left").select(
        "item_code",
        "first_sale_date",
        "last_sale_date",
        "active_months",
        "line_count",
        "total_units",
        F.coalesce(F.col("catalogued"), F.lit(False)).alias("catalogued"),
    )


def item_price_history(sales: DataFrame) -> DataFrame:
    """Lowest, highest and plain mean selling rate per item and month (sales with quantity and rate > 0)."""
    lines = sales.where(F.col("item_code").isNotNull() & (F.col("stock_qty") > 0) & (F.col("rate") > 0))
    return lines.groupBy("item_code", month_start("posting_date").alias("month")).agg(
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        exact_avg("rate").alias("mean_rate"),
        F.count(F.lit(1)).alias("line_count"),
    )


def future_dated_sales(sales: DataFrame, as_of=None) -> DataFrame:
    """Lines dated after the run date, per company and posting date."""
    run_day = parse_as_of(as_of).date()
    return (
        sales.where(F.col("posting_date") > F.lit(run_day))
        .groupBy("company", "posting_date")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("invoice").alias("invoice_count"),
            unscale(F.sum(exact("stock_qty"))).alias("units"),
        )
    )


def return_rates(sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Units sold and returned per item and region over the slow window."""
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group", "stock_qty"), as_of, cfg)
    rl = region_lines(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    q = exact("stock_qty")
    zero = F.lit(0).cast(EXACT)
    agg = rl.groupBy("item_code", "region").agg(
        unscale(F.coalesce(F.sum(F.when(q > 0, q)), zero)).alias("sold_units"),
        unscale(F.coalesce(-F.sum(F.when(q < 0, q)), zero)).alias("returned_units"),
    )
    return agg.select(
        "item_code",
        "region",
        "sold_units",
        "returned_units",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"),
    )


def top_sellers(fc: DataFrame, k: int = 20, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The k items of each region with the most units sold by its company in the slow window."""
    per_region = F.array(
        *[F.struct(F.lit(r).alias("region"), F.col(f"{r}_units_sold_6m").alias("units")) for r in cfg.regions]
    )
    rows = fc.select("item_code", F.explode(per_region).alias("_r")).select("_r.region", "item_code", "_r.units")
    ranked = top_k(rows, ("region",), [F.col("units").desc(), F.col("item_code").asc()], k)
    return ranked.select("region", "rank", "item_code", "units")


def top_customers(sales: DataFrame, channel_map: DataFrame, as_of=None, k: int = 10, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The k customers of each region with the largest net sales amount in the slow window."""
    lines = in_slow_window(sales.select("invoice", "posting_date", "company", "customer_group", "customer", "amount"), as_of, cfg)
    rl = region_lines(lines, channel_map, cfg)
    per_customer = rl.groupBy("region", "customer").agg(
        unscale(exact_total("amount")).alias("net_amount"),
        F.count_distinct("invoice").alias("invoice_count"),
    )
    ranked = top_k(per_customer, ("region",), [F.col("net_amount").desc_nulls_last(), F.col("customer").asc_nulls_first()], k)
    return ranked.select("region", "rank", "customer", "net_amount", "invoice_count")


def channel_mix_by_brand(sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each channel's share of a brand's units per region over the slow window."""
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group", "stock_qty"), as_of, cfg)
    tagged = tag_sales(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    zero = F.lit(0).cast(EXACT)
    q = F.coalesce(exact("stock_qty"), zero)
    aggs = []
    for r in cfg.regions:
        aggs.append(F.count(F.col(channel_col(r))).alias(f"_lines_{r}"))
        for c in cfg.channels:
            aggs.append(F.sum(F.when(F.col(channel_col(r)) == c, q).otherwise(zero)).alias(f"_{r}_{c}"))
    per_brand = tagged.groupBy(brand_code("item_code", cfg.brand_code_length).alias("brand_code")).agg(*aggs)
    rows = []
    for r in cfg.regions:
        total = sum((F.col(f"_{r}_{c}") for c in cfg.channels), zero)
        for c in cfg.channels:
            units = F.col(f"_{r}_{c}")
            rows.append(
                F.when(
                    F.col(f"_lines_{r}") > 0,
                    F.struct(
                        F.lit(r).alias("region"),
                        F.lit(c).alias("channel"),
                        unscale(units).alias("units"),
                        F.when(total != 0, units.cast("double") / total.cast("double")).alias("share"),
                    ),
                )
            )
    out = per_brand.select("brand_code", F.explode(F.array(*rows)).alias("_x")).where(F.col("_x").isNotNull())
    return out.select("brand_code", "_x.region", "_x.channel", "_x.units", "_x.share")


def abc_classification(
    sales: DataFrame, channel_map: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """A/B/C class per region and item by cumulative share of positive net
    sales value, items ordered by value (largest first, then item code)."""
    lines = in_slow_window(sales.select("item_code", "posting_date", "company", "customer_group", "amount"), as_of, cfg)
    rl = region_lines(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    values = rl.groupBy("region", "item_code").agg(exact_total("amount").alias("_value"))
    positive = F.greatest(F.col("_value"), F.lit(0).cast(EXACT))
    ranked = ordered_rank(
        values,
        [F.col("_value").desc(), F.col("item_code").asc()],
        by=("region",),
        running=positive,
        running_col="_cum",
        broadcast_limit=cfg.broadcast_row_limit,
    )
    totals = values.groupBy("region").agg(F.sum(positive).alias("_total"))
    # At most one row per region of the channel map.
    joined = ranked.join(guarded_broadcast(totals, cfg.broadcast_row_limit, bound=channel_map), "region")
    total = F.col("_total")
    cum_share = F.when(total != 0, F.col("_cum").cast("double") / total.cast("double"))
    prev_share = F.when(total != 0, (F.col("_cum") - positive).cast("double") / total.cast("double"))
    klass = (
        F.when(F.col("_value") <= 0, F.lit("C"))
        .when(F.coalesce(prev_share, F.lit(0.0)) < a_share, F.lit("A"))
        .when(F.coalesce(prev_share, F.lit(0.0)) < b_share, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return joined.select(
        "region", "item_code", unscale(F.col("_value")).alias("value"), cum_share.alias("cum_share"), klass.alias("class")
    )
