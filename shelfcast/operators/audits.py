"""Data-quality audits: mapping gaps, uncatalogued and duplicated sales,
inconsistent amounts, key collisions, brand text conflicts and dead stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import window_start
from ..functions.exprs import brand_code, doc_key, exact, exact_total, unscale

# Line-level amount checks run in decimals with six places, so "more than one
# cent" is decided on exact values.
DECIMAL = DecimalType(30, 6)
# Bits that mark the hashes of repeated lines: 16 MB.
MARKS = 1 << 27
from ..sources.tables import SALES_SCHEMA
from .history import region_lines
from .inventory import item_details, region_on_hand
from .rules import channel_col, is_col, tag_sales


def unmapped_sales_audit(sales: DataFrame, channel_map: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Lines no region picks up ('no_region') or whose customer group maps to
    no channel of the company's region ('no_channel'), per company and group."""
    lines = sales.select("company", "customer_group", "stock_qty", "amount")
    tagged = tag_sales(lines, channel_map, cfg)
    any_region = None
    any_channel = None
    for r in cfg.regions:
        reg = F.col(is_col(r))
        ch = reg & F.col(channel_col(r)).isNotNull()
        any_region = reg if any_region is None else any_region | reg
        any_channel = ch if any_channel is None else any_channel | ch
    reason = F.when(~any_region, F.lit("no_region")).when(~any_channel, F.lit("no_channel"))
    return (
        tagged.select("company", "customer_group", "stock_qty", "amount", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("company", "customer_group", "reason")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            unscale(F.sum(exact("stock_qty"))).alias("units"),
            unscale(exact_total("amount")).alias("net_amount"),
        )
    )


def uncatalogued_sales(sales: DataFrame, items: DataFrame, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items sold in the slow window that the catalogue lacks (exact code match).

    Lines are aggregated per item first, so the anti-join meets one row per item.
    """
    start = window_start(as_of, cfg.slow_months)
    per_item = (
        sales.where(F.col("item_code").isNotNull() & (F.col("posting_date") >= F.lit(start)))
        .groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            unscale(F.sum(exact("stock_qty"))).alias("units"),
            F.min("posting_date").alias("first_date"),
            F.max("posting_date").alias("last_date"),
        )
    )
    return per_item.join(items.select("item_code"), "item_code", "left_anti")


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Lines stored more than once with every field identical, with their copy count.

    Grouping every line on all fifteen columns would shuffle the whole table.
    Instead each line is reduced to a 96-bit hash of its values, and hashes seen
    twice are marked in bitmaps of a fixed size, which every task gets.  Only
    marked lines are grouped, on their real values, so a line that is marked by
    chance costs a little but never makes a wrong row.
    """
    schema = StructType.fromDDL(SALES_SCHEMA)
    cols = schema.fieldNames()
    # -0.0 and 0.0 are equal values: add 0.0 so they hash alike.
    values = [F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name) for f in schema.fields]
    hashes = sales.select(F.xxhash64(*values).alias("_h1"), F.hash(*values).alias("_h2"))
    repeated = hashes.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    mark = F.pmod("_h1", F.lit(MARKS))
    bucket, bit = F.bitmap_bucket_number(mark).alias("_bucket"), F.bitmap_bit_position(mark).alias("_bit")
    # Dealt by bucket first: bits are small, half-filled bitmaps are not.
    marks = repeated.select(bucket, bit).repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    lines = sales.select(*cols, F.xxhash64(*values).alias("_h1")).select(*cols, bucket, bit)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = lines.join(F.broadcast(marks), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return marked.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def invoice_amount_checks(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines whose VAT or total disagrees with amount, rate and charges by more
    than ``tolerance``.  The test runs in exact decimals; expected values are
    reported as doubles."""
    def dec(c: str) -> F.Column:
        return F.col(c).cast(DECIMAL)

    amount, rate, vat = dec("amount"), dec("vat_5_rate"), dec("vat_5_amount")
    tax, total = dec("total_tax"), dec("total")
    other = F.coalesce(dec("total_other_charges"), F.lit(0).cast(DECIMAL))
    vat_expected = amount * rate / F.lit(100)
    total_expected = amount + tax + other
    tol = F.lit(tolerance).cast(DECIMAL)
    checks = F.array(
        F.when(
            F.col("vat_5_rate").isNotNull() & F.col("vat_5_amount").isNotNull() & (F.abs(vat - vat_expected) > tol),
            F.struct(
                F.lit("vat").alias("check"),
                (F.col("amount") * F.col("vat_5_rate") / 100.0).alias("expected"),
                F.col("vat_5_amount").alias("actual"),
            ),
        ),
        F.when(
            F.col("total_tax").isNotNull() & F.col("total").isNotNull() & (F.abs(total - total_expected) > tol),
            F.struct(
                F.lit("total").alias("check"),
                (F.col("amount") + F.col("total_tax") + F.coalesce(F.col("total_other_charges"), F.lit(0.0))).alias("expected"),
                F.col("total").alias("actual"),
            ),
        ),
    )
    return (
        sales.select("item_code", "invoice", "posting_date", F.explode(checks).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("item_code", "invoice", "posting_date", "_c.check", "_c.expected", "_c.actual")
    )


def item_key_collisions(items: DataFrame) -> DataFrame:
    """Catalogue codes that share a document key once '/' becomes '-'."""
    per_key = items.where(F.col("item_code").isNotNull()).groupBy(doc_key("item_code").alias("doc_key")).agg(
        F.array_sort(F.collect_set("item_code")).alias("codes"), F.max("item_code").alias("winner")
    )
    return per_key.where(F.size("codes") >= 2).select(
        "doc_key", "codes", F.size("codes").cast("bigint").alias("code_count"), "winner"
    )


def brand_name_conflicts(items: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Brand codes whose catalogued items carry more than one brand text."""
    per_code = items.groupBy(brand_code("item_code", cfg.brand_code_length).alias("brand_code")).agg(
        F.array_sort(F.collect_set("brand")).alias("variants"),
        F.count(F.lit(1)).alias("item_count"),
        F.count(F.when(F.col("brand").isNull(), F.lit(1))).alias("null_brand_items"),
    )
    return per_code.where(F.size("variants") >= 2).select(
        "brand_code", "variants", F.size("variants").cast("bigint").alias("variant_count"), "item_count", "null_brand_items"
    )


def dead_stock(
    sales: DataFrame, items: DataFrame, bins: DataFrame, channel_map: DataFrame, rules: DataFrame, as_of=None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Stock a region holds for items its company has not sold in the slow window.

    One pass over all sales gives, per item and region, the last sale date and
    whether any sale falls in the window.
    """
    start = window_start(as_of, cfg.slow_months)
    lines = sales.select("item_code", "posting_date", "company", "customer_group").where(F.col("item_code").isNotNull())
    sold = region_lines(lines, channel_map, cfg).groupBy("item_code", "region").agg(
        F.max("posting_date").alias("last_sale_date"),
        F.max(F.col("posting_date") >= F.lit(start)).alias("_recent"),
    )
    on_hand = region_on_hand(bins, rules, cfg).where(F.col("on_hand") > 0)
    rates = item_details(items, bins).select("item_code", "valuation_rate")
    joined = on_hand.join(sold, ["item_code", "region"], "left").where(~F.coalesce(F.col("_recent"), F.lit(False)))
    joined = joined.join(rates, "item_code", "left")
    return joined.select(
        "item_code",
        "region",
        brand_code("item_code", cfg.brand_code_length).alias("brand_code"),
        "on_hand",
        "valuation_rate",
        (F.col("on_hand") * F.col("valuation_rate")).alias("stock_value"),
        "last_sale_date",
    )
