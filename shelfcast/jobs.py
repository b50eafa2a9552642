"""Runnable jobs: each takes a Spark session and the folder holding the stored
tables, and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or a notebook calls.  Parameters such as
``as_of`` and ``k`` default to the business defaults; the regions, channels and
horizons come from :class:`shelfcast.config.Config`.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import stored
from .config import DEFAULT_CONFIG, Config
from .functions.dates import minus_months, parse_as_of
from .operators import approx as apx
from .operators import audits as aud
from .operators import backtest as bt
from .operators import by_region as reg
from .operators import changes as chg
from .operators import forecast as fcst
from .operators import history as hist
from .operators import inventory as inv
from .operators import method_choice, orders
from .operators import reports as rep
from .plans import cycle
from .sinks import catalog, files
from .sources import pages as pg
from .sources import sales_export as sx
from .sources.tables import Inputs
from .streaming import listings as sl
from .streaming import sales as ss


log = logging.getLogger("shelfcast")


class Core:
    """The three item-grain building blocks of every replenishment report."""

    def __init__(self, inputs: Inputs, as_of=None, cfg: Config = DEFAULT_CONFIG):
        self.inputs = inputs
        self.as_of = parse_as_of(as_of)
        self.cfg = cfg

    @property
    def forecast(self) -> DataFrame:
        return fcst.region_forecast(self.inputs.sales, self.inputs.channel_map, self.as_of, self.cfg)

    @property
    def position(self) -> DataFrame:
        return inv.stock_position(self.inputs.bins, self.inputs.warehouse_rules, self.cfg)

    @property
    def details(self) -> DataFrame:
        return inv.item_details(self.inputs.items, self.inputs.bins)

    def parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.forecast, self.position, self.details

    def plan(self) -> DataFrame:
        return rep.purchase_plan(*self.parts(), self.cfg)

    def demands(self) -> DataFrame:
        return rep.region_demands(*self.parts(), self.cfg)


def _core(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> Core:
    return Core(Inputs(spark, folder), as_of, cfg)


def _target(spark: SparkSession, folder: str, target: str | None, job: str) -> cycle.Target:
    """The job's output folder: ``target`` when given, else its own folder under the work root."""
    return cycle.Target(target or f"{files.job_root(spark, folder)}/{job}")


def _dated(rows: DataFrame, out: cycle.Target, name: str, as_of, order: list[Column]) -> DataFrame:
    """Write a report's dated CSV; returns the rows, which are computed once."""
    rows = rows.checkpoint()
    files.export_dated_csv(rows, out.reports, name, parse_as_of(as_of), order)
    return rows


def region_forecast(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return _core(spark, folder, as_of, cfg).forecast


def stock_position(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return _core(spark, folder, None, cfg).position


def item_details(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return _core(spark, folder, None, cfg).details


def reorder_point_report(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    out = _target(spark, folder, target, "reorder_point_report")
    rows = fcst.reorder_point(Inputs(spark, folder).sales, parse_as_of(as_of), cfg)
    return _dated(rows, out, "reorder_point_report", as_of, [F.col("item_code")])


def reorder_point_by_region(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Reorder points of every region in the channel map, by sales channel."""
    i = Inputs(spark, folder)
    rows = reg.reorder_point_by_region(i.sales, i.channel_map, as_of, cfg)
    order = [F.col(c) for c in ("item_code", "region", "channel")]
    return _dated(rows, _target(spark, folder, target, "reorder_point_by_region"), "reorder_point_by_region", as_of, order)


def bulk_order_impact(spark: SparkSession, folder: str, as_of=None, factor: float = 10.0, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items whose forecast rests on single bulk orders, per region and channel."""
    i = Inputs(spark, folder)
    return reg.bulk_order_impact(i.sales, i.channel_map, as_of, factor, cfg)


def demand_report_by_region(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Demand in every region of the channel map, with a dated CSV for each."""
    i, out = Inputs(spark, folder), _target(spark, folder, target, "demand_report_by_region")
    rows = reg.demand_report_by_region(i.sales, i.channel_map, i.bins, i.warehouse_rules, inv.item_details(i.items, i.bins), as_of, cfg).checkpoint()
    order = [F.col("brand_code").asc_nulls_first(), F.col(f"demand_{cfg.sort_horizon}m").desc_nulls_last(), F.col("item_code")]
    for region in reg.region_names(i.channel_map):
        files.export_dated_csv(rows.where(F.col("region") == region), f"{out.reports}/demand_report_by_region", f"region={region}", parse_as_of(as_of), order)
    return rows


def demand_report_uae(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    out = _target(spark, folder, target, "demand_report_uae")
    rows = rep.demand_report(*_core(spark, folder, as_of, cfg).parts(), "uae", cfg)
    return _dated(rows, out, "demand_report_uae", as_of, rep.demand_report_order("uae", cfg))


def demand_report_qat(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    out = _target(spark, folder, target, "demand_report_qat")
    rows = rep.demand_report(*_core(spark, folder, as_of, cfg).parts(), "qat", cfg)
    return _dated(rows, out, "demand_report_qat", as_of, rep.demand_report_order("qat", cfg))


def combined_forecast_report(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    out = _target(spark, folder, target, "combined_forecast_report")
    rows = rep.combined_forecast(*_core(spark, folder, as_of, cfg).parts(), cfg)
    return _dated(rows, out, "combined_forecast_report", as_of, [F.col("item_code")])


def danger_zone_report(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    out = _target(spark, folder, target, "danger_zone_report")
    rows = rep.danger_zone(*_core(spark, folder, as_of, cfg).parts(), cfg)
    return _dated(rows, out, "danger_zone_report", as_of, [F.col("item_code")])


def purchase_plan(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return _core(spark, folder, as_of, cfg).plan()


def open_order_plan(
    spark: SparkSession, folder: str, as_of=None, purchase_orders: DataFrame | None = None, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The purchase plan net of ``purchase_orders`` (item_code, region, units), or of last month's plan."""
    core = _core(spark, folder, as_of, cfg)
    return orders.open_order_plan(core.inputs.sales, core.inputs.channel_map, core.position, core.details, as_of, purchase_orders, cfg)


def publish_changes(
    spark: SparkSession, folder: str, as_of=None, previous_as_of=None, published: DataFrame | None = None, published_brands: DataFrame | None = None,
    target: str | None = None, cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write only the SKU and brand documents that differ from the ``published`` ones, then the
    marker; returns the SKU changes.

    A collection that isn't given is taken to be the one that ``previous_as_of`` would have
    published, by default a month earlier.
    """
    now = parse_as_of(as_of)
    out = _target(spark, folder, target, "publish_changes")
    new = _core(spark, folder, now, cfg).plan().checkpoint()
    old = None
    if published is None or published_brands is None:
        old = _core(spark, folder, previous_as_of or minus_months(now, 1), cfg).plan().checkpoint()
    pairs = {
        "skus": (rep.sku_snapshot(old, cfg) if published is None else published, rep.sku_snapshot(new, cfg)),
        "brands": (cycle.brand_documents(rep.brand_rollup(old, cfg)) if published_brands is None else published_brands, cycle.brand_documents(rep.brand_rollup(new, cfg))),
    }
    changes = {name: chg.collection_changes(*pair, "doc_key").checkpoint() for name, pair in pairs.items()}
    for name, rows in changes.items():
        files.publish_changes(rows, f"{out.snapshots}/{name}_changes", now)
    files.publish_marker(spark, f"{out.snapshots}/_meta", datetime.now(), list(changes))
    return changes["skus"]


def sku_snapshot(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Replace the SKU collection with the plan's documents; returns them."""
    out = _target(spark, folder, target, "sku_snapshot")
    skus = rep.sku_snapshot(_core(spark, folder, as_of, cfg).plan(), cfg).checkpoint()
    cycle.publish_skus(skus, out)
    files.publish_marker(spark, f"{out.snapshots}/_meta", datetime.now(), ["skus"])
    return skus


def brand_rollup(spark: SparkSession, folder: str, as_of=None, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Write the brand CSV in rank order and replace the brand collection; returns its rows."""
    out = _target(spark, folder, target, "brand_rollup")
    rows = rep.brand_rollup(_core(spark, folder, as_of, cfg).plan(), cfg)
    brands = _dated(rows, out, "brand_rollup", as_of, [F.col("rank_by_value")])
    cycle.publish_brands(brands, out)
    files.publish_marker(spark, f"{out.snapshots}/_meta", datetime.now(), ["brands"])
    return brands


def dashboard_summary(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return rep.dashboard_summary(rep.sku_snapshot(_core(spark, folder, as_of, cfg).plan(), cfg), cfg)


def brand_drilldown(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    # The documents are ranked, counted and summed, so they are computed once.
    return rep.brand_drilldown(rep.sku_snapshot(_core(spark, folder, as_of, cfg).plan(), cfg).checkpoint(), cfg)


def transfer_suggestions(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return rep.transfer_suggestions(*_core(spark, folder, as_of, cfg).parts(), cfg)


def stock_cover(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    core = _core(spark, folder, as_of, cfg)
    return rep.stock_cover(core.forecast, core.position, cfg)


def overstock_report(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return rep.overstock(_core(spark, folder, as_of, cfg).demands(), cfg)


def brand_demand_horizons(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return rep.brand_demand_horizons(_core(spark, folder, as_of, cfg).demands(), cfg)


def horizon_sweep(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return rep.horizon_sweep(*_core(spark, folder, as_of, cfg).parts(), cfg)


def available_stock_position(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return inv.available_stock_position(i.bins, i.warehouse_rules, cfg)


def stock_valuation_by_region(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return inv.stock_valuation_by_region(i.bins, i.items, i.warehouse_rules, cfg)


def warehouse_coverage(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return inv.warehouse_coverage(i.bins, i.warehouse_rules, cfg)


def negative_stock_report(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return inv.negative_stock(i.bins, i.warehouse_rules, cfg)


# --- Raw sources: listing pages and exported sales files -------------------


def _checked_runs(pages: DataFrame, record, out: cycle.Target) -> DataFrame:
    """The run status of a page table; groups without a complete run are listed as CSV."""
    runs = pg.runs_of(pages, record).checkpoint()
    files.export_csv(pg.incomplete_groups(runs), f"{out.root}/incomplete_groups", [F.col("item_group")])
    return runs


def scan_item_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    pages = Inputs(spark, folder).item_pages
    return pg.scan_item_pages(pages, _checked_runs(pages, pg.ITEM_RECORD, _target(spark, folder, target, "scan_item_pages")))


def scan_bin_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    pages = Inputs(spark, folder).bin_pages
    return pg.scan_bin_pages(pages, _checked_runs(pages, pg.BIN_RECORD, _target(spark, folder, target, "scan_bin_pages")))


def sales_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return sx.validate_files(Inputs(spark, folder).sales_export)


# --- Loads and the full cycle, writing under the job's output folder -------


def item_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the stored catalogue with the scanned item records; returns it."""
    items, _ = cycle.refresh_items(spark, Inputs(spark, folder).item_pages, _target(spark, folder, target, "item_refresh"))
    return items


def stock_refresh(
    spark: SparkSession, folder: str, target: str | None = None, as_of=None, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Replace the stored bins with the scanned bin records; returns the stock position."""
    i = Inputs(spark, folder)
    position, _ = cycle.refresh_stock(spark, i.bin_pages, i.warehouse_rules, _target(spark, folder, target, "stock_refresh"), parse_as_of(as_of), cfg)
    return position


def sales_import(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the stored sales table with the lines of accepted export files; returns it."""
    sales, _ = cycle.import_sales(spark, Inputs(spark, folder).sales_export, _target(spark, folder, target, "sales_import"))
    return sales


def named_table_load(spark: SparkSession, folder: str, database: str = "default") -> DataFrame:
    """Load catalogue, bins and sales as the named tables ``items``, ``stock`` and ``sales``;
    returns what they hold on each item."""
    i = Inputs(spark, folder)
    catalog.load_named(i.items, "items", database, bucket_by="item_code")
    catalog.load_named(i.bins, "stock", database, bucket_by="item_code")
    catalog.load_named(i.sales, "sales", database)
    return catalog.item_overview(spark, database)


def sales_folder_import(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Replace the stored sales table with the records of accepted CSV files in ``folder``.

    ``target`` also gets the list of rejected files.  Returns the table, with each record's file name.
    """
    sales, _ = cycle.import_sales(spark, sx.read_folder(spark, folder), cycle.Target(target), keep=("file_name",))
    return sales


def sales_import_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What ``sales_import`` would add, drop or change in the stored sales, invoice by invoice.

    No rows if no exported file is acceptable, because then an import changes nothing.
    """
    i = Inputs(spark, folder)
    verdicts = sx.validate_files(i.sales_export).checkpoint()
    new = sx.typed_lines(i.sales_export, verdicts).checkpoint()
    changes = chg.sales_import_changes(i.sales, new)
    return changes.limit(0) if verdicts.where("status = 'ok'").isEmpty() else changes


def purchase_plan_publish(spark: SparkSession, folder: str, as_of=None, publish: bool = False, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The purchase plan, written with its brand roll-up as dated CSVs; with ``publish``
    it also replaces the SKU and brand snapshots and writes the marker after each."""
    plan = _core(spark, folder, as_of, cfg).plan()
    return cycle.write_plan(spark, plan, _target(spark, folder, target, "purchase_plan_publish"), as_of, publish, cfg=cfg)


def full_cycle(
    spark: SparkSession, folder: str, as_of=None, publish: bool = False, target: str | None = None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Reload items and bins from the pages in ``folder`` and write every report."""
    return cycle.full_cycle(spark, Inputs(spark, folder), _target(spark, folder, target, "full_cycle"), as_of, publish, cfg)


def item_catalog_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the latest complete listing run of every group into the catalogue
    and store the result; returns the merged catalogue with its flags."""
    i = Inputs(spark, folder)
    records = cycle.scanned_items(i.item_pages)
    # Materialised first: the catalogue it reads may be the one it replaces.
    merged = chg.merge_catalog(i.items, records).checkpoint()
    t = _target(spark, folder, target, "item_catalog_upsert")
    files.load_table(merged.select("item_code", "item_name", "brand"), t.tables, "item_master")
    counts = merged.agg(F.count(F.when(F.col("updated"), 1)).alias("updated"), F.count(F.when(F.col("inserted"), 1)).alias("inserted"))
    log.info("catalogue upsert: %s", counts.first().asDict())
    return merged


def sales_invoice_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the stored lines of every exported invoice with its new lines; returns the sales table."""
    i = Inputs(spark, folder)
    t = _target(spark, folder, target, "sales_invoice_upsert")
    verdicts = sx.validate_files(i.sales_export)
    files.export_csv(sx.rejected_files(verdicts), f"{t.root}/quarantine/sales_files")
    merged = chg.merge_invoices(i.sales, sx.typed_lines(i.sales_export, verdicts))
    files.load_table(merged, t.tables, "invoice_lines")
    return files.read_stored(spark, t.tables, "invoice_lines")


# --- Catalogue and stock changes between listing runs ----------------------


def item_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    return chg.item_catalog_changes(Inputs(spark, folder).item_pages)


def stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    return chg.stock_changes(Inputs(spark, folder).bin_pages)


# --- Sales history, rankings and audits -------------------------------------


def monthly_sales_history(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.monthly_sales_history(i.sales, i.channel_map, cfg)


def vat_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return hist.vat_summary_monthly(Inputs(spark, folder).sales)


def item_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.item_lifecycle(i.sales, i.items)


def item_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.item_price_history(Inputs(spark, folder).sales)


def future_dated_sales(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return hist.future_dated_sales(Inputs(spark, folder).sales, as_of)


def return_rates(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.return_rates(i.sales, i.channel_map, as_of, cfg)


def top_sellers_by_region(spark: SparkSession, folder: str, as_of=None, k: int = 20, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return hist.top_sellers(_core(spark, folder, as_of, cfg).forecast, k, cfg)


def top_customers_by_region(spark: SparkSession, folder: str, as_of=None, k: int = 10, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.top_customers(i.sales, i.channel_map, as_of, k, cfg)


def channel_mix_by_brand(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.channel_mix_by_brand(i.sales, i.channel_map, as_of, cfg)


def abc_classification(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return hist.abc_classification(i.sales, i.channel_map, as_of, cfg)


def unmapped_sales_audit(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return aud.unmapped_sales_audit(i.sales, i.channel_map, cfg)


def uncatalogued_sales(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return aud.uncatalogued_sales(i.sales, i.items, as_of, cfg)


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return aud.duplicate_sales_lines(Inputs(spark, folder).sales)


def invoice_amount_checks(spark: SparkSession, folder: str) -> DataFrame:
    return aud.invoice_amount_checks(Inputs(spark, folder).sales)


def item_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return aud.item_key_collisions(Inputs(spark, folder).items)


def brand_name_conflicts(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return aud.brand_name_conflicts(Inputs(spark, folder).items, cfg)


def dead_stock_report(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return aud.dead_stock(i.sales, i.items, i.bins, i.channel_map, i.warehouse_rules, as_of, cfg)


# --- Sketches ----------------------------------------------------------------


def approx_customer_reach(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return apx.approx_customer_reach(i.sales, i.channel_map, as_of, cfg)


def approx_amount_quantiles(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return apx.approx_amount_quantiles(i.sales, i.channel_map, as_of, cfg)


def approx_heavy_hitters(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return apx.heavy_hitters(i.sales, i.channel_map, as_of, cfg)


def approx_monthly_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return apx.approx_monthly_invoices(Inputs(spark, folder).sales)


# --- Forecast variants and backtests ---------------------------------------


def forecast_backtest(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return bt.forecast_backtest(i.sales, i.channel_map, cfg)


def forecast_accuracy_by_brand(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return bt.forecast_accuracy_by_brand(i.sales, i.channel_map, cfg)


def rolling_forecast_history(spark: SparkSession, folder: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return bt.rolling_forecast_history(i.sales, i.channel_map, cfg=cfg)


def smoothed_forecast(spark: SparkSession, folder: str, as_of=None, alpha: float = 0.3, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return bt.smoothed_forecast(i.sales, i.channel_map, as_of, alpha, cfg=cfg)


def seasonal_forecast(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    i = Inputs(spark, folder)
    return bt.seasonal_forecast(i.sales, i.channel_map, as_of, cfg=cfg)


def forecast_method_choice(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Which of four forecasts suited each item and region best over the past year."""
    i = Inputs(spark, folder)
    return method_choice.forecast_method_choice(i.sales, i.channel_map, as_of, cfg=cfg)


def forecast_trend_gap(spark: SparkSession, folder: str, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    return bt.forecast_trend_gap(_core(spark, folder, as_of, cfg).forecast, cfg)


# --- Streaming: process what has arrived, resume from the checkpoint ---------


def sales_stream_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream export files into the sales table; returns the table."""
    t = _target(spark, folder, target, "sales_stream_ingest").root
    ss.ingest_sales(spark, folder, t)
    return ss.ingested_sales(spark, t)


def stream_monthly_sales(spark: SparkSession, folder: str, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Stream sales lines into the monthly history; returns the history table."""
    t = _target(spark, folder, target, "stream_monthly_sales").root
    ss.maintain_monthly_sales(spark, folder, Inputs(spark, folder).channel_map, t, cfg)
    return ss.monthly_sales_table(spark, t)


def stream_stock_position(spark: SparkSession, folder: str, target: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Stream bin listing pages; returns the stock position over the current runs."""
    t = _target(spark, folder, target, "stream_stock_position").root
    rules = Inputs(spark, folder).warehouse_rules
    sl.maintain_stock_position(spark, folder, rules, t, cfg)
    return sl.streamed_stock_position(spark, t, rules, cfg)


def stream_item_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream item listing pages and upsert completed runs; returns the catalogue."""
    t = _target(spark, folder, target, "stream_item_catalog").root
    catalog = Inputs(spark, folder).items
    sl.maintain_item_catalog(spark, folder, catalog, t)
    return files.read_stored(spark, f"{t}/tables", "item_master") if stored.rows(spark, f"{t}/tables/item_master.parquet") else catalog
