"""Refresh and publish jobs: reload tables from raw sources, write every report.

Layout under a target folder::

    tables/<name>.parquet             stored tables and report tables
    reports/<name>/run_date=<day>/    dated CSV reports (a rerun that day overwrites)
    exports/<name>/                   raw CSV extracts (item list, bins, cleaned sales)
    quarantine/sales_files/           rejected export files with the reason
    snapshots/skus, snapshots/brands  published keyed collections
    snapshots/_meta                   marker with the refresh time, written last

Every write overwrites its own folder, so running a job again after it
stopped part-way leaves each output exactly as one uninterrupted run would.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__, stored
from ..config import DEFAULT_CONFIG, Config
from ..functions.dates import parse_as_of
from ..functions.exprs import doc_key
from ..operators import forecast as fcst
from ..operators import inventory as inv
from ..operators import reports as rep
from ..sinks import files
from ..sources import pages as pg
from ..sources import sales_export as sx
from ..sources.tables import Inputs, conform, schema_of


class IncompleteRunError(RuntimeError):
    """A page table holds an item group without a complete listing run."""


class NoAcceptedFilesError(RuntimeError):
    """No exported sales file passed validation; the sales table is left as it is."""


@dataclass(frozen=True)
class Target:
    root: str

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def scratch(self) -> str:
        return f"{self.root}/_work"


def check_complete(pages: DataFrame, record, what: str) -> DataFrame:
    """Parsed pages, after failing if any item group lacks a complete run."""
    parsed = pg.parsed_pages(pages, record)
    missing = pg.incomplete_groups(pg.page_runs(parsed))
    groups = sorted(str(r["item_group"]) for r in missing.collect())
    if groups:
        raise IncompleteRunError(f"{what}: item groups without a complete run: {', '.join(groups)}")
    return parsed


def scanned_items(item_pages: DataFrame) -> DataFrame:
    parsed = check_complete(item_pages, pg.ITEM_RECORD, "item_pages")
    latest = pg.ranked_complete_runs(pg.page_runs(parsed)).where(F.col("run_rank") == 1)
    return conform(pg.run_records(parsed, latest), schema_of("items"))


def scanned_bins(bin_pages: DataFrame) -> DataFrame:
    parsed = check_complete(bin_pages, pg.BIN_RECORD, "bin_pages")
    latest = pg.ranked_complete_runs(pg.page_runs(parsed)).where(F.col("run_rank") == 1)
    return conform(pg.run_records(parsed, latest), schema_of("bins"))


def refresh_items(spark: SparkSession, item_pages: DataFrame, target: Target) -> tuple[DataFrame, files.LoadReport]:
    """Replace the item catalogue with the latest complete run of every group.

    Fails, leaving the catalogue untouched, when any group has no complete run.
    """
    items = scanned_items(item_pages)
    report = files.load_table(items, target.tables, "item_master")
    table = files.read_stored(spark, target.tables, "item_master")
    files.export_csv(table, f"{target.exports}/item_list")
    return table, report


def refresh_bins(spark: SparkSession, bin_pages: DataFrame, target: Target) -> tuple[DataFrame, files.LoadReport]:
    """Replace the stock bins with the latest complete run of every group."""
    bins = scanned_bins(bin_pages)
    report = files.load_table(bins, target.tables, "bins")
    table = files.read_stored(spark, target.tables, "bins")
    files.export_csv(table, f"{target.exports}/bins")
    return table, report


def refresh_stock(
    spark: SparkSession, bin_pages: DataFrame, rules: DataFrame, target: Target, run_date, cfg: Config = DEFAULT_CONFIG
) -> tuple[DataFrame, files.LoadReport]:
    """Reload bins, then write the stock position and its dated CSV."""
    bins, report = refresh_bins(spark, bin_pages, target)
    position = inv.stock_position(bins, rules, cfg)
    files.export_dated_csv(position, target.reports, "stock_position", run_date, [F.col("item_code")])
    return position, report


def import_sales(
    spark: SparkSession, export: DataFrame, target: Target, mode: str = "overwrite", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, files.LoadReport]:
    """Validate exported files, quarantine rejected ones and load the lines of
    accepted files into the sales table (``overwrite`` replaces it, ``append``
    adds, ``errorifexists`` refuses an existing table), after the columns named in ``keep``."""
    verdicts = sx.validate_files(export).checkpoint()
    files.export_csv(sx.rejected_files(verdicts), f"{target.root}/quarantine/sales_files")
    if verdicts.where(F.col("status") == "ok").limit(1).count() == 0:
        raise NoAcceptedFilesError("no exported sales file was accepted; the sales table is unchanged")
    lines = sx.typed_lines(export, verdicts, keep=keep)
    report = files.load_table(lines, target.tables, "invoice_lines", mode)
    table = files.read_stored(spark, target.tables, "invoice_lines")
    # The cleaned CSV holds this import's lines, not the whole table.
    files.export_csv(table if mode == "overwrite" else lines, f"{target.exports}/sales_clean")
    return table, report


FULL_CYCLE_OUTPUTS = (
    "item_details",
    "stock_position",
    "demand_report_uae",
    "demand_report_qat",
    "combined_forecast_report",
    "danger_zone_report",
    "purchase_plan_publish",
    "brand_rollup",
    "item_master",
    "bins",
)


def full_cycle(
    spark: SparkSession,
    source: Inputs,
    target: Target,
    as_of=None,
    publish: bool = False,
    cfg: Config = DEFAULT_CONFIG,
    on_output: Callable[[str, int], None] | None = None,
    clock: Callable[[], datetime] = datetime.now,
    resume: bool = True,
    parallel: int = 4,
) -> DataFrame:
    """Reload items and bins from the listing pages, then write every report.

    Sales are read as they are.  If any item group lacks a complete run in
    either page table, nothing is written and the job fails.  Each output is
    overwritten whole and then tagged with a digest of the inputs and
    parameters; rerunning after a stop reuses outputs that carry this run's
    tag and rewrites the rest, so every output ends as one uninterrupted run
    would leave it (``resume=False`` rewrites everything).  The snapshot
    marker is written only after all snapshots of the run succeeded.
    Returns (output, row_count) rows.
    """
    as_of = parse_as_of(as_of)
    counts: dict[str, int] = {}
    inputs = [source.item_pages, source.bin_pages, source.sales, source.channel_map, source.warehouse_rules]
    params = f"{__version__}|{as_of.isoformat()}|{cfg!r}"
    run = files.input_fingerprint(spark, inputs, params) if resume else None

    def done(name: str, n: int) -> None:
        counts[name] = n
        if on_output is not None:
            on_output(name, n)

    def loaded(folder: str, name: str) -> bool:
        """The table was already written by an attempt of this same run."""
        now = stored.current(spark, files.table_location(folder, name)) if run is not None else None
        return now is not None and now.is_from("full_cycle", run)

    def rows(name: str) -> int:
        return stored.rows(spark, files.table_location(target.tables, name))

    def load(folder: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        if not loaded(folder, name):
            files.load_table(make(), folder, name, step=("full_cycle", run) if run else None)
        return files.read_stored(spark, folder, name)

    # Validate both page tables before anything is replaced.
    reloaded = loaded(target.tables, "item_master") and loaded(target.tables, "bins")
    if not reloaded:
        items_new = scanned_items(source.item_pages)
        bins_new = scanned_bins(source.bin_pages)
    items = load(target.tables, "item_master", lambda: items_new)
    done("item_master", rows("item_master"))
    bins = load(target.tables, "bins", lambda: bins_new)
    done("bins", rows("bins"))

    def write(name: str, make: Callable[[], DataFrame], order) -> DataFrame:
        csv_path = files.dated_path(target.reports, name, as_of)
        table = load(target.tables, name, make)
        if run is None or not files.has_run_tag(spark, csv_path, run):
            files.export_dated_csv(table, target.reports, name, as_of, order)
            if run is not None:
                files.write_run_tag(spark, csv_path, run)
        done(name, rows(name))
        return table

    by_code = [F.col("item_code")]
    details = write("item_details", lambda: inv.item_details(items, bins), by_code)
    position = write("stock_position", lambda: inv.stock_position(bins, source.warehouse_rules, cfg), by_code)
    # The forecast feeds six reports: store it once so sales are scanned once.
    fc = load(target.scratch, "region_forecast", lambda: fcst.region_forecast(source.sales, source.channel_map, as_of, cfg))

    # The reports below read only the stored item-grain tables and do not
    # depend on each other, so their jobs are submitted side by side.
    reports = [
        (f"demand_report_{r}", lambda r=r: rep.demand_report(fc, position, details, r, cfg), rep.demand_report_order(r, cfg))
        for r in cfg.regions
    ]
    reports += [
        ("combined_forecast_report", lambda: rep.combined_forecast(fc, position, details, cfg), by_code),
        ("danger_zone_report", lambda: rep.danger_zone(fc, position, details, cfg), by_code),
        ("purchase_plan_publish", lambda: rep.purchase_plan(fc, position, details, cfg), by_code),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = {name: pool.submit(write, name, make, order) for name, make, order in reports}
        plan = written["purchase_plan_publish"].result()
        brands = write("brand_rollup", lambda: rep.brand_rollup(plan, cfg), [F.col("rank_by_value")])
        for future in written.values():
            future.result()

    if publish:
        publish_plan(spark, plan, brands, target, clock(), cfg)

    rows = [(name, int(counts[name])) for name in FULL_CYCLE_OUTPUTS if name in counts]
    return spark.createDataFrame(rows, "output STRING, row_count BIGINT")


def write_plan(
    spark: SparkSession, plan: DataFrame, target: Target, as_of, publish: bool, clock: Callable[[], datetime] = datetime.now,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the dated CSVs of the plan (by item code) and of its brand roll-up
    (by rank); with ``publish`` also replace both snapshots, each followed by the marker."""
    as_of = parse_as_of(as_of)
    plan = plan.checkpoint()
    files.export_dated_csv(plan, target.reports, "purchase_plan_publish", as_of, [F.col("item_code")])
    brands = rep.brand_rollup(plan, cfg).checkpoint()
    files.export_dated_csv(brands, target.reports, "brand_rollup", as_of, [F.col("rank_by_value")])
    if publish:
        publish_skus(rep.sku_snapshot(plan, cfg), target)
        files.publish_marker(spark, f"{target.snapshots}/_meta", clock(), ["skus"])
        publish_brands(brands, target)
        files.publish_marker(spark, f"{target.snapshots}/_meta", clock(), ["skus", "brands"])
    return plan


def publish_skus(skus: DataFrame, target: Target) -> None:
    """Replace the SKU collection."""
    files.publish_snapshot(skus, f"{target.snapshots}/skus", "doc_key")


def brand_documents(brands: DataFrame) -> DataFrame:
    """One document per brand key; of codes that share one, the greatest wins."""
    fields = F.struct(*brands.columns)
    return brands.groupBy(doc_key("brand_code").alias("doc_key")).agg(F.max_by(fields, "brand_code").alias("_b")).select("doc_key", "_b.*")


def publish_brands(brands: DataFrame, target: Target) -> None:
    """Replace the brand collection."""
    files.publish_snapshot(brand_documents(brands), f"{target.snapshots}/brands", "doc_key")


def publish_plan(spark: SparkSession, plan: DataFrame, brands: DataFrame, target: Target, at: datetime, cfg: Config) -> None:
    """Replace the SKU and brand collections, then write the marker."""
    publish_skus(rep.sku_snapshot(plan, cfg), target)
    publish_brands(brands, target)
    files.publish_marker(spark, f"{target.snapshots}/_meta", at, ["skus", "brands"])
