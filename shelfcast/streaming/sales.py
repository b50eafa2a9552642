"""Streaming sales: file ingestion and an always-current monthly history.

``ingest_sales`` validates each arriving export file as a whole and appends
the lines of accepted files to the sales table, beside the lines it holds.

``maintain_monthly_sales`` keeps the monthly history current as lines arrive
in any order: a late or back-dated line updates its own month, and a batch
replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import stored
from ..config import DEFAULT_CONFIG, Config
from ..functions.exprs import exact, month_start, unscale
from ..operators.history import region_lines
from ..sinks import files
from ..sources import sales_export as sx
from ..sources.tables import schema_of
from .common import run_batches, schema_columns, stream_table


def ingest_sales(spark: SparkSession, source_folder: str, target: str, available_now: bool = True, max_files_per_trigger=None):
    """Append lines of accepted export files to ``<target>/tables/invoice_lines.parquet``.

    A batch's lines enter the table in one step that the table remembers, so a replayed
    batch adds nothing, no line is lost and earlier lines of the table stay.
    Rejected files go whole to ``<target>/quarantine/sales_files`` with the reason.
    Returns the streaming query (finished when ``available_now``).
    """
    quarantine = f"{target}/quarantine/sales_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts = sx.validate_files(batch).cache()
        files.load_table(sx.typed_lines(batch, verdicts), f"{target}/tables", "invoice_lines", "append", ("sales_ingest", str(batch_id)))
        rejected = sx.rejected_files(verdicts).withColumn("batch_id", F.lit(batch_id))
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine)
        verdicts.unpersist()

    stream = stream_table(spark, source_folder, "sales_export", max_files_per_trigger)
    return run_batches(stream, handle, f"{target}/_checkpoints/sales_ingest", available_now, "sales_ingest")


def ingested_sales(spark: SparkSession, target: str) -> DataFrame:
    """The sales table written by ``ingest_sales``, in the sales table's columns
    (empty until a file has been accepted)."""
    path = f"{target}/tables/invoice_lines.parquet"
    if not stored.exists(spark, path):
        return spark.createDataFrame([], schema_of("sales"))
    return stored.read(spark, path).select(*schema_columns("sales"))


KEYS = ("item_code", "region", "channel", "month")


def _keyed_lines(batch: DataFrame, channel_map: DataFrame, cfg: Config) -> DataFrame:
    lines = batch.select("item_code", "invoice", "posting_date", "company", "customer_group", "stock_qty", "amount")
    rl = region_lines(lines.where(F.col("item_code").isNotNull()), channel_map, cfg)
    return rl.select(
        "item_code",
        "region",
        F.coalesce(F.col("channel"), F.lit("unmapped")).alias("channel"),
        month_start("posting_date").alias("month"),
        "invoice",
        "stock_qty",
        "amount",
    )


def maintain_monthly_sales(
    spark: SparkSession, source_folder: str, channel_map: DataFrame, target: str, cfg: Config = DEFAULT_CONFIG,
    available_now: bool = True, max_files_per_trigger=None,
):
    """Keep ``<target>/tables/monthly_sales.parquet`` equal to the monthly
    history of every line streamed so far.

    State is kept by month: exact sums per key, and the distinct (key, invoice) pairs.  A batch
    rewrites only the months it touches, each table in one step that it remembers.  Wherever a
    batch stops, its replay finds the sums either without or with its lines; pairs are a set, to
    which a replay adds nothing.  The state does not grow with the number of batches.
    """
    pairs_path, sums_path = f"{target}/_state/pairs", f"{target}/_state/sums"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = _keyed_lines(batch, channel_map, cfg).cache()
        months = [r["month"] for r in keyed.select("month").distinct().collect()]
        if months:
            step, touched = ("monthly_sales", str(batch_id)), F.col("month").isin(*months)

            def with_stored(new: DataFrame, path: str) -> DataFrame:
                return stored.read(spark, path).where(touched).select(*new.columns).unionByName(new) if stored.exists(spark, path) else new

            stored.load(with_stored(keyed.select(*KEYS, "invoice"), pairs_path).distinct(), pairs_path, step=step, by="month")
            sums = keyed.select(*KEYS, exact("stock_qty").alias("units"), exact("amount").alias("net_amount"), F.lit(1).cast("long").alias("line_count"))
            totals = [F.sum(c).alias(c) for c in ("units", "net_amount", "line_count")]
            sums = with_stored(sums.groupBy(*KEYS).agg(*totals), sums_path).groupBy(*KEYS).agg(*totals)
            stored.load(sums, sums_path, step=step, by="month")
            # The published table is rebuilt for every touched month from the state.
            invoices = stored.read(spark, pairs_path).where(touched).groupBy(*KEYS).agg(F.count("invoice").alias("invoice_count"))
            rows = stored.read(spark, sums_path).where(touched).join(invoices, list(KEYS), "left").select(
                *KEYS,
                unscale(F.col("units")).alias("units"),
                unscale(F.col("net_amount")).alias("net_amount"),
                "line_count",
                F.coalesce(F.col("invoice_count"), F.lit(0)).alias("invoice_count"),
            )
            stored.load(rows, f"{target}/tables/monthly_sales.parquet", step=step, by="month")
        keyed.unpersist()

    stream = stream_table(spark, source_folder, "sales", max_files_per_trigger)
    return run_batches(stream, handle, f"{target}/_checkpoints/monthly_sales", available_now, "monthly_sales")


def monthly_sales_table(spark: SparkSession, target: str) -> DataFrame:
    return stored.read(spark, f"{target}/tables/monthly_sales.parquet").select(
        "item_code", "region", "channel", "month", "units", "net_amount", "line_count", "invoice_count"
    )
