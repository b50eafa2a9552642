"""Stored tables: names, schemas and a reader that conforms them.

Every table lives at ``<folder>/<name>.parquet``: a file, a folder of part
files as Spark writes it, or a table that ``shelfcast.stored`` keeps.  Reading is lazy: the reports select the few
columns they need, and Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from .. import stored

ITEMS_SCHEMA = "item_code STRING, item_name STRING, brand STRING"
BINS_SCHEMA = (
    "item_code STRING, warehouse STRING, actual_qty DOUBLE, reserved_qty DOUBLE, "
    "valuation_rate DOUBLE, stock_value DOUBLE"
)
SALES_SCHEMA = (
    "item_code STRING, invoice STRING, posting_date DATE, customer_group STRING, customer STRING, "
    "mode_of_payment STRING, company STRING, stock_qty DOUBLE, rate DOUBLE, amount DOUBLE, "
    "vat_5_rate DOUBLE, vat_5_amount DOUBLE, total_tax DOUBLE, total_other_charges DOUBLE, total DOUBLE"
)
CHANNEL_MAP_SCHEMA = "region STRING, company STRING, channel STRING, customer_group STRING"
WAREHOUSE_RULES_SCHEMA = "region STRING, mode STRING, pattern STRING, is_prefix BOOLEAN"
PAGES_SCHEMA = (
    "fetch_id BIGINT, item_group STRING, page_offset BIGINT, fetched_at TIMESTAMP, "
    "status_code INT, body STRING"
)
SALES_EXPORT_SCHEMA = "file_name STRING, line_no BIGINT, line BINARY"

# Logical table -> stored name and schema.
TABLES = {
    "items": ("item_master", ITEMS_SCHEMA),
    "bins": ("bins", BINS_SCHEMA),
    "sales": ("invoice_lines", SALES_SCHEMA),
    "channel_map": ("channel_map", CHANNEL_MAP_SCHEMA),
    "warehouse_rules": ("warehouse_rules", WAREHOUSE_RULES_SCHEMA),
    "item_pages": ("item_pages", PAGES_SCHEMA),
    "bin_pages": ("bin_pages", PAGES_SCHEMA),
    "sales_export": ("sales_export", SALES_EXPORT_SCHEMA),
}


def schema_of(logical: str) -> StructType:
    return StructType.fromDDL(TABLES[logical][1])


def table_path(folder: str, logical: str) -> str:
    return f"{folder.rstrip('/')}/{TABLES[logical][0]}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast, and read NaN as NULL.

    A NaN quantity would pass ``> 0`` in Spark and round up to 0, so missing
    values are NULL everywhere downstream.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the source arrives in fewer
    splits than that (a small file is one split), ahead of heavy per-row work
    such as CSV or JSON parsing.  Large sources already arrive in many splits
    and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, logical: str) -> DataFrame:
    """Read one stored table by its logical name ('items', 'bins', 'sales', ...)."""
    schema = schema_of(logical)
    if logical in ("item_pages", "bin_pages"):
        # Keep the stored timestamp type; only order and name the columns.
        return stored.read(spark, table_path(folder, logical)).select(*schema.fieldNames())
    return conform(stored.read(spark, table_path(folder, logical)), schema)


class Inputs:
    """Lazily read tables of one folder, by logical name (``inputs.sales``)."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(overrides or {})

    def __getattr__(self, logical: str) -> DataFrame:
        if logical.startswith("_") or logical not in TABLES:
            raise AttributeError(logical)
        if logical not in self._frames:
            self._frames[logical] = read_table(self.spark, self.folder, logical)
        return self._frames[logical]

    def with_tables(self, **frames: DataFrame) -> "Inputs":
        """A copy whose named tables are replaced, e.g. by freshly loaded ones."""
        merged = dict(self._frames)
        merged.update(frames)
        return Inputs(self.spark, self.folder, merged)
