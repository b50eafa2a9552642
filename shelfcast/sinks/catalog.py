"""Named tables in Spark's catalog, replaced in one step.

A name is a view over the table of its latest load.  A load writes a table of its own and then
points the view to it, so a query sees the old or the new rows, never a mix, and one that began
earlier goes on with the old ones.  Earlier tables stay until someone drops them;
``earlier_loads`` lists them.

Tables with at most a few rows per item are bucketed by item code: joins and sums by item then
read them without a shuffle.  Sales lines are not, because a bucket is read by one task and one
item can hold a tenth of all lines; their partial sums are shuffled instead.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import exact_sum, zero_if_null
from .files import LoadReport

log = logging.getLogger("shelfcast")


def load_named(df: DataFrame, name: str, database: str = "default", bucket_by: str | None = None, buckets: int | None = None) -> LoadReport:
    """Replace the named table by ``df`` and report its rows before and the rows loaded.

    ``df`` may read the table itself.  ``buckets`` defaults to the session's shuffle partitions;
    tables that are joined need the same number.
    """
    spark, view = df.sparkSession, f"`{database}`.`{name}`"
    before = spark.table(view).count() if spark.catalog.tableExists(view) else 0
    table = f"`{database}`.`{name}_load_{uuid.uuid4().hex}`"
    writer = df.write.format("parquet")
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # One file per bucket instead of one per bucket and task.
        writer = df.repartition(n, bucket_by).write.format("parquet").bucketBy(n, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    report = LoadReport(name, before, spark.table(table).count())
    log.info("loaded %s: %d rows before, %d rows loaded", name, before, report.rows_loaded)
    return report


def earlier_loads(spark: SparkSession, name: str, database: str = "default") -> list[str]:
    """Tables of earlier or stopped loads of a name, which its view doesn't read."""
    used = spark.sql(f"SHOW CREATE TABLE `{database}`.`{name}`").first()[0]
    return sorted(t.name for t in spark.catalog.listTables(database, f"{name}_load_*") if t.name not in used)


def item_overview(spark: SparkSession, database: str = "default") -> DataFrame:
    """Catalogue entry, stock and sales of every item code in the named tables ``items``,
    ``stock`` and ``sales``; counts and sums are 0 where a table doesn't list the code."""
    read = lambda name: spark.table(f"`{database}`.`{name}`").where("item_code IS NOT NULL")
    total = lambda c: zero_if_null(exact_sum(c))
    items = read("items").select("item_code", F.lit(True).alias("_listed"), "item_name", "brand")
    stock = read("stock").groupBy("item_code").agg(F.count("*").alias("bin_count"), total("actual_qty").alias("on_hand_qty"))
    sales = read("sales").groupBy("item_code").agg(F.count("*").alias("line_count"), total("stock_qty").alias("sold_qty"), total("amount").alias("sold_amount"))
    both = items.join(stock, "item_code", "full").join(sales, "item_code", "full")
    counts, sums = ("bin_count", "line_count"), ("on_hand_qty", "sold_qty", "sold_amount")
    filled = {**{c: F.coalesce(c, F.lit(0).cast("long")) for c in counts}, **{c: zero_if_null(c) for c in sums}}
    return both.select(
        "item_code", F.col("_listed").isNotNull().alias("in_catalogue"), "item_name", "brand",
        *[filled[c].alias(c) for c in ("bin_count", "on_hand_qty", "line_count", "sold_qty", "sold_amount")],
    )
