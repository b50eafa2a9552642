"""Ranks and running sums over a total order, without one task per group.

A window ``partitionBy(region).orderBy(value)`` sends every item of a region
to one task.  Instead the rows are range-partitioned on the order, numbered
inside each range partition, and shifted by the row counts (and sums) of the
partitions before them, which form a table of one row per partition.  The
numbered rows are checkpointed so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rules import guarded_broadcast


def ordered_rank(
    df: DataFrame,
    order: list[Column],
    by: tuple[str, ...] = (),
    running: Column | None = None,
    rank_col: str = "rank",
    running_col: str = "running",
    partitions: int | None = None,
    broadcast_limit: int = 200_000,
) -> DataFrame:
    """Add a 1-based ``rank_col`` (row number in ``order`` within ``by``) and,
    if ``running`` is given, its cumulative sum up to and including the row.

    ``order`` must be a total order (include a unique tie-break), or the rank
    of tied rows is arbitrary.  The input is stored once (checkpoint), so the
    plan that produces it runs once.
    """
    spark = df.sparkSession
    base = df.checkpoint()
    by_cols = [F.col(b) for b in by]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    ranged = base.repartitionByRange(n, *sort_keys).withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", *by_cols).orderBy(*order)
    local = ranged.withColumn("_local_n", F.row_number().over(local_w))
    if running is not None:
        frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_s", F.sum(running).over(frame))
    local = local.checkpoint()

    aggs = [F.count(F.lit(1)).alias("_n")]
    if running is not None:
        aggs.append(F.sum(running).alias("_s"))
    totals = local.groupBy("_part", *by).agg(*aggs)
    before = Window.partitionBy(*by_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    if running is not None:
        offs.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"))
    offsets = totals.select("_part", *by, *offs)

    joined = local.join(guarded_broadcast(offsets, broadcast_limit), ["_part", *by])
    out = joined.withColumn(rank_col, (F.col("_off_n") + F.col("_local_n")).cast("bigint"))
    if running is not None:
        out = out.withColumn(running_col, F.col("_off_s") + F.col("_local_s"))
    return out.drop("_part", "_local_n", "_local_s", "_off_n", "_off_s")


def top_k(df: DataFrame, by: tuple[str, ...], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)
