"""Relational sources: tables read over JDBC in parallel ranges.

A numeric or date column splits the read into ``num_partitions`` range
queries, so a large table is fetched by many tasks instead of one cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import conform, schema_of


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    logical: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 64,
    fetchsize: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (a name or a ``(SELECT ...) t`` subquery); with
    ``logical`` ('items', 'bins', 'sales', ...) the columns are conformed to
    that table's schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return conform(df, schema_of(logical)) if logical else df
