"""Relational sinks: loading a table over JDBC with the table-load semantics.

``overwrite`` replaces the table (truncating it when the target keeps its
definition), ``append`` adds rows, ``errorifexists`` refuses an existing
table.  Rows are written by every task in batches, not through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .files import LoadReport


def _count(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> int:
    reader = df.sparkSession.read.format("jdbc").option("url", url)
    for key, value in properties.items():
        reader = reader.option(key, value)
    try:
        return reader.option("query", f"SELECT COUNT(*) AS n FROM {table}").load().first()[0]
    except Exception:
        # A table that does not exist yet counts as empty.
        return 0


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batchsize: int = 10_000,
    truncate: bool = True,
    properties: dict[str, str] | None = None,
) -> LoadReport:
    """Load ``df`` into ``table``, reporting the rows held before and the rows written."""
    props = dict(properties or {})
    before = _count(df, url, table, props)
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .option("truncate", str(truncate).lower())
    )
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.save()
    after = _count(df, url, table, props)
    return LoadReport(table, before, after - before if mode == "append" else after)
