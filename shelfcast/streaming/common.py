"""Stream sources and the micro-batch runner shared by the streaming jobs.

Each job is a Structured Streaming query whose ``foreachBatch`` writes only
folders named after the batch id (or recomputes whole partitions from such
folders).  A batch replayed after a stop therefore overwrites what its first
attempt wrote, and the checkpoint's offset log makes the restart resume where
the stop happened: no line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import TABLES, schema_of, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, folder: str, logical: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of arriving Parquet files.

    A table stored as a folder streams the files added to it; a table stored as
    one file streams that file from its parent folder.
    """
    path = table_path(folder, logical)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    stem = TABLES[logical][0]
    return reader.option("pathGlobFilter", f"{stem}.parquet").parquet(folder)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handle`` on every micro-batch with durable progress in ``checkpoint``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the caller manages it.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def schema_columns(logical: str) -> list[str]:
    return schema_of(logical).fieldNames()
