"""Session settings for running the jobs on large tables.

Only settings that can change at runtime are applied; executor sizes and
``spark.checkpoint.dir`` belong to the cluster's launch configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from real stage sizes,
# splits skewed shuffle partitions, and merges tiny ones.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the runtime settings; ``shuffle_partitions`` sizes the initial
    shuffle (adaptive execution merges partitions that turn out small)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
