"""Writing results: table loads, CSV reports, keyed snapshots and the marker.

Everything is written with Spark's file committer into folders under a root
the caller names (shared storage on a cluster).  Tables are switched as a whole
(``shelfcast.stored``); a rerun overwrites the folders of reports and snapshots,
so an interrupted write is repaired by running again, never appended to.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import stored

WORK_DIR_KEY = "shelfcast.work.dir"
log = logging.getLogger("shelfcast")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``shelfcast.work.dir``, else a
    ``shelfcast`` folder inside the cluster's ``spark.checkpoint.dir``."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/shelfcast"
    raise RuntimeError(f"set {WORK_DIR_KEY} or spark.checkpoint.dir to a shared folder for job outputs")


def job_root(spark: SparkSession, source_folder: str) -> str:
    """Output folder of jobs reading ``source_folder``: one per source, under the work root."""
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", source_folder.strip("/")) or "root"
    return f"{work_root(spark)}/{slug}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS file exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


RUN_TAG = "_RUN"


def write_run_tag(spark: SparkSession, path: str, tag: str) -> None:
    """Mark a finished output folder with the run that wrote it.

    The tag lives inside the folder, so any later overwrite of the output by
    another run removes it."""
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/{RUN_TAG}")
    out = fs.create(p, True)
    out.write(bytearray(tag.encode("utf-8")))
    out.close()


def has_run_tag(spark: SparkSession, path: str, tag: str) -> bool:
    """True when ``path`` is a committed output written by the run ``tag``."""
    if not committed(spark, path):
        return False
    fs, p = _fs_path(spark, f"{path.rstrip('/')}/{RUN_TAG}")
    if not fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() == tag
    finally:
        reader.close()


def input_fingerprint(spark: SparkSession, frames: list[DataFrame], extra: str) -> str:
    """A digest of the files behind ``frames`` (path, length, modification
    time) and of ``extra`` (the run's parameters): equal digests mean the same
    inputs and parameters."""
    import hashlib

    entries = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            fs, p = _fs_path(spark, f)
            st = fs.getFileStatus(p)
            entries.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join([extra, *entries]).encode("utf-8")).hexdigest()


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class LoadReport:
    table: str
    rows_before: int
    rows_loaded: int


def load_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite", step: tuple[str, str] | None = None) -> LoadReport:
    """Store ``df`` as table ``name``: ``overwrite`` replaces it, ``append`` adds to it,
    ``errorifexists`` fails when it exists.  Reports the rows held before and the rows written.

    Readers see the old or the new table, never a mix, and a load that stops leaves the old one
    (see ``shelfcast.stored``, also for ``step``).  ``df`` may read the table it replaces.
    """
    report = LoadReport(name, *stored.load(df, table_location(folder, name), mode, step))
    log.info("loaded %s (%s): %d rows before, %d rows loaded", name, mode, report.rows_before, report.rows_loaded)
    return report


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stored.read(spark, table_location(folder, name))


def export_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Overwrite a CSV folder with a header row; with ``order``, part files
    follow the order (part-00000 first), written by range-partitioned tasks."""
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def dated_path(root: str, report: str, run_date: date | datetime) -> str:
    day = run_date.date() if isinstance(run_date, datetime) else run_date
    return f"{root.rstrip('/')}/{report}/run_date={day.isoformat()}"


def export_dated_csv(df: DataFrame, root: str, report: str, run_date, order: list[Column] | None = None) -> str:
    """One CSV folder per report and run date; a rerun the same day overwrites it."""
    path = dated_path(root, report, run_date)
    export_csv(df, path, order)
    return path


def publish_snapshot(df: DataFrame, path: str, key: str, order: Column | str | None = None) -> int:
    """Replace a whole keyed collection with one JSON document per key.

    When several rows share a key, the one greatest in ``order`` wins (last
    write wins).  Keys absent now disappear, because the folder is replaced.
    """
    docs = df
    if order is not None:
        o = F.col(order) if isinstance(order, str) else order
        fields = [c for c in df.columns if c != key]
        docs = df.groupBy(key).agg(F.max_by(F.struct(*fields), o).alias("_doc")).select(key, "_doc.*")
    docs = docs.withColumnRenamed(key, "_key") if key != "_key" else docs
    docs.write.mode("overwrite").json(path)
    return docs.sparkSession.read.json(path).count() if committed(docs.sparkSession, path) else 0


def publish_changes(changes: DataFrame, path: str, run_date: datetime) -> None:
    """Write the changed documents of a collection as JSON, one folder per run; a rerun replaces it.

    A store applies them by writing the ``new`` and ``changed`` documents and removing ``deleted`` keys.
    """
    changes.write.mode("overwrite").json(f"{path}/run={run_date:%Y-%m-%dT%H%M%S}")


def publish_marker(spark: SparkSession, path: str, at: datetime, collections: list[str]) -> None:
    """Record the refresh time; written after every snapshot of the run is complete."""
    row = {"last_updated": at.isoformat(timespec="seconds"), "collections": collections}
    spark.createDataFrame([(json.dumps(row),)], "value STRING").write.mode("overwrite").text(path)
