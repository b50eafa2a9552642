"""Stored tables that are replaced, extended or partly rewritten in one step.

A table's folder keeps every load in a folder of its own below ``_versions`` and, beside them,
numbered pointer files.  A pointer lists the folders that make up the table::

    <table>/_versions/load-3f2a.../part-*.parquet
    <table>/_versions/000000007.json      {"parts": {"_versions/load-3f2a...": 1200}, ...}

Readers follow the newest pointer.  A load writes its rows first and its pointer last, by a rename,
so that readers see the table before or after it and never a mix, wherever a load stops.  Folders
that no pointer names are left by stopped loads and do no harm.  Plain Parquet files of a table
that has no pointer yet are taken over as its first part.

Loads never delete anything: queries that began earlier go on reading, and ``spark.read.parquet``
with the paths of an old pointer shows the table as it was.  ``unused_parts`` lists what the newest
pointer no longer needs, for a clean-up job to remove when no query uses it any more.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_versions"


@dataclass(frozen=True)
class Version:
    """One state of a table: its parts (path below the table's folder, rows), the last step of
    every job that loaded it by steps, and the job of the last load."""

    number: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    steps: dict[str, str] = field(default_factory=dict)
    job: str | None = None

    @property
    def rows(self) -> int:
        return sum(self.parts.values())

    def is_from(self, job: str, step: str) -> bool:
        """Whether this step of the job was the table's last load."""
        return self.job == job and self.steps[job] == step


class ConcurrentLoadError(RuntimeError):
    """Another load of the same table finished first; this one changed nothing."""


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist or is a file."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) and fs.getFileStatus(p).isDirectory() else []


def _pointers(spark: SparkSession, table: str) -> list[str]:
    return sorted(n for n in _names(spark, f"{table}/{LOG}") if n.endswith(".json") and n[:-5].isdigit())


def current(spark: SparkSession, table: str) -> Version | None:
    """What the table's newest pointer says; None for a table without one."""
    found = _pointers(spark, table)
    if not found:
        return None
    fs, p = _fs(spark, f"{table}/{LOG}/{found[-1]}")
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(int(found[-1][:-5]), **json.loads(text))


def _has_plain_files(spark: SparkSession, table: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in _names(spark, table))


def _state(spark: SparkSession, table: str) -> Version:
    """The table's state before a load, with plain files counted as its first part."""
    now = current(spark, table)
    if now is None and _has_plain_files(spark, table):
        return Version(parts={"": spark.read.parquet(table).count()})
    return now or Version()


def exists(spark: SparkSession, table: str) -> bool:
    """Whether the table has ever been loaded, be it with no rows."""
    fs, p = _fs(spark, table)
    return bool(_pointers(spark, table)) or _has_plain_files(spark, table) or bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table as its newest pointer has it, or its plain Parquet files."""
    now = current(spark, table)
    return spark.read.parquet(*([f"{table}/{part}".rstrip("/") for part in now.parts] if now else [table]))


def rows(spark: SparkSession, table: str) -> int:
    """The number of rows, taken from the pointer where there is one; 0 for a table not yet loaded."""
    now = current(spark, table)
    if now is None and not exists(spark, table):
        return 0
    return spark.read.parquet(table).count() if now is None else now.rows


def _point(spark: SparkSession, table: str, version: Version) -> None:
    """Make ``version`` the table's state, unless another load took its number."""
    fs, draft = _fs(spark, f"{table}/{LOG}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps({"parts": version.parts, "steps": version.steps, "job": version.job}).encode()))
    out.close()
    _, pointer = _fs(spark, f"{table}/{LOG}/{version.number:09d}.json")
    if fs.exists(pointer) or not fs.rename(draft, pointer):
        fs.delete(draft, False)
        raise ConcurrentLoadError(f"{table} was changed by another load")


def _write(df: DataFrame, table: str, by: str | None) -> dict[str, int]:
    """Store the rows in a new folder, or in one for each value of ``by``; returns the parts."""
    spark, part = df.sparkSession, f"{LOG}/load-{uuid.uuid4().hex}"
    if by is None:
        df.write.parquet(f"{table}/{part}")
        return {part: spark.read.parquet(f"{table}/{part}").count()}
    df.withColumn("_slice", F.col(by).cast("string")).write.partitionBy("_slice").parquet(f"{table}/{part}")
    slices = [n for n in _names(spark, f"{table}/{part}") if n.startswith("_slice=")]
    return {f"{part}/{n}": spark.read.parquet(f"{table}/{part}/{n}").count() for n in slices}


def load(df: DataFrame, table: str, mode: str = "overwrite", step: tuple[str, str] | None = None, by: str | None = None) -> tuple[int, int]:
    """Store ``df`` in the table and return the rows held before and the rows written.

    ``overwrite`` replaces the table, ``append`` adds to it, ``errorifexists`` wants it not to
    exist.  With ``by``, only the parts for values that ``df`` holds in that column are replaced;
    use it for columns with few values, such as months, and in all loads of the table.

    ``step`` names a job and its step.  A restarted job may repeat its last step: rows that this
    step added before are not added again, whatever other jobs loaded since, and a replacement is
    repeated only if another load followed it.  ``df`` may read the table itself.
    """
    spark = df.sparkSession
    before = _state(spark, table)
    if step and (before.is_from(*step) if mode == "overwrite" and by is None else before.steps.get(step[0]) == step[1]):
        return before.rows, 0
    if mode not in ("overwrite", "append", "errorifexists"):
        raise ValueError(f"unknown mode: {mode}")
    if mode == "errorifexists" and exists(spark, table):
        raise FileExistsError(f"{table} exists")
    new = _write(df, table, by)
    kept = before.parts if mode == "append" else {}
    if by is not None:
        replaced = {part.rsplit("/", 1)[1] for part in new}
        kept = {part: n for part, n in before.parts.items() if part.rsplit("/", 1)[-1] not in replaced}
    steps = {**before.steps, **({step[0]: step[1]} if step else {})}
    _point(spark, table, Version(before.number + 1, {**kept, **new}, steps, step[0] if step else None))
    return before.rows, sum(new.values())


def unused_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of loads that the newest pointer doesn't name: replaced ones and stopped ones."""
    now = current(spark, table)
    used = {part.split("/")[1] for part in now.parts if part} if now else set()
    return [f"{table}/{LOG}/{n}" for n in _names(spark, f"{table}/{LOG}") if n.startswith("load-") and n not in used]
