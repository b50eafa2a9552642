"""Command line: run one job and write its result.

    spark-submit --py-files shelfcast.zip -m shelfcast purchase_plan_publish /data/erp \
        --as-of "2026-12-31 12:00:00" --out /data/out/plan --format parquet

Jobs that write their own outputs (``full_cycle``, loads, streaming) take
``--target``; the returned frame (row counts or the new table) is shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .session import tune


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="shelfcast", description="Run one shelfcast job.")
    parser.add_argument("job", choices=names)
    parser.add_argument("folder", help="folder holding the stored tables")
    parser.add_argument("--as-of", help="run clock, e.g. '2026-12-31 12:00:00'")
    parser.add_argument("--target", help="output folder of jobs that write")
    parser.add_argument("--publish", action="store_true", help="publish snapshots (plan and full cycle)")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    spark = tune(SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate(), args.shuffle_partitions)
    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.target and "target" in params:
        kwargs["target"] = args.target
    if args.publish and "publish" in params:
        kwargs["publish"] = True
    result = job(spark, args.folder, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
