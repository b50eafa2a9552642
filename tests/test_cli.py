"""The command line runner writes a job's result where it is told."""

from __future__ import annotations

import os

from shelfcast import jobs
from shelfcast.__main__ import main

from helpers import data_dir


def test_cli_writes_job_result(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "details")
    main(["item_details", folder, "--out", out, "--format", "parquet"])
    assert spark.read.parquet(out).count() == jobs.item_details(spark, folder).count()
    plan_out = os.path.join(scratch_dir, "plan")
    main(["purchase_plan_publish", folder, "--as-of", "2026-11-30 12:00:00", "--out", plan_out, "--format", "csv"])
    expected = jobs.purchase_plan_publish(spark, folder, as_of="2026-11-30 12:00:00").count()
    assert spark.read.option("header", True).csv(plan_out).count() == expected
