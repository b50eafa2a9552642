"""Distributed ranks and running sums against a single-window computation,
and the dashboard drill-down against its parts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.operators.ranking import ordered_rank

from helpers import data_dir


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_rank_matches_window(spark, partitions):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(-5, 5), f"k{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, v INT, k STRING")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = ordered_rank(df, order, by=("g",), running=F.col("v"), partitions=partitions)
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select(
        "g", "v", "k",
        F.row_number().over(w).cast("bigint").alias("rank"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
    )
    cols = ["g", "v", "k", "rank", "running"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_brand_drilldown_agrees_with_rollup(spark):
    folder = data_dir("sf0.01")
    drill = jobs.brand_drilldown(spark, folder).toPandas()
    skus = jobs.sku_snapshot(spark, folder).toPandas()
    assert len(drill) == len(skus)
    for code, g in drill.groupby("brand_code"):
        assert (g["sku_count"] == len(g)).all()
        assert sorted(g["sku_rank"]) == list(range(1, len(g) + 1))
        top = g.sort_values("sku_rank").iloc[0]
        assert top["value"] == g["value"].max() or g["value"].isna().all()
    ranks = drill.drop_duplicates("brand_code").sort_values("brand_rank")["brand_rank"].tolist()
    assert ranks == list(range(1, len(ranks) + 1))
