"""Named tables: whole replacement, use by any query, and joins without a shuffle."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shelfcast.sinks import catalog
from shelfcast.sources.tables import BINS_SCHEMA, ITEMS_SCHEMA, SALES_SCHEMA


@pytest.fixture()
def database(spark, scratch_dir):
    name = "load_" + re.sub(r"\W", "_", scratch_dir.rsplit("/", 1)[1])
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/db'")
    return name


def sale(code, units, amount):
    return (code, "i", date(2020, 1, 1), None, "c", "m", None, units, 1.0, amount, *[None] * 5)


def load(spark, database, items, bins, sales):
    frames = (("items", items, ITEMS_SCHEMA, "item_code"), ("stock", bins, BINS_SCHEMA, "item_code"), ("sales", sales, SALES_SCHEMA, None))
    return [catalog.load_named(spark.createDataFrame(rows, schema), name, database, by) for name, rows, schema, by in frames]


def test_overview_of_all_codes(spark, database):
    bins = [("A", None, 2.5, 0.0, None, None), ("A", "W", -1.0, 0.0, None, None), ("B", "W", 1.0, 0.0, None, None), (None, "W", 7.0, 0.0, None, None)]
    sales = [sale("A", 1.0, 9.5), sale("A", 1.0, 9.5), sale("C", None, -2.0), sale(None, 5.0, 5.0), sale("a", 1.0, 1.0)]
    for before in (0, 1):
        reports = load(spark, database, [("A", "name", None), ("D", None, "x")], bins, sales)
        assert [(r.rows_before, r.rows_loaded) for r in reports] == [(before * n, n) for n in (2, 4, 5)]
    found = sorted(tuple(r) for r in catalog.item_overview(spark, database).collect())
    assert found == [
        ("A", True, "name", None, 2, 1.5, 2, 2.0, 19.0), ("B", False, None, None, 1, 1.0, 0, 0.0, 0.0), ("C", False, None, None, 0, 0.0, 1, 0.0, -2.0),
        ("D", True, None, "x", 0, 0.0, 0, 0.0, 0.0), ("a", False, None, None, 0, 0.0, 1, 1.0, 1.0),
    ]


def test_a_load_replaces_the_table_in_one_step(spark, database, monkeypatch):
    load(spark, database, [("A", "old", None)], [], [])
    earlier = spark.sql(f"SELECT * FROM {database}.items")
    new = spark.table(f"{database}.items").replace("old", "new").union(earlier.limit(0))
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "sql", lambda *_: 1 / 0)  # a stop between the rows and the switch
        with pytest.raises(ZeroDivisionError):
            catalog.load_named(new, "items", database, "item_code")
    assert spark.table(f"{database}.items").first().item_name == "old"
    catalog.load_named(new, "items", database, "item_code")
    assert spark.table(f"{database}.items").first().item_name == "new" and earlier.first().item_name == "old"
    assert len(catalog.earlier_loads(spark, "items", database)) == 2


def test_items_and_stock_join_without_a_shuffle(spark, database, capsys):
    load(spark, database, [("A", "a", None)], [("A", "W", 1.0, 0.0, None, None)], [sale("A", 1.0, 1.0)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spark.table(f"{database}.items").join(spark.table(f"{database}.stock").groupBy("item_code").sum("actual_qty"), "item_code").explain()
        assert "Exchange" not in capsys.readouterr().out
        catalog.item_overview(spark, database).explain()
        assert capsys.readouterr().out.count("Exchange") == 2  # one row per item: sums of the sales lines, and all codes
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
