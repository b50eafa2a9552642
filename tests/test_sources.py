"""Listing-page scans and export-file validation against plain Python
re-implementations of the same rules, plus small cases built by the tests."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, datetime

import pandas as pd
import pytest
from shelfcast.sources.tables import Inputs

ITEM_FIELDS = ["item_code", "item_name", "brand"]
BIN_FIELDS = ["item_code", "warehouse", "actual_qty", "reserved_qty", "valuation_rate", "stock_value"]


def _data(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(obj, dict) and isinstance(obj.get("data"), list):
        return obj["data"]
    return None


def brute_scan(pdf: pd.DataFrame, fields: list[str], numeric: tuple[str, ...] = ()) -> list[tuple]:
    pdf = pdf.drop_duplicates()
    best = {}
    for (group, fetch), run in pdf.groupby(["item_group", "fetch_id"]):
        if run["page_offset"].duplicated().any():
            continue
        run = run.sort_values("page_offset")
        datas = [(_data(b), o) for b, o in zip(run["body"], run["page_offset"])]
        records, complete = [], False
        for data, _ in datas:
            if data is None:
                break
            if len(data) == 0:
                complete = True
                break
            records.extend(data)
        if not complete:
            continue
        key = (run["fetched_at"].max(), fetch)
        if group not in best or key > best[group][0]:
            best[group] = (key, fetch, records)
    out = []
    for group, (_, fetch, records) in best.items():
        for rec in records:
            row = []
            for f in fields:
                v = rec.get(f)
                if v is not None and f in numeric:
                    v = float(v)
                elif v is not None:
                    v = v if isinstance(v, str) else json.dumps(v)
                row.append(v)
            out.append((group, int(fetch), *row))
    return sorted(out, key=repr)


def _page(fetch, group, offset, n, at, body=None):
    if body is None:
        body = json.dumps({"data": [{"item_code": f"IT-{offset + k}", "item_name": "n", "brand": None} for k in range(n)]})
    return (fetch, group, offset, datetime(2027, 1, 1, 6, 0, at), 200, body)


PAGES_SCHEMA = "fetch_id BIGINT, item_group STRING, page_offset BIGINT, fetched_at TIMESTAMP, status_code INT, body STRING"


def test_group_without_complete_run_fails_refresh(spark, scratch_dir):
    from shelfcast.plans import cycle
    from shelfcast.sinks import files

    good = spark.createDataFrame([_page(1, "G1", 0, 2, 1), _page(1, "G1", 500, 0, 2)], PAGES_SCHEMA)
    target = cycle.Target(scratch_dir)
    cycle.refresh_items(spark, good, target)
    bad = spark.createDataFrame([_page(2, "G2", 0, 0, 0, body='{"error": "x"}')], PAGES_SCHEMA).unionByName(good)
    with pytest.raises(cycle.IncompleteRunError):
        cycle.refresh_items(spark, bad, target)
    assert files.read_stored(spark, target.tables, "item_master").count() == 2


# --- exported sales files ---------------------------------------------------


def _norm(h: str) -> str:
    return re.sub(r"[^a-z0-9_]", "", h.strip().lower().replace(" ", "_"))


def _date(text):
    for pat, order in ((r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmy"), (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "dmy"), (r"^(\d{4})-(\d{2})-(\d{2})$", "ymd")):
        m = re.match(pat, text)
        if m:
            a, b, c = (int(x) for x in m.groups())
            try:
                return date(c, b, a) if order == "dmy" else date(a, b, c)
            except ValueError:
                return None
    return None
