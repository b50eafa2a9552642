"""Run-to-run changes and merges against plain Python versions of the rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from shelfcast import jobs
from shelfcast.sources.tables import Inputs

from helpers import data_dir


def complete_runs(pdf: pd.DataFrame) -> dict[str, list[list[dict]]]:
    """Per item group: records of its complete runs, newest first."""
    pdf = pdf.drop_duplicates()
    runs: dict[str, list] = {}
    for (group, fetch), run in pdf.groupby(["item_group", "fetch_id"]):
        if run["page_offset"].duplicated().any():
            continue
        records, complete = [], False
        for body in run.sort_values("page_offset")["body"]:
            try:
                data = json.loads(body).get("data")
            except (ValueError, AttributeError):
                data = None
            if not isinstance(data, list):
                break
            if not data:
                complete = True
                break
            records.extend(data)
        if complete:
            runs.setdefault(group, []).append(((run["fetched_at"].max(), fetch), records))
    return {g: [r for _, r in sorted(v, key=lambda x: x[0], reverse=True)] for g, v in runs.items()}


def _r(x):
    return None if x is None else round(x, 6)


def _best(records):
    out = {}
    for r in records:
        code = r.get("item_code")
        key = (r.get("item_name") is not None, r.get("item_name") or "", r.get("brand") is not None, r.get("brand") or "")
        if code not in out or key > out[code][0]:
            out[code] = (key, (r.get("item_name"), r.get("brand")))
    return {c: v for c, (_, v) in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_catalog_changes(spark, scale):
    folder = data_dir(scale)
    expected = set()
    for group, runs in complete_runs(Inputs(spark, folder).item_pages.toPandas()).items():
        if len(runs) < 2:
            continue
        new, old = _best(runs[0]), _best(runs[1])
        for code in set(new) | set(old):
            n, o = new.get(code), old.get(code)
            change = "added" if o is None else "removed" if n is None else ("changed" if n != o else None)
            if change:
                expected.add((group, code, change, o and o[0], n and n[0], o and o[1], n and n[1]))
    got = {tuple(r) for r in jobs.item_catalog_changes(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_changes(spark, scale):
    folder = data_dir(scale)

    def sums(records):
        out = {}
        for r in records:
            key = (r.get("item_code"), r.get("warehouse"))
            q = r.get("actual_qty")
            cur = out.get(key)
            out[key] = cur if q is None else (q if cur is None else round(cur + q, 6))
        return out

    expected = set()
    for group, runs in complete_runs(Inputs(spark, folder).bin_pages.toPandas()).items():
        if len(runs) < 2:
            continue
        new, old = sums(runs[0]), sums(runs[1])
        for key in set(new) | set(old):
            n, o = new.get(key, "absent"), old.get(key, "absent")
            if n == o:
                continue
            nq = None if n == "absent" else n
            oq = None if o == "absent" else o
            expected.add((group, *key, _r(oq), _r(nq), _r((nq or 0.0) - (oq or 0.0))))
    got = {(g, c, w, _r(o), _r(n), _r(d)) for g, c, w, o, n, d in jobs.stock_changes(spark, folder).collect()}
    assert got == expected
