"""Previews of a sales import and changes of published collections, on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import date

from shelfcast import jobs
from shelfcast.functions.dates import parse_as_of
from shelfcast.sources.tables import Inputs

from helpers import data_dir


def line(invoice, amount=1.0, code="A", qty=1.0, customer="c"):
    return (code, invoice, date(2026, 1, 1), "g", customer, "m", "U", qty, 1.0, amount, *[None] * 5)


def test_import_preview_reads_the_accepted_export(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    found = {r.invoice: r for r in jobs.sales_import_changes(spark, data_dir("sf0.001")).collect()}
    stored = {r.invoice for r in i.sales.select("invoice").distinct().collect()}
    assert {k for k, r in found.items() if r.old_lines} <= stored and {r.change for r in found.values()} >= {"dropped", "added"}
