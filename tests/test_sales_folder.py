"""A folder of made-up sales CSV files, each with its own header."""

from __future__ import annotations

import os
from datetime import date

import pytest

from shelfcast import jobs
from shelfcast.plans.cycle import NoAcceptedFilesError

NAMES = ["Item Code", "Invoice", "Posting Date", "Customer Group", "Customer", "Mode Of Payment", "Company", "Stock Qty", "Rate", "Amount", "VAT 5% Rate", "VAT 5% Amount", "Total Tax", "Total Other Charges", "Total"]
VALUES = ["007", "I-1", "3/2/2026", "g", "c", "m", "U", "2", "1.5", "3", "5", "", "0", "0", "3.15"]


def put(folder, name, header, *records, encoding="latin-1"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding=encoding, newline="") as f:
        f.writelines(",".join(r) + "\n" for r in (header, *records))


def with_customer(text):
    return [*VALUES[:4], text, *VALUES[5:]]


def test_records_keep_their_own_header_and_line_breaks(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    put(folder, "a.csv", NAMES, with_customer('"Café\n""Nord"", Süd\n\n"'), with_customer(""), with_customer(' "x'))
    extra = ["Note", *reversed(NAMES), "More", "Still More"]
    put(folder, "b.csv", [n.upper() + " " for n in extra], ['"a, b"', *reversed(VALUES), "1"])
    put(folder, "no_date.csv", [n for n in NAMES if n != "Posting Date"], VALUES[:-1])
    put(folder, "bad.csv", NAMES, VALUES, [*VALUES[:2], "31/02/2026", *VALUES[3:]])
    put(folder, "header only.csv", NAMES)
    found = jobs.sales_folder_import(spark, folder, f"{scratch_dir}/out")
    rows = sorted((r.file_name, r.customer or "", r.item_code, r.posting_date, r.stock_qty, r.vat_5_amount) for r in found.collect())
    same = ("007", date(2026, 2, 3), 2.0, None)
    assert rows == [("a.csv", "", *same), ("a.csv", ' "x', *same), ("a.csv", 'Café\n"Nord", Süd\n\n', *same), ("b.csv", "c", *same)]
    rejected = spark.read.option("header", True).csv(f"{scratch_dir}/out/quarantine/sales_files").collect()
    assert {r.file_name: r.reason for r in rejected} == {"no_date.csv": "missing headers: posting_date", "bad.csv": "1 unreadable date or number lines"}


def test_table_stays_if_no_file_is_accepted(spark, scratch_dir):
    put(f"{scratch_dir}/good", "a.csv", NAMES, VALUES, VALUES)
    put(f"{scratch_dir}/bad", "a.csv", NAMES[1:], VALUES[1:])
    table = jobs.sales_folder_import(spark, f"{scratch_dir}/good", f"{scratch_dir}/out")
    with pytest.raises(NoAcceptedFilesError):
        jobs.sales_folder_import(spark, f"{scratch_dir}/bad", f"{scratch_dir}/out")
    assert table.count() == 2
