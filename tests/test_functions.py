"""Scalar helpers: trailing windows, day-first dates and display text."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfcast.functions.dates import minus_months, window_start
from shelfcast.functions.exprs import format_amount, format_count, format_signed, normalize_header


def test_window_start_clamps_and_drops_cut_off_day():
    assert window_start(datetime(2024, 5, 31, 12), 3) == date(2024, 3, 1)
    assert window_start(datetime(2024, 5, 31, 12), 6) == date(2023, 12, 1)
    assert window_start(datetime(2026, 12, 31, 12), 3) == date(2026, 10, 1)
    assert window_start(datetime(2026, 2, 28, 12), 3) == date(2025, 11, 29)
    assert window_start(datetime(2024, 5, 31, 0), 3) == date(2024, 2, 29)
    assert minus_months(datetime(2024, 3, 31, 12), 1) == datetime(2024, 2, 29, 12)


def test_dayfirst_dates(spark):
    from shelfcast.functions.dates import parse_dayfirst

    rows = [("3/4/2024",), ("03-04-2024",), ("2024-04-03",), ("31/02/2024",), ("04/13/2024",), ("2024-4-3",), (None,)]
    df = spark.createDataFrame(rows, "t STRING").select(parse_dayfirst(F.col("t")).alias("d"))
    got = [r["d"] for r in df.collect()]
    assert got == [date(2024, 4, 3)] * 3 + [None, None, None, None]


def test_display_text(spark):
    df = spark.createDataFrame([(1234.5,), (-1234.5,), (2.5,), (-2.5,), (-0.4,), (0.0,)], "x DOUBLE")
    out = df.select(
        format_amount(F.col("x")).alias("a"), format_signed(F.col("x")).alias("s"), format_count(F.lit(1234567)).alias("c")
    ).collect()
    assert [r["a"] for r in out] == ["AED 1,235", "-AED 1,235", "AED 3", "-AED 3", "AED 0", "AED 0"]
    assert [r["s"] for r in out] == ["+1235", "-1234", "+3", "-2", "+0", "+0"]
    assert out[0]["c"] == "1,234,567"


def test_header_names(spark):
    df = spark.createDataFrame([("VAT 5% Rate",), (" ITEM CODE ",), ("Mode Of Payment",)], "h STRING")
    assert [r[0] for r in df.select(normalize_header(F.col("h"))).collect()] == ["vat_5_rate", "item_code", "mode_of_payment"]
