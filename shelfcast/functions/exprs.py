"""Column expressions shared by the reports: exact sums, rounding, keys, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Quantities, rates and money are summed as integers in millionths, so that a
# total does not depend on the order in which partitions meet: a double sum of
# 0.59 + 1.26 + ... can differ in its last bit between runs, and a rounded-up
# forecast turns that bit into a whole unit.  Six decimals hold every stored
# value exactly; a long sum raises on overflow (ANSI mode) instead of wrapping.
SCALE = 1_000_000
EXACT = LongType()


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double as an exact integer count of millionths, ready to be summed."""
    return F.round(col_of(c) * F.lit(float(SCALE))).cast(EXACT)


def unscale(c: Column) -> Column:
    """Millionths back to a double (one rounding, from the exact value)."""
    return c.cast("double") / F.lit(float(SCALE))


def exact_total(c: Column | str) -> Column:
    """The sum of a double column in millionths, for totals beyond what a long holds.

    Whole units and millionths are summed as two longs and meet once per group."""
    whole = F.floor(col_of(c))
    rest = F.round((col_of(c) - whole.cast("double")) * F.lit(float(SCALE))).cast(EXACT)
    return F.sum(whole).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)") + F.sum(rest)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, returned as a double (NULL if all NULL)."""
    return unscale(exact_total(c))


def exact_avg(c: Column | str) -> Column:
    """Order-independent mean of a double column, returned as a double."""
    return F.sum(exact(c)).cast("double") / (F.count(col_of(c)).cast("double") * F.lit(float(SCALE)))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0.0))


def round_up(c: Column) -> Column:
    """Ceiling of a double as BIGINT: the forecast rounding of every report."""
    return F.ceil(c.cast("double"))


def brand_code(item_code: Column | str = "item_code", length: int = 4) -> Column:
    """Brand code: the first characters of the item code."""
    return F.substring(col_of(item_code), 1, length)


def doc_key(code: Column | str = "item_code") -> Column:
    """Document key of a published record: every '/' becomes '-'."""
    return F.replace(col_of(code), F.lit("/"), F.lit("-"))


def month_start(d: Column | str = "posting_date") -> Column:
    return F.trunc(col_of(d), "month")


def normalize_header(name: Column) -> Column:
    """Trim, lower-case, spaces to '_', then drop anything outside [a-z0-9_].

    'VAT 5% Rate' becomes 'vat_5_rate'.
    """
    spaced = F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_"))
    return F.regexp_replace(spaced, r"[^a-z0-9_]", "")


def half_away_from_zero(x: Column) -> Column:
    """Whole number, halves rounded away from zero (1234.5 -> 1235, -2.5 -> -3)."""
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5))


def grouped_digits(whole: Column) -> Column:
    """A whole, non-negative number with ',' between groups of three digits."""
    return F.format_number(whole.cast("decimal(38,0)"), 0)


def format_amount(x: Column, currency: str = "AED") -> Column:
    """Currency text: 'AED 1,235' for 1234.5 and '-AED 1,235' for -1234.5."""
    whole = half_away_from_zero(x)
    text = F.concat(F.lit(currency + " "), grouped_digits(F.abs(whole)))
    return F.when(whole < 0, F.concat(F.lit("-"), text)).otherwise(text)


def format_count(n: Column) -> Column:
    """A count with thousands separators."""
    return F.when(n < 0, F.concat(F.lit("-"), grouped_digits(F.abs(n)))).otherwise(grouped_digits(n))


def format_signed(x: Column) -> Column:
    """Quantity rounded half towards +inf with an explicit sign: 2.5 -> '+3', -2.5 -> '-2', -0.4 -> '+0'."""
    whole = F.floor(x + F.lit(0.5))
    return F.when(whole < 0, whole.cast("string")).otherwise(F.concat(F.lit("+"), whole.cast("string")))
