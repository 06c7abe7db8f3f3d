"""Numeric expressions: expected totals, deviations, quantities and stored money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# A decimal number as quantity text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def _finite_or_null(x: Column) -> Column:
    return F.when(F.abs(x) < float("inf"), x.cast("double"))  # NaN is above infinity


def expected_total(price: Column, discount_pct: Column, delivery: Column) -> Column:
    """price * (1 - discount / 100) + delivery in double precision, rounded to cents half to even."""
    raw = price * (F.lit(1.0) - discount_pct / F.lit(100.0)) + delivery
    return F.rint(raw * F.lit(100.0)) / F.lit(100.0)


def total_deviation(total: Column, expected: Column) -> Column:
    """abs(total - expected) / expected; null when an operand is missing or expected is 0.

    The denominator keeps its sign, so a negative expected total gives a negative deviation.
    A NaN operand also gives null, so such a row is neither kept nor reported.
    """
    ratio = F.try_divide(F.abs(total - expected), F.when(expected != 0, expected))
    return _finite_or_null(ratio)


def coerce_quantity(text: Column) -> Column:
    """Quantity text read as a decimal number; null for any other text, never NaN."""
    value = text.try_cast("double")
    # Up to 300 digits never overflow, so short text is converted once and not checked.
    return F.when(text.rlike(DECIMAL_TEXT), F.when(F.octet_length(text) <= 300, value).otherwise(_finite_or_null(value)))


def to_money(x: Column, precision: int = 10) -> Column:
    """A double as stored money: its shortest decimal spelling rounded half away from zero
    to cents. Null when the value is missing, not finite or too large for the column."""
    wide = _finite_or_null(x).try_cast(DecimalType(38, 2))
    limit = F.lit(10 ** (precision - 2)).cast(DecimalType(38, 2))
    return F.when(F.abs(wide) < limit, wide.cast(DecimalType(precision, 2)))


def money_out_of_range(x: Column, precision: int = 10) -> Column:
    """True when a present value cannot be stored as money of the given precision."""
    # Only values near the limit or beyond it are worth converting.
    fits = F.abs(x) < float(10 ** (precision - 2) - 1)
    return F.when(fits, F.lit(False)).otherwise(x.isNotNull() & to_money(x, precision).isNull())


def round_half_away_int(x: Column) -> Column:
    """Round half away from zero to an int; null when missing or out of the int range."""
    return F.round(_finite_or_null(x), 0).try_cast(IntegerType())


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100 on exact decimals, rounded half away from zero
    to 2 places; null when previous is null or 0.

    Worked in whole cents with exact integer division, so a quotient whose expansion
    runs past Spark's decimal scale is still rounded correctly.
    """
    cents_diff = ((current - previous) * 100).cast(DecimalType(38, 0))
    cents_prev = (previous * 100).cast(DecimalType(38, 0))
    numerator = F.abs(cents_diff) * 20000 + F.abs(cents_prev)
    denominator = F.abs(cents_prev) * 2
    hundredths = _floor_divide(numerator, denominator)
    signed = F.signum(cents_diff).cast("int") * F.signum(cents_prev).cast("int") * hundredths
    value = (signed / F.lit(100)).cast(DecimalType(38, 2))
    return F.when(previous.isNotNull() & (previous != 0), value)


def _floor_divide(a: Column, b: Column) -> Column:
    """floor(a / b) for whole decimals a >= 0 and b > 0, exactly: a - a % b is a multiple of b."""
    return ((a - a % b) / b).cast(DecimalType(38, 0))
