"""Safe text -> number casts. Malformed text becomes NULL instead of failing.

Plain ``cast`` raises under ANSI mode, and ``try_cast`` alone accepts forms the
layers must reject ('1d' as a double, for one). Each parser therefore gates the
cast on a strict syntax first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import strip
from strata.schemas import MONEY

# Sign, digits, optional point and fraction, optional exponent.
DECIMAL_SYNTAX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_SYNTAX = r"^[+-]?[0-9]+$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def parse_decimal(c: Column, dtype=MONEY) -> Column:
    """Decimal text -> ``dtype``, rounded half up; NULL if malformed or too large."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_SYNTAX), t.try_cast(dtype))


def parse_double(c: Column) -> Column:
    """Decimal text -> double; NULL if malformed, NaN or infinite."""
    t = strip(c)
    d = F.when(t.rlike(DECIMAL_SYNTAX), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_long(c: Column) -> Column:
    """Integer text -> long; NULL for fractions, exponents or overflow."""
    t = strip(c)
    return F.when(t.rlike(INTEGER_SYNTAX), t.try_cast("long"))


def epoch_seconds_to_timestamp(n: Column) -> Column:
    """Epoch seconds -> UTC timestamp; NULL outside years 1-9999."""
    return F.when(n.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(n))


def parse_epoch_seconds(c: Column) -> Column:
    """Integer epoch-seconds text -> timestamp; NULL when not an integer or out of range."""
    return epoch_seconds_to_timestamp(parse_long(c))


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of longs, rounding toward zero (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def half_up_pct(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half up to 2 decimals, as a double.

    Computed in integers, ``(part * 20000 + total) div (2 * total) / 100``, so the
    rounding never depends on binary floating point. NULL when ``total`` is 0.
    """
    part = part.cast("long")
    total = total.cast("long")
    hundredths = int_div(part * F.lit(20000) + total, total * F.lit(2))
    return F.when(total > 0, hundredths / F.lit(100.0))
