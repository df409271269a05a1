"""Property tests: column functions against plain-Python statements of their rules.

Inputs are generated (made up for the test); each example is one batch of values
evaluated in a single Spark job.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.numbers import half_up_pct, parse_decimal, parse_epoch_seconds
from strata.functions.text import UNICODE_WHITESPACE

SYNTAX = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NINE = decimal.Decimal("1e-9")

pad = st.text(alphabet=UNICODE_WHITESPACE, max_size=2)
digits = st.text(alphabet="0123456789", min_size=1, max_size=32)
number = st.builds(
    lambda s, a, p, b, e: f"{s}{a}{p}{b}{e}",
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", "."]),
    st.text(alphabet="0123456789", max_size=12),
    st.one_of(st.just(""), st.builds(lambda k: f"e{k}", st.integers(-12, 40))),
)
junk = st.sampled_from(["abc", "1,234.50", "$12.00", "12..5", "NaN", "Infinity", "1d", ".", "-", "1e", "e5", "0x10"])
value = st.builds(lambda l, v, r: l + v + r, pad, st.one_of(number, junk), pad)


def reference_decimal(text: str):
    t = text.strip(UNICODE_WHITESPACE)
    if not SYNTAX.fullmatch(t):
        return None
    with decimal.localcontext() as ctx:
        ctx.prec = 200
        ctx.Emax = 10**6
        ctx.Emin = -(10**6)
        q = decimal.Decimal(t).quantize(NINE, rounding=decimal.ROUND_HALF_UP)
    if abs(q) >= decimal.Decimal(10) ** 29:
        return None
    return q


def reference_epoch(text: str):
    t = text.strip(UNICODE_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    if not -62135596800 <= n <= 253402300799:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(value, min_size=1, max_size=150))
def test_parse_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [reference_decimal(v) for v in values]


@SETTINGS
@given(st.lists(st.builds(lambda l, v, r: l + v + r, pad, st.one_of(number, junk, st.integers(-10**13, 10**13).map(str)), pad), min_size=1, max_size=150))
def test_parse_epoch_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_epoch_seconds(F.col("s"))).collect()]
    assert got == [reference_epoch(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=150))
def test_half_up_pct_matches_exact_rounding(spark, pairs):
    pairs = [(min(e, t), t) for e, t in pairs]
    df = spark.createDataFrame(pairs, "e long, t long")
    got = [r[0] for r in df.select(half_up_pct(F.col("e"), F.col("t"))).collect()]
    expected = []
    for e, t in pairs:
        x = Fraction(e * 100, t) * 100
        expected.append(int(x + Fraction(1, 2)) / 100)
    assert got == expected
