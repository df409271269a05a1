"""Column functions and small operators on made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from strata.functions.numbers import epoch_seconds_to_timestamp, half_up_pct, parse_decimal, parse_double
from strata.functions.text import clean_lower, identifier, null_if_token
from strata.functions.times import to_utc
from strata.plans.layers import normalize_strings
from strata.plans.quality import audit, non_negative_and_not_null, not_null, valid_region

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_identifier(spark):
    df = spark.createDataFrame([(" Risk Score (%) ",), ("Região",), ("IP-Prefix",), ("a\tb",)], "s string")
    assert [r[0] for r in df.select(identifier(F.col("s"))).collect()] == ["risk_score_", "região", "ipprefix", "a\tb"]


def test_decimal_and_double(spark):
    vals = [" 12 ", "1e3", "0.0000000005", "1e30", "abc", "NAN", "$12.00", "1,234.50", "12..5", "-5", "Infinity", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    dec = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert dec == [
        decimal.Decimal("12.000000000"), decimal.Decimal("1000.000000000"), decimal.Decimal("0.000000001"),
        None, None, None, None, None, None, decimal.Decimal("-5.000000000"), None, None,
    ]
    dbl = [r[0] for r in df.select(parse_double(F.col("s"))).collect()]
    assert dbl[:4] == [12.0, 1000.0, 5e-10, 1e30] and dbl[4:9] == [None] * 5 and dbl[10] is None


def test_epoch_bounds(spark):
    df = spark.createDataFrame([(0,), (253402300799,), (253402300800,), (-62135596801,)], "n long")
    got = [r[0] for r in df.select(epoch_seconds_to_timestamp(F.col("n"))).collect()]
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59), None, None]


def test_tokens_and_trim(spark):
    df = spark.createDataFrame([("none",), (" none",), ("NAN",), ("<NA>",), ("\t A B 　",), (None,)], "s string")
    assert [r[0] for r in df.select(null_if_token(F.col("s"))).collect()] == [None, " none", "NAN", None, "\t A B 　", None]
    assert [r[0] for r in df.select(clean_lower(F.col("s"))).collect()][4] == "a b"


def test_half_up_pct(spark):
    df = spark.createDataFrame([(1, 8), (2, 14), (1, 3), (2, 3), (0, 0)], "n long, t long")
    assert [r[0] for r in df.select(half_up_pct(F.col("n"), F.col("t"))).collect()] == [12.5, 14.29, 33.33, 66.67, None]


def test_to_utc_and_normalize_strings(spark):
    df = spark.createDataFrame([("2024-01-01T03:00:00+03:00", " A ")], "t string, s string")
    out = normalize_strings(to_utc(df, ["t", "missing"])).first()
    assert out["t"] == dt.datetime(2024, 1, 1, 0, 0) and out["s"] == "a"


def test_rule_constructors(spark):
    df = spark.createDataFrame([(None, -1, "0"), (1, 2, "asia"), (2, None, "nan"), (3, 4, None)], "a long, b long, r string")
    rules = [not_null("t", "a", True), non_negative_and_not_null("t", "b", True), valid_region("t", "r", False)]
    report, _ = audit(spark, {"t": df}, rules, RUN)
    errors = {r["rule"]: r["error_rows"] for r in report.collect()}
    assert errors == {"not_null": 1, "non_negative_and_not_null": 2, "valid_region": 3}


def test_coerce_timestamp_refuses_what_is_no_date(spark):
    from strata.functions.times import coerce_timestamp

    given = ["+12024-01-01T00:00:00", "0000-01-01", "10:30", "1700000000.9999999996", "2024-01-02T03:04:05Z"]
    rows = spark.createDataFrame([(t,) for t in given], "t string").select(F.unix_micros(coerce_timestamp("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, 1700000000999999, 1704164645000000]


def test_identifier_deletes_joining_punctuation(spark):
    from strata.functions.text import identifier

    assert spark.createDataFrame([("a‿b É_1",)], "h string").select(identifier("h")).first()[0] == "ab_é_1"
