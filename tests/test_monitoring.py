"""The monthly risk score monitor against its SQL and a hand-worked case."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import monitoring
from tests.conftest import ODD, compare


def test_matches_reference(spark):
    compare(monitoring.risk_score_monitor_job(spark, ODD), monitoring.RISK_SCORE_MONITOR_SQL, ODD)


def test_by_hand(spark):
    at = lambda month: dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc)
    rows = [(at(1), 10.0, "low_risk"), (at(1), 20.0, "high_risk"), (at(1), 20.0, "low_risk"), (at(3), 15.0, "high_risk"), (at(3), None, "low_risk"), (at(3), 9.0, None)]
    got = monitoring.risk_score_monitor(spark.createDataFrame(rows, "txn_ts timestamp, risk_score double, risk_category string")).collect()
    assert {r["month"].month: tuple(r)[1:4] for r in got} == {1: (3, 1, 0.75), 3: (1, 1, None)}
    assert {r["month"].month: r["shift"] for r in got} == {1: None, 3: pytest.approx(2 / 3)}
