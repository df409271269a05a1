"""Silver marts against the DuckDB reference SQL; sketches against exact answers."""

from __future__ import annotations

import pytest

from strata.plans import build, marts
from tests.conftest import SF, compare, duck

EXACT = [
    ("daily_volume_by_type", marts.DAILY_VOLUME_BY_TYPE_SQL),
    ("region_risk_by_batch", marts.REGION_RISK_BY_BATCH_SQL),
    ("receiver_latest_sale", marts.RECEIVER_LATEST_SALE_SQL),
    ("top_receivers_by_total", marts.TOP_RECEIVERS_BY_TOTAL_SQL),
    ("sender_profile", marts.SENDER_PROFILE_SQL),
    ("hot_key_share", marts.HOT_KEY_SHARE_SQL),
    ("anomaly_rate_by_segment", marts.ANOMALY_RATE_BY_SEGMENT_SQL),
    ("transfer_edges", marts.TRANSFER_EDGES_SQL),
    ("late_arrivals", marts.LATE_ARRIVALS_SQL),
    ("resent_transactions", marts.RESENT_TRANSACTIONS_SQL),
    ("late_arrival_profile", marts.LATE_ARRIVAL_PROFILE_SQL),
    ("receiver_concentration", marts.RECEIVER_CONCENTRATION_SQL),
]


@pytest.fixture(scope="module")
def silver(spark):
    return build.silver(spark, SF).cache()


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_mart_matches_reference(silver, name, sql):
    compare(marts.MARTS[name](silver), sql)


def test_distinct_senders_within_bounds(silver):
    exact = dict(duck(SF).sql(marts.EXACT_DISTINCT_SENDERS_BY_REGION_SQL).fetchall())
    got = {r["region"]: r["approx_senders"] for r in marts.approx_distinct_senders_by_region(silver).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        est = got[region]
        assert est >= 1
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (region, est, n)


def test_quantiles_within_rank_bounds(silver):
    rows = silver.select("txn_type", "amount").toPandas()
    out = marts.approx_amount_quantiles_by_type(silver).collect()
    assert {r["txn_type"] for r in out} == set(rows["txn_type"])
    for r in out:
        vals = sorted(float(v) for v in rows.loc[rows["txn_type"] == r["txn_type"], "amount"])
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["txn_type"], q, v)


def test_heavy_receivers_bounds(silver):
    exact = duck(SF).sql(marts.EXACT_HEAVY_RECEIVERS_SQL).fetchall()
    n = exact[0][2]
    counts = {r: c for r, c, _ in exact}
    got = {r["receiver"]: r["est_rows"] for r in marts.approx_heavy_receivers(silver).collect()}
    for r, c in counts.items():
        if c >= 0.01 * n:
            assert r in got
        if c < 0.009 * n:
            assert r not in got
    for r, est in got.items():
        assert abs(est - counts[r]) <= 0.001 * n
