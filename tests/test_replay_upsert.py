"""Replays against brute force; the keyed merge against SQL and its laws."""

from __future__ import annotations

from strata.plans import replay
from tests.conftest import SF, compare


def test_region_risk_as_of_batch(spark):
    compare(replay.region_risk_as_of_batch_job(spark, SF), replay.REGION_RISK_AS_OF_BATCH_SQL)


def test_top_sales_as_of_batch(spark):
    compare(replay.top_sales_as_of_batch_job(spark, SF), replay.TOP_SALES_AS_OF_BATCH_SQL)


def test_top_sales_cut_only_large_ones_into_blocks(spark, monkeypatch):
    # Made-up sales: receiver n gets n in batch n % 50, and never again.
    silver = spark.range(5000).selectExpr(
        "timestamp_seconds(1750000000 + 86400 * (id % 50)) AS batch_ts", "timestamp_seconds(1740000000 + id) AS txn_ts",
        "'sale' AS txn_type", "format_string('r%04d', id) AS receiver", "CAST(id AS decimal(38,9)) AS amount",
    )
    cut, blocks = [], replay.canonical_blocks
    monkeypatch.setattr(replay, "canonical_blocks", lambda df, *rest: cut.append(df.count()) or blocks(df, *rest))
    found = replay.top_sales_as_of_batch(silver).orderBy("as_of_batch_ts", "rank").collect()
    expected = [n for day in range(50) for n in sorted((4950 + d - 50 * i for d in range(day + 1) for i in range(3)), reverse=True)[:3]]
    assert [int(r["value"]) for r in found] == expected
    assert sum(cut) < 500


def _tiling(a, b, levels):
    out = []
    while a < b:
        k = 0
        while k < levels and a % (1 << (k + 1)) == 0 and a + (1 << (k + 1)) <= b:
            k += 1
        out.append((k, a >> k))
        a += 1 << k
    return sorted(out)


def test_canonical_blocks_tile_intervals_exactly(spark):
    import random

    rng = random.Random(5)
    top = 1 << replay.LEVELS
    cases = [(0, top), (1, 2), (5, 6), (top - 3, top), (top // 3, top), (63_848_000_000_000_000, 63_848_000_000_000_123)]
    cases += [tuple(sorted(rng.sample(range(top), 2))) for _ in range(30)]
    cases += [(a, a + rng.randrange(1, 5000)) for a in rng.sample(range(top - 10_000), 20)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cases)], "i long, a long, b long")
    got = {}
    for r in replay.canonical_blocks(df, "a", "b", replay.LEVELS).collect():
        got.setdefault(r["i"], []).append((r["k"], r["j"]))
    for i, (a, b) in enumerate(cases):
        assert sorted(got.get(i, [])) == _tiling(a, b, replay.LEVELS), (a, b)
