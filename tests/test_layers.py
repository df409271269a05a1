"""Bronze, silver and gold against the DuckDB reference SQL, plus layer laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import build, layers
from strata.plans.layers_sql import BRONZE_SQL, RAW_SQL, SILVER_SQL
from strata.sources.landing import lie_together
import pytest

from tests.conftest import ODD, SF, SMALL, compare

FOLDERS = pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])


@FOLDERS
def test_raw_matches_reference(spark, folder):
    compare(build.raw(spark, folder), RAW_SQL, folder)


@FOLDERS
def test_bronze_matches_reference(spark, folder):
    compare(build.bronze(spark, folder), BRONZE_SQL, folder)


@FOLDERS
def test_silver_matches_reference(spark, folder):
    compare(build.silver(spark, folder), SILVER_SQL, folder)


def test_bronze_keeps_every_raw_row_per_batch(spark):
    raw = build.raw(spark, SF).groupBy("batch_ts").count()
    bronze = build.bronze(spark, SF).groupBy("batch_ts").count()
    assert sorted(raw.collect()) == sorted(bronze.collect())


def test_silver_does_not_depend_on_partitioning(spark):
    a = build.silver(spark, SF)
    b = build.silver(spark, SF).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_plan_has_no_python_udf(spark):
    plan = build.silver(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_dedup_runs_a_partial_limit_before_the_shuffle(spark):
    plan = build.silver(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_silver_survivor_prefers_valid_amount(spark):
    # Made-up rows for the test: one key with a missing, a negative and a valid amount.
    rows = [
        ("100", "s", "r", None, "2024-01-01"),
        ("100", "s", "r", "-1", "2024-01-01"),
        ("100", "s", "r", "5", "2024-01-01"),
    ]
    raw = spark.createDataFrame(rows, "timestamp string, sending_address string, receiving_address string, amount string, b string")
    from strata.schemas import LANDING_COLUMNS

    cols = [F.col(c) if c in raw.columns else F.lit("x").alias(c) for c in LANDING_COLUMNS]
    raw = raw.select(*cols, F.to_timestamp("b").alias("batch_ts"))
    from strata.plans.layers import bronze_from_raw, silver_from_bronze

    out = silver_from_bronze(bronze_from_raw(raw)).collect()
    assert len(out) == 1 and float(out[0]["amount"]) == 5.0


@pytest.mark.parametrize("slice_rows", [layers.SLICE_ROWS, 100])
def test_gathered_batches_are_moved_once(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(layers, "SLICE_ROWS", slice_rows)
    bronze = build.bronze(spark, SMALL)
    sizes = {r[0]: r[1] for r in bronze.groupBy(F.unix_micros("batch_ts")).count().collect()}
    silver = layers.silver_from_bronze(layers.gather_batches(bronze, sizes))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    compare(silver, SILVER_SQL, SMALL)


def test_uploads_that_lie_together_are_told_from_scattered_ones(spark):
    lines = spark.range(0, 4000, 1, 8).select(F.floor(F.col("id") / 40).alias("file_id"))
    assert lie_together(lines) and not lie_together(lines.repartition(8))
