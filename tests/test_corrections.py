"""Corrections of loaded layers, line lineage and the change feed: reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.times import repaired_time
from strata.plans import jobs, lineage
from strata.plans.layers import silver_from_bronze
from strata.session import work_dir
from strata.sinks.tables import Warehouse
from strata.sinks.versions import current, read_table
from tests.conftest import SMALL


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def loaded(spark):
    warehouse = Warehouse(work_dir(spark, "corrected"))
    jobs.silver_load_into(spark, SMALL, warehouse)
    return warehouse


def test_repaired_times(spark):
    texts = {
        " 1736000000123 ": "2025-01-04 14:13:20.123",
        "1736000000.00": "2025-01-04 14:13:20",
        "2025-01-04T14:13:20": "2025-01-04 14:13:20",
        "2025-01-04T14:13:20.1234567+02:30": "2025-01-04 11:43:20.123456",
        "2025-02-30T00:00:00Z": None,
        "1736000000.5": None,
        "999999999999.0": None,
        "2025-01-04": None,
        "soon": None,
    }
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", repaired_time(F.col("t")).cast("string")).collect()
    assert {r[0]: r[1] for r in got} == texts
