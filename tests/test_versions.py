"""Tables that keep their schema and are changed by versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import build, jobs
from strata.plans import runs as P
from strata.session import work_dir
from strata.sinks import versions as V
from strata.sinks.tables import Warehouse, read_layer, write_batches
from tests.conftest import SMALL

SCHEMA = "id long, name string, batch_ts timestamp"


def day(n):
    return dt.datetime(2025, 3, n, 1, 2, 3, 456000, tzinfo=dt.timezone.utc)


def rows(spark, *pairs):
    return spark.createDataFrame([(i, f"n{i}", day(d)) for i, d in pairs], SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.fixture
def table(spark):
    path = work_dir(spark, "versions")
    V.create_table(spark, path, rows(spark, (1, 1)).schema)
    return path


def test_an_empty_table_has_its_types(spark, table):
    empty = V.read_table(spark, table)
    assert empty.count() == 0 and empty.schema == rows(spark).schema
    assert V.create_table(spark, table, T.StructType([])).schema == empty.schema
    assert V.read_latest_batch(spark, table).count() == 0


def test_rows_that_do_not_fit_are_refused(spark, table):
    write_batches(rows(spark, (1, 1)), table)
    good = rows(spark, (2, 2))
    for wrong in (good.drop("name"), good.withColumn("more", F.lit(1)), good.withColumn("id", F.lit("x"))):
        with pytest.raises(V.SchemaMismatch):
            write_batches(wrong, table)
    assert ids(V.read_table(spark, table)) == [1]
    write_batches(good.select("batch_ts", "name", "id"), table)
    assert ids(V.read_table(spark, table)) == [1, 2]


def test_a_batch_is_replaced_alone(spark, table):
    write_batches(rows(spark, (1, 1), (2, 2), (3, 2)), table)
    before = V.read_table(spark, table)
    write_batches(rows(spark, (4, 2), (5, 3)), table)
    assert ids(V.read_table(spark, table)) == [1, 4, 5] and ids(before) == [1, 2, 3]
    write_batches(rows(spark), table, [day(3)])
    assert ids(V.read_table(spark, table)) == [1, 4] and V.current(spark, table).mark == day(2)
    latest = V.read_latest_batch(spark, table)
    assert ids(latest) == [4]
    assert "PartitionFilters: [isnotnull(batch_ts" in latest._jdf.queryExecution().executedPlan().toString()


def test_merged_files(spark, table):
    for n in range(1, 7):
        write_batches(rows(spark, (n, n), (n, n)), table)
    before, files = V.read_table(spark, table), lambda: V.data_files(spark, table, V.current(spark, table).parts).count()
    assert files() == 6
    merged = V.merge_small_files(spark, table)
    assert files() == 1 and ids(before) == ids(V.read_table(spark, table)) == sorted([1, 2, 3, 4, 5, 6] * 2)
    assert V.merge_small_files(spark, table) == merged
    write_batches(rows(spark, (40, 4), (70, 7)), table)
    expected = sorted([1, 2, 3, 5, 6] * 2 + [40, 70])
    assert ids(V.read_table(spark, table)) == expected and V.current(spark, table).mark == day(7)
    V.merge_small_files(spark, table)
    assert files() == 1 and ids(V.read_table(spark, table)) == expected
    assert len(V.remove_old_parts(spark, table)) == 8 and ids(V.read_table(spark, table)) == expected
    assert V.remove_old_parts(spark, table) == []


def test_large_files_are_split_and_then_left_alone(spark, table):
    many = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lit(day(1)).alias("batch_ts"))
    write_batches(many.coalesce(1), table)
    target = 500_000
    V.merge_small_files(spark, table, target)
    sizes = [r["bytes"] for r in V.data_files(spark, table, V.current(spark, table).parts).collect()]
    assert len(sizes) > 2 and max(sizes) < 1.5 * target and sum(s < target / 2 for s in sizes) <= 1
    number = V.current(spark, table).number
    assert V.merge_small_files(spark, table, target).number == number
    assert V.read_table(spark, table).distinct().count() == 40_000


def test_new_columns(spark, table):
    write_batches(rows(spark, (1, 1)), table)
    extra = [T.StructField("device", T.StringType())]
    wide = V.widen_table(spark, table, extra)
    assert V.widen_table(spark, table, extra) == wide
    write_batches(rows(spark, (2, 2)).withColumn("device", F.lit("d")), table)
    assert sorted((r["id"], r["device"]) for r in V.read_table(spark, table).collect()) == [(1, None), (2, "d")]


def test_a_failed_rebuild_leaves_every_layer_as_it_was(spark, monkeypatch):
    warehouse = Warehouse(work_dir(spark, "failed_rebuild"))
    files, lines = build.landing_files(spark, SMALL), build.landing_rows(spark, SMALL)
    jobs.load_layers(spark, files.where("file_id < 4"), lines, warehouse)
    before = {layer: read_layer(spark, warehouse, layer).count() for layer in ("raw", "bronze", "silver")}
    rules, now = jobs.rules(spark, SMALL), dt.datetime.now(dt.timezone.utc)
    with monkeypatch.context() as m:
        m.setattr(P, "silver_from_bronze", lambda b: b.where(F.raise_error(F.lit("stopped midway")).isNull()))
        with pytest.raises(Exception, match="stopped midway"):
            P.full_rebuild(spark, files, lines, warehouse, rules, now)
    assert {layer: read_layer(spark, warehouse, layer).count() for layer in before} == before
    P.full_rebuild(spark, files, lines, warehouse, rules, now)
    assert read_layer(spark, warehouse, "raw").count() == build.raw(spark, SMALL).count() > before["raw"]
