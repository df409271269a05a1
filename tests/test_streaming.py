"""Streaming layers: final tables equal the batch layers; restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from strata.plans import build
from strata.plans import runs as P
from strata.plans.layers_sql import SILVER_SQL
from strata.plans.quality import rules_from_table
from strata.schemas import TXN_COLUMNS
from strata.session import work_dir
from strata.sinks.tables import Warehouse, read_layer, write_batches
from strata.sinks.versions import current, data_files, read_table
from strata.sources import landing
from strata.streaming import jobs as J
from strata.streaming import layers as S
from tests.conftest import SF, SMALL, compare


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_bronze_silver_stream_restarts_without_loss_or_repeats(spark):
    wh = Warehouse(work_dir(spark, "stream_restart"))
    files, rows = build.landing_files(spark, SF), build.landing_rows(spark, SF)
    P.ensure_layers(spark, wh)
    ck = wh.path("_checkpoints", "bs")
    # Two batches arrive, the stream runs and stops; the rest arrive; it restarts.
    P.ingest_tables(spark, files, rows, wh, max_batches=2)
    _run(S.start_bronze_silver(spark, wh, ck))
    P.ingest_tables(spark, files, rows, wh)
    _run(S.start_bronze_silver(spark, wh, ck))
    _run(S.start_bronze_silver(spark, wh, ck))
    compare(read_layer(spark, wh, "silver").select(*TXN_COLUMNS), SILVER_SQL)


def test_stream_quality_audit_per_batch(spark):
    out = J.stream_quality_audit(spark, SF)
    rules = rules_from_table(landing.read_table(spark, SF, "quality_rules"))
    silver = build.silver(spark, SF)
    batches = silver.select("batch_ts").distinct().count()
    silver_rules = [r for r in rules if r.table_name == "silver.transactions"]
    assert out.where(F.col("table_name") == "silver.transactions").count() == batches * len(silver_rules)
    per_batch = {r["batch_ts"]: r["count"] for r in silver.groupBy("batch_ts").count().collect()}
    for r in out.where(F.col("table_name") == "silver.transactions").collect():
        assert r["total_rows"] == per_batch[r["batch_ts"]]


def test_hourly_volume_counts_every_row(spark):
    out = J.stream_hourly_volume(spark, SF)
    silver = build.silver(spark, SF)
    assert out.agg(F.sum("txn_count")).first()[0] == silver.count()
    exact = silver.groupBy(F.date_trunc("hour", "txn_ts").alias("h")).count()
    got = out.select(F.col("hour_start").alias("h"), F.col("txn_count").alias("count"))
    assert exact.exceptAll(got).count() == 0


def test_dedup_across_batches_keeps_one_per_key(spark):
    out = J.stream_dedup_across_batches(spark, SF)
    silver = build.silver(spark, SF)
    assert out.count() == silver.select("txn_ts", "sender", "receiver").distinct().count()


def test_first_seen_rows_of_many_batches_share_files(spark):
    wh = Warehouse(work_dir(spark, "first_seen"))
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    # Made-up silver rows: payment 1 comes in every batch, payment n + 1 in batch n only.
    rows = [(day(1), "a", f"r{k}", n, day(n)) for n in range(1, 21) for k in (1, n + 1)]
    write_batches(spark.createDataFrame(rows, "txn_ts timestamp, sender string, receiver string, amount long, batch_ts timestamp"), wh.silver)
    path = wh.path("silver", "transactions_unique")
    S.write_first_seen(spark, wh, [day(n) for n in range(1, 21)])
    first = sorted(r[:] for r in read_table(spark, path).select("receiver", "amount").collect())
    assert first == sorted([("r1", 1), *((f"r{n + 1}", n) for n in range(1, 21))])
    assert data_files(spark, path, current(spark, path).parts).count() < 20
    S.write_first_seen(spark, wh, [day(7), day(9)])
    assert sorted(r[:] for r in read_table(spark, path).select("receiver", "amount").collect()) == first


def test_region_risk_is_complete_after_every_batch(spark):
    wh = Warehouse(work_dir(spark, "region_turns"))
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    risks = [("a", 10.0, day(1)), ("b", 20.0, day(2)), ("a", 30.0, day(3)), (None, None, day(3)), ("b", 40.0, day(4))]
    write_batches(spark.createDataFrame(risks, "region string, risk_score double, batch_ts timestamp"), wh.silver)
    S.update_region_risk(spark, wh, [day(1)])
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("turns", "")
    S.update_region_risk(spark, wh, [day(2), day(3), day(4)])
    few = len(jobs.getJobIdsForGroup("turns"))
    spark.sparkContext.setJobGroup("more-turns", "")
    S.update_region_risk(spark, wh, [day(n) for n in range(1, 29)])
    more = len(jobs.getJobIdsForGroup("more-turns"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert more <= few + 2
    folders = sorted(glob.glob(wh.gold("region_risk_average_live") + "/version-*"))
    read = [{r["region"]: r["average_risk_score"] for r in spark.read.parquet(f).collect()} for f in folders]
    assert read[:4] == [{"a": 10}, {"a": 10, "b": 20}, {"a": 20, "b": 20, None: None}, {"a": 20, "b": 30, None: None}]
    assert len(read) == 32 and read[4:8] == read[:4] and read[-1] == read[3]


def test_late_rows_stay_in_their_hour(spark):
    wh = J._with_silver(spark, SMALL, "late")
    batches = [r[0] for r in read_layer(spark, wh, "silver").select("batch_ts").distinct().collect()]
    S.update_hourly_volume(spark, wh, batches, dt.timedelta(0))
    total = S.hourly_volume(spark, wh).agg(F.sum("txn_count"), F.sum("late_count")).first()
    silver = read_layer(spark, wh, "silver")
    assert tuple(total) == (silver.count(), silver.where("txn_ts < batch_ts").count())


def test_alerts_do_not_depend_on_replays(spark):
    wh = J._with_silver(spark, SMALL, "alerts")
    batches = sorted(r[0] for r in read_layer(spark, wh, "silver").select("batch_ts").distinct().collect())
    for group in (batches[:2], batches[1:], batches[-1:], batches[:1]):
        S.alert_on_blocked(spark, wh, group)
    compare(read_table(spark, wh.path("gold", "blocklist_alerts")), J.STREAM_BLOCKLIST_ALERTS_SQL, SMALL)
