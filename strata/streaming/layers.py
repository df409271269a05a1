"""Streaming bronze, silver, gold 1, the per-batch audit, hourly volume and dedup.

Bronze and silver are driven by the batch ledger as a change feed: every ledger
append is a new file naming finished raw batches, so each raw batch arrives
whole and in order, and a micro-batch rebuilds exactly those batches, so a replay
replaces what it wrote before. The streams over
silver work alike: what a batch adds is stored under its ``batch_ts``, and totals
are taken from these parts, so no batch is counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.ranking import keep_first
from strata.plans.layers import bronze_from_raw, gather_batches, silver_from_bronze, silver_order
from strata.plans.quality import Rule, batch_audit
from strata.schemas import BATCH_COLUMN, BRONZE_TABLE, SILVER_TABLE, TXN_KEY
from strata.session import use_utc
from strata.sinks import ledger
from strata.sinks.ledger import LEDGER_SCHEMA
from strata.sinks.snapshots import replace_in_turn
from strata.sinks.tables import Warehouse, read_layer, read_or_empty, write_batches
from strata.sinks.versions import as_micros, current, in_batches, stage

#: Uploads mostly bring transactions of the last month; older ones are late.
LATE_AFTER = dt.timedelta(days=31)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def finished_batch_stream(spark: SparkSession, warehouse: Warehouse, layer: str) -> DataFrame:
    """Batches as the given layer finishes them, read from the ledger's files."""
    return (
        spark.readStream.schema(LEDGER_SCHEMA)
        .parquet(warehouse.ledger)
        .where(F.col("layer") == layer)
        .select(BATCH_COLUMN)
    )


def build_bronze_silver(spark: SparkSession, warehouse: Warehouse, batches: Sequence[dt.datetime]) -> None:
    """Type, deduplicate, validate and normalise the given raw batches into bronze and silver."""
    if not batches:
        return
    use_utc(spark)
    raw = read_layer(spark, warehouse, "raw").where(in_batches(map(as_micros, batches)))
    write_batches(bronze_from_raw(raw), warehouse.bronze, batches, gathered=True)
    ledger.record(spark, warehouse, "bronze", list(batches))
    bronze = read_layer(spark, warehouse, "bronze").where(in_batches(map(as_micros, batches)))
    bronze = gather_batches(bronze, current(spark, warehouse.bronze).batches)
    write_batches(silver_from_bronze(bronze), warehouse.silver, batches, gathered=True)
    ledger.record(spark, warehouse, "silver", list(batches))


def start_bronze_silver(
    spark: SparkSession, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append bronze and silver for each raw batch as it is finished."""
    stream = finished_batch_stream(spark, warehouse, "raw")
    writer = stream.writeStream.foreachBatch(
        lambda df, _e: build_bronze_silver(df.sparkSession, warehouse, ledger.times(df))
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_on_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    handle: Callable[[SparkSession, Sequence[dt.datetime]], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Call ``handle`` with the batches that silver finishes, oldest first."""
    stream = finished_batch_stream(spark, warehouse, "silver")
    writer = stream.writeStream.foreachBatch(
        lambda df, _e: handle(df.sparkSession, ledger.times(df))
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


REGION_PART_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("risk_sum", T.DoubleType()),
        T.StructField("risk_rows", T.LongType()),
        T.StructField(BATCH_COLUMN, T.TimestampType()),
    ]
)


def update_region_risk(spark: SparkSession, warehouse: Warehouse, batches: Sequence[dt.datetime]) -> None:
    """Store each batch's risk sums per region, then replace the result table batch by batch.

    However many batches come at once, one job works out the table after each of them.
    """
    if not batches:
        return
    use_utc(spark)
    rows = read_layer(spark, warehouse, "silver").where(in_batches(map(as_micros, batches)))
    parts = rows.groupBy(BATCH_COLUMN, "region").agg(
        F.sum("risk_score").alias("risk_sum"), F.count("risk_score").alias("risk_rows")
    )
    path = warehouse.path("gold", "region_risk_by_batch")
    write_batches(parts, path)
    # Parts of other batches count from the first turn on, those of ``batches`` from their own.
    turns = spark.createDataFrame(list(zip(batches, range(1, len(batches) + 1))), f"{BATCH_COLUMN} timestamp, turn int")
    known = read_or_empty(spark, path, REGION_PART_SCHEMA).join(F.broadcast(turns), BATCH_COLUMN, "left")
    known = known.groupBy("region", F.coalesce("turn", F.lit(1)).alias("since")).agg(F.sum("risk_sum").alias("s"), F.sum("risk_rows").alias("n"))
    order = Window.partitionBy("region").orderBy("since")
    until = F.lead("since", 1, len(batches) + 1).over(order) - 1
    mean = F.try_divide(F.sum("s").over(order), F.sum("n").over(order)).alias("average_risk_score")
    states = known.select("region", mean, "since", until.alias("until"))
    states = states.select("region", "average_risk_score", F.explode(F.sequence("since", "until")).alias("turn"))
    replace_in_turn(states, "turn", warehouse.gold("region_risk_average_live"))


def start_region_risk(
    spark: SparkSession, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the result table ``gold/region_risk_average_live`` complete after every batch."""
    return start_on_silver(spark, warehouse, lambda s, b: update_region_risk(s, warehouse, b), checkpoint, available_now)


BATCH_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("error_rows", T.LongType()),
        T.StructField("error_pct", T.DoubleType()),
        T.StructField("compliance_pct", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField(BATCH_COLUMN, T.TimestampType()),
    ]
)


def audit_batches(spark: SparkSession, warehouse: Warehouse, rules: Sequence[Rule], batches: Sequence[dt.datetime]) -> None:
    """Audit the given batches; rewrite their report rows and their blocked flags."""
    if not batches:
        return
    use_utc(spark)
    sel = in_batches(map(as_micros, batches))
    tables = {
        BRONZE_TABLE: read_layer(spark, warehouse, "bronze").where(sel),
        SILVER_TABLE: read_layer(spark, warehouse, "silver").where(sel),
    }
    report = batch_audit(tables, rules).cache()
    write_batches(report.drop("critical"), warehouse.path("quality", "batch_report"))
    flags = report.groupBy(BATCH_COLUMN).agg(
        F.max((F.col("critical") & (F.col("status") == "FAIL")).cast("int")).cast("boolean").alias("blocked")
    )
    write_batches(flags, warehouse.path("quality", "batch_gate"))
    report.unpersist()


def start_quality_audit(
    spark: SparkSession, warehouse: Warehouse, rules: Sequence[Rule], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Audit each batch when silver finishes it."""
    return start_on_silver(spark, warehouse, lambda s, b: audit_batches(s, warehouse, rules, b), checkpoint, available_now)


HOUR_PART_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("late_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(38, 9)),
        T.StructField(BATCH_COLUMN, T.TimestampType()),
    ]
)


def update_hourly_volume(
    spark: SparkSession, warehouse: Warehouse, batches: Sequence[dt.datetime], delay: dt.timedelta = LATE_AFTER
) -> None:
    """Store each batch's rows and amount per event-time hour; a replayed batch replaces its own.

    A row is late when its time lies more than ``delay`` before its batch's. Late
    rows count in their hour like any other, and in ``late_count`` besides.
    """
    if not batches:
        return
    use_utc(spark)
    rows = read_layer(spark, warehouse, "silver").where(in_batches(map(as_micros, batches)))
    parts = rows.groupBy(BATCH_COLUMN, F.date_trunc("hour", "txn_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("txn_ts") < F.col(BATCH_COLUMN) - F.lit(delay)).alias("late_count"),
        F.sum("amount").cast("decimal(38,9)").alias("total_amount"),
    )
    write_batches(parts, warehouse.path("gold", "hourly_volume_by_batch"))


def hourly_volume(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rows, late rows and amount per hour over all batches the stream has taken."""
    parts = read_or_empty(spark, warehouse.path("gold", "hourly_volume_by_batch"), HOUR_PART_SCHEMA)
    return (
        parts.groupBy("hour_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast("decimal(38,9)").alias("total_amount"),
            F.sum("late_count").alias("late_count"),
        )
        .select("hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"), "txn_count", "total_amount", "late_count")
    )


def start_hourly_volume(
    spark: SparkSession, warehouse: Warehouse, checkpoint: str, delay: dt.timedelta = LATE_AFTER, available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly counts that :func:`hourly_volume` adds up."""
    return start_on_silver(
        spark, warehouse, lambda s, b: update_hourly_volume(s, warehouse, b, delay), checkpoint, available_now
    )


def write_first_seen(spark: SparkSession, warehouse: Warehouse, batches: Sequence[dt.datetime]) -> None:
    """Store the rows of ``batches`` whose transaction key no earlier batch holds.

    Of the new rows, one pass keeps the first of each key. Earlier batches that are
    not among ``batches`` are searched only within the event times of the new rows,
    since copies of a transaction share it; the files' statistics narrow this range
    down, and a very late row widens it. Silver alone decides, so the result does not
    depend on how batches are grouped, and a replayed batch gives the same rows.
    """
    if not batches:
        return
    use_utc(spark)
    silver, table = read_layer(spark, warehouse, "silver"), current(spark, warehouse.silver)
    taken = {as_micros(b) for b in batches}
    new = silver.where(in_batches(taken))
    # Addresses that differed in case only are equal by now, so a batch can hold a key twice.
    unique = keep_first(new, TXN_KEY, [F.col(BATCH_COLUMN), *silver_order(new)])
    if others := [b for b in table.batches if b < max(taken) and b not in taken]:
        first, last = new.agg(F.unix_micros(F.min("txn_ts")), F.unix_micros(F.max("txn_ts"))).first()
        if first is None:
            return
        near = F.col("txn_ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        old = silver.where(near & in_batches(others)).select(*TXN_KEY, BATCH_COLUMN)
        seen = F.col(f"old.{BATCH_COLUMN}") < F.col(f"new.{BATCH_COLUMN}")
        for c in TXN_KEY:
            seen = seen & (F.col(f"old.{c}") == F.col(f"new.{c}"))
        unique = unique.alias("new").join(old.alias("old"), seen, "left_anti")
    # Rows lie by key now. Sorted files let readers of a batch skip most of the rest, without moving rows again.
    stage(unique.sortWithinPartitions(BATCH_COLUMN), warehouse.path("silver", "transactions_unique"), by_batch=False).add(taken)


def start_dedup(
    spark: SparkSession, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each batch's first-seen silver rows to ``silver/transactions_unique``."""
    return start_on_silver(spark, warehouse, lambda s, b: write_first_seen(s, warehouse, b), checkpoint, available_now)


#: A receiver is blocked from the first batch on in which it got a payment of these types.
BLOCKING_TYPES = ["phishing", "scam"]
BLOCKED_SCHEMA = T.StructType([T.StructField("receiver", T.StringType()), T.StructField(BATCH_COLUMN, T.TimestampType())])


def alert_on_blocked(spark: SparkSession, warehouse: Warehouse, batches: Sequence[dt.datetime]) -> None:
    """Store the receivers that the given batches block, and alerts for payments to those blocked before.

    Both are kept by batch, so a batch that comes twice replaces what it gave before.
    """
    if not batches:
        return
    use_utc(spark)
    rows = read_layer(spark, warehouse, "silver").where(in_batches(map(as_micros, batches)))
    path = warehouse.path("gold", "blocklist")
    write_batches(rows.where(F.col("txn_type").isin(BLOCKING_TYPES)).select("receiver", BATCH_COLUMN).distinct(), path, batches)
    blocked = read_or_empty(spark, path, BLOCKED_SCHEMA).groupBy("receiver").agg(F.min(BATCH_COLUMN).alias("blocked_since"))
    alerts = rows.join(blocked, "receiver").where(F.col(BATCH_COLUMN) > F.col("blocked_since"))
    write_batches(alerts.select("txn_ts", "sender", "receiver", "amount", "txn_type", BATCH_COLUMN, "blocked_since"), warehouse.path("gold", "blocklist_alerts"), batches)


def start_blocklist_alerts(spark: SparkSession, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to ``gold/blocklist_alerts`` as silver finishes batches."""
    return start_on_silver(spark, warehouse, lambda s, b: alert_on_blocked(s, warehouse, b), checkpoint, available_now)
