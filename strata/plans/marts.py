"""Analytic marts over silver.

Every mart is one aggregation over silver rows (all batches; a transaction
resent in several batches counts once per batch). Aggregations combine
partially on the map side, so a receiver holding a large share of the rows
sends one partial row per task through the shuffle, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import int_div
from strata.operators.ranking import ranked_top_k
from strata.plans import build
from strata.plans.gold import latest_sale_per_receiver, sales
from strata.plans.layers_sql import with_layers
from strata.schemas import MONEY, TXN_KEY

DAY_MICROS = 86_400_000_000


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def daily_volume_by_type(silver: DataFrame) -> DataFrame:
    """Rows and exact amount per UTC calendar day and transaction type."""
    return silver.groupBy(F.to_date("txn_ts").alias("txn_date"), "txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"), _sum_money("amount").alias("total_amount")
    )


def region_risk_by_batch(silver: DataFrame) -> DataFrame:
    """Rows and mean risk per batch and region (NULL region as its own group)."""
    return silver.groupBy("batch_ts", "region").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("risk_score").alias("average_risk_score")
    )


def receiver_latest_sale(silver: DataFrame) -> DataFrame:
    """Every receiver's latest sale: receiver, sender, amount, txn_ts."""
    return latest_sale_per_receiver(silver).select("receiver", "sender", "amount", "txn_ts")


def top_receivers_by_total(silver: DataFrame, k: int = 10) -> DataFrame:
    """Receivers ranked by total sale amount (ties receiver ascending), top ``k``."""
    totals = sales(silver).groupBy("receiver").agg(
        _sum_money("amount").alias("total_amount"), F.count(F.lit(1)).alias("sales")
    )
    order = [F.col("total_amount").desc(), F.col("receiver").asc()]
    return ranked_top_k(totals, order, k).select("rank", "receiver", "total_amount", "sales")


def sender_profile(silver: DataFrame) -> DataFrame:
    """Per sender: rows, exact total, distinct receivers, first and last time."""
    return silver.groupBy("sender").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money("amount").alias("total_amount"),
        F.countDistinct("receiver").alias("distinct_receivers"),
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
    )


def hot_key_share(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` receivers with most rows and their share of all silver rows."""
    counts = silver.groupBy("receiver").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    order = [F.col("rows").desc(), F.col("receiver").asc()]
    top = ranked_top_k(counts, order, k)
    return top.select("rank", "receiver", "rows", (F.col("rows") / total).cast("double").alias("share"))


def anomaly_rate_by_segment(silver: DataFrame) -> DataFrame:
    """High-risk label rate and mean risk per (age_group, purchase_pattern)."""
    return (
        silver.groupBy("age_group", "purchase_pattern")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("risk_category") == "high_risk").alias("high_risk_rows"),
            F.avg("risk_score").alias("mean_risk_score"),
        )
        .select(
            "age_group",
            "purchase_pattern",
            "rows",
            "high_risk_rows",
            (F.col("high_risk_rows") / F.col("rows")).alias("high_risk_share"),
            "mean_risk_score",
        )
    )


def transfer_edges(silver: DataFrame) -> DataFrame:
    """Sender-to-receiver edges: rows, exact total, first and last time."""
    return silver.groupBy("sender", "receiver").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_money("amount").alias("total_amount"),
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
    )


def approx_distinct_senders_by_region(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per region, one pass, mergeable sketches."""
    return silver.groupBy("region").agg(
        F.approx_count_distinct("sender", rsd).cast("long").alias("approx_senders")
    )


def approx_amount_quantiles_by_type(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of amount per type from a quantile sketch.

    The sketch's rank error is at most ``rows / accuracy``.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("txn_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("txn_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_receivers(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers holding at least ``share`` of all silver rows, with their row counts.

    Counts are exact: a map-side combined count per receiver, filtered against
    the total before anything reaches the driver, so the answer holds whatever
    the skew.
    """
    counts = silver.groupBy("receiver").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def late_arrivals(silver: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per batch: rows, rows whose transaction time is more than ``lag_days`` before the
    batch time, and the largest delay in whole seconds (rounded down)."""
    delay = F.unix_micros("batch_ts") - F.unix_micros("txn_ts")
    agg = silver.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(lag_days * DAY_MICROS)).alias("late_rows"),
        F.max(delay).alias("max_delay_micros"),
    )
    m = F.col("max_delay_micros")
    floor_seconds = int_div(m - F.pmod(m, F.lit(1_000_000)), F.lit(1_000_000))
    return agg.select("batch_ts", "rows", "late_rows", floor_seconds.alias("max_delay_seconds"))


def resent_transactions(silver: DataFrame) -> DataFrame:
    """Transaction keys present in two or more batches, with the span and whether the amount changed."""
    return (
        silver.groupBy(*TXN_KEY)
        .agg(
            F.countDistinct("batch_ts").alias("batches"),
            F.min("batch_ts").alias("first_batch_ts"),
            F.max("batch_ts").alias("last_batch_ts"),
            (F.min("amount") != F.max("amount")).alias("amount_changed"),
        )
        .where(F.col("batches") >= 2)
    )


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """Per batch and whole day of delay (batch time minus transaction time, rounded
    down; negative for transactions dated after their upload): silver rows."""
    delay = F.unix_micros("batch_ts") - F.unix_micros("txn_ts")
    days = int_div(delay - F.pmod(delay, F.lit(DAY_MICROS)), F.lit(DAY_MICROS)).cast("int")
    return silver.groupBy("batch_ts", days.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))


def receiver_concentration(silver: DataFrame, shares: tuple[float, ...] = (0.01, 0.001, 0.0001)) -> DataFrame:
    """Share of silver rows and amount held by the top ``share`` of receivers.

    Receivers are ranked by rows (descending, ties by receiver ascending); the
    top ``k = max(1, ceil(share * receivers))`` are taken. No global sort of
    receivers: a histogram of per-receiver row counts (one row per distinct
    count) locates the cut, and only the receivers tied at the cut are ordered
    by name, to take the first ones needed.
    """
    spark = silver.sparkSession
    per = silver.groupBy("receiver").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amt"))
    totals = per.agg(
        F.count(F.lit(1)).alias("receivers"), F.sum("rows").alias("n"), F.sum("amt").alias("total_amt")
    )
    hist = per.groupBy("rows").agg(F.count(F.lit(1)).alias("at"), F.sum("amt").alias("amt_at"))
    w = Window.orderBy(F.col("rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select(
        "rows",
        "at",
        F.coalesce(F.sum("at").over(w), F.lit(0)).alias("at_before"),
        F.coalesce(F.sum(F.col("rows") * F.col("at")).over(w), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("amt_at").over(w), F.lit(0)).alias("amt_before"),
    )
    wanted = spark.createDataFrame([(float(x),) for x in shares], "share double").crossJoin(totals)
    wanted = wanted.withColumn("k", F.greatest(F.lit(1), F.ceil(F.col("share") * F.col("receivers"))).cast("long"))
    cut = wanted.join(cum, (F.col("at_before") < F.col("k")) & (F.col("k") <= F.col("at_before") + F.col("at")))
    cut = cut.select(
        "share", "k", "n", "total_amt", "rows_before", "amt_before",
        F.col("rows").alias("cut_rows"), (F.col("k") - F.col("at_before")).alias("m"),
    )
    tied = per.join(cut, per["rows"] == cut["cut_rows"])
    wt = Window.partitionBy("share").orderBy("receiver")
    tie_amt = (
        tied.withColumn("pos", F.row_number().over(wt))
        .where(F.col("pos") <= F.col("m"))
        .groupBy("share")
        .agg(F.sum("amt").alias("tie_amt"))
    )
    out = cut.join(tie_amt, "share")
    top_rows = F.col("rows_before") + F.col("m") * F.col("cut_rows")
    top_amt = F.col("amt_before") + F.col("tie_amt")
    return out.select(
        "share",
        F.col("k").alias("receivers"),
        top_rows.cast("long").alias("rows"),
        (top_rows / F.col("n")).cast("double").alias("row_share"),
        (top_amt.cast("double") / F.col("total_amt").cast("double")).alias("amount_share"),
    )


MARTS = {
    "daily_volume_by_type": daily_volume_by_type,
    "region_risk_by_batch": region_risk_by_batch,
    "receiver_latest_sale": receiver_latest_sale,
    "top_receivers_by_total": top_receivers_by_total,
    "sender_profile": sender_profile,
    "hot_key_share": hot_key_share,
    "anomaly_rate_by_segment": anomaly_rate_by_segment,
    "transfer_edges": transfer_edges,
    "approx_distinct_senders_by_region": approx_distinct_senders_by_region,
    "approx_amount_quantiles_by_type": approx_amount_quantiles_by_type,
    "approx_heavy_receivers": approx_heavy_receivers,
    "late_arrivals": late_arrivals,
    "resent_transactions": resent_transactions,
    "late_arrival_profile": late_arrival_profile,
    "receiver_concentration": receiver_concentration,
}


def _job(mart):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return mart(build.silver(spark, folder))

    run.__name__ = mart.__name__ + "_job"
    run.__doc__ = f"{mart.__doc__.splitlines()[0]} Built from the landing export in ``folder``."
    return run


daily_volume_by_type_job = _job(daily_volume_by_type)
region_risk_by_batch_job = _job(region_risk_by_batch)
receiver_latest_sale_job = _job(receiver_latest_sale)
top_receivers_by_total_job = _job(top_receivers_by_total)
sender_profile_job = _job(sender_profile)
hot_key_share_job = _job(hot_key_share)
anomaly_rate_by_segment_job = _job(anomaly_rate_by_segment)
transfer_edges_job = _job(transfer_edges)
approx_distinct_senders_by_region_job = _job(approx_distinct_senders_by_region)
approx_amount_quantiles_by_type_job = _job(approx_amount_quantiles_by_type)
approx_heavy_receivers_job = _job(approx_heavy_receivers)
late_arrivals_job = _job(late_arrivals)
resent_transactions_job = _job(resent_transactions)
late_arrival_profile_job = _job(late_arrival_profile)
receiver_concentration_job = _job(receiver_concentration)


# Reference SQL (DuckDB dialect) over the landing export, used by the tests.

DAILY_VOLUME_BY_TYPE_SQL = with_layers(
    """SELECT CAST(timezone('UTC', txn_ts) AS DATE) AS txn_date, txn_type, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount
FROM silver GROUP BY ALL"""
)

REGION_RISK_BY_BATCH_SQL = with_layers(
    "SELECT batch_ts, region, count(*) AS rows, avg(risk_score) AS average_risk_score FROM silver GROUP BY ALL"
)

RECEIVER_LATEST_SALE_SQL = with_layers(
    """SELECT receiver, sender, amount, txn_ts FROM silver WHERE txn_type = 'sale'
QUALIFY row_number() OVER (PARTITION BY receiver ORDER BY txn_ts DESC, amount DESC, sender) = 1"""
)

TOP_RECEIVERS_BY_TOTAL_SQL = with_layers(
    """SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, receiver) AS INTEGER) AS rank,
       receiver, total_amount, sales
FROM (SELECT receiver, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount, count(*) AS sales
      FROM silver WHERE txn_type = 'sale' GROUP BY receiver)
QUALIFY rank <= 10"""
)

SENDER_PROFILE_SQL = with_layers(
    """SELECT sender, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount,
       count(DISTINCT receiver) AS distinct_receivers, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM silver GROUP BY sender"""
)

HOT_KEY_SHARE_SQL = with_layers(
    """SELECT CAST(row_number() OVER (ORDER BY rows DESC, receiver) AS INTEGER) AS rank, receiver, rows,
       rows / (SELECT count(*) FROM silver) AS share
FROM (SELECT receiver, count(*) AS rows FROM silver GROUP BY receiver)
QUALIFY rank <= 10"""
)

ANOMALY_RATE_BY_SEGMENT_SQL = with_layers(
    """SELECT age_group, purchase_pattern, count(*) AS rows,
       count(*) FILTER (WHERE risk_category = 'high_risk') AS high_risk_rows,
       count(*) FILTER (WHERE risk_category = 'high_risk') / count(*) AS high_risk_share,
       avg(risk_score) AS mean_risk_score
FROM silver GROUP BY ALL"""
)

TRANSFER_EDGES_SQL = with_layers(
    """SELECT sender, receiver, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount,
       min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts
FROM silver GROUP BY ALL"""
)

LATE_ARRIVALS_SQL = with_layers(
    """SELECT batch_ts, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(batch_ts) - epoch_us(txn_ts) > 2 * 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(batch_ts) - epoch_us(txn_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM silver GROUP BY batch_ts"""
)

RESENT_TRANSACTIONS_SQL = with_layers(
    """SELECT txn_ts, sender, receiver, count(DISTINCT batch_ts) AS batches,
       min(batch_ts) AS first_batch_ts, max(batch_ts) AS last_batch_ts,
       count(DISTINCT amount) > 1 AS amount_changed
FROM silver GROUP BY ALL HAVING count(DISTINCT batch_ts) >= 2"""
)

LATE_ARRIVAL_PROFILE_SQL = with_layers(
    """SELECT batch_ts, CAST(floor((epoch_us(batch_ts) - epoch_us(txn_ts)) / 86400000000) AS INTEGER) AS delay_days,
       count(*) AS rows
FROM silver GROUP BY ALL"""
)

RECEIVER_CONCENTRATION_SQL = with_layers(
    """, per AS (SELECT receiver, count(*) AS rows, sum(amount) AS amt FROM silver GROUP BY receiver),
ranked AS (SELECT *, row_number() OVER (ORDER BY rows DESC, receiver) AS pos FROM per),
t AS (SELECT count(*) AS r, sum(rows) AS n, sum(amt) AS a FROM per),
s AS (SELECT unnest([0.01, 0.001, 0.0001]) AS share),
k AS (SELECT share, greatest(1, CAST(ceil(share * r) AS BIGINT)) AS k, n, a FROM s, t)
SELECT k.share, k.k AS receivers, sum(rows)::BIGINT AS rows, sum(rows) / k.n AS row_share,
       CAST(sum(amt) AS DOUBLE) / CAST(k.a AS DOUBLE) AS amount_share
FROM k JOIN ranked ON ranked.pos <= k.k GROUP BY k.share, k.k, k.n, k.a"""
)

# Exact answers the approximate marts are checked against.
EXACT_DISTINCT_SENDERS_BY_REGION_SQL = with_layers(
    "SELECT region, count(DISTINCT sender) AS senders FROM silver GROUP BY region"
)
EXACT_HEAVY_RECEIVERS_SQL = with_layers(
    """SELECT receiver, count(*) AS rows, (SELECT count(*) FROM silver) AS n FROM silver GROUP BY receiver"""
)
