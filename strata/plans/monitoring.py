"""Does the risk score still tell high-risk transactions apart, and has it moved?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import build
from strata.plans.layers_sql import with_layers
from strata.plans.upsert import SILVER_UPSERT_SQL, silver_upsert

HIGH_RISK = "high_risk"


def risk_score_monitor(transactions: DataFrame) -> DataFrame:
    """``month, rows, high_risk_rows, separation, shift`` of each month with scored and labelled transactions.

    ``separation``: the chance that a random high-risk row scores above a random
    other one, a tie counting half; NULL without both. ``shift``: the largest
    difference between the score's distributions in this month and in the one
    before it in the result. Rows are first counted by month and score, so the
    ordered part works on one row for each score.
    """
    scored = transactions.where("risk_score is not null and risk_category is not null and txn_ts is not null")
    high = F.count_if(F.col("risk_category") == HIGH_RISK)
    counts = scored.groupBy(F.trunc("txn_ts", "month").alias("month"), "risk_score").agg(F.count(F.lit(1)).alias("n"), high.alias("high"))
    totals = counts.groupBy("month").agg(F.sum("n").alias("rows"), F.sum("high").alias("high_risk_rows"))
    # One row for each month.
    totals = totals.withColumn("next", F.lead("month").over(Window.orderBy("month")))

    other = F.col("n") - F.col("high")
    upto = F.sum(other).over(Window.partitionBy("month").orderBy("risk_score"))
    wins = counts.withColumn("wins", F.col("high") * (2 * upto - other)).groupBy("month").agg(F.sum("wins").alias("wins"))
    pairs = 2 * F.col("high_risk_rows") * (F.col("rows") - F.col("high_risk_rows"))

    share = counts.join(totals, "month").withColumn("share", F.col("n") / F.col("rows"))
    both = share.select("month", "risk_score", "share").unionByName(
        share.where("next is not null").select(F.col("next").alias("month"), "risk_score", (-F.col("share")).alias("share"))
    )
    gap = F.abs(F.sum("share").over(Window.partitionBy("month").orderBy("risk_score")))
    shift = both.groupBy("month", "risk_score").agg(F.sum("share").alias("share")).withColumn("gap", gap)
    moved = shift.groupBy("month").agg(F.max("gap").alias("shift"))
    first = totals.agg(F.min("month")).scalar()
    return (
        totals.join(wins, "month")
        .join(moved, "month")
        .select("month", "rows", "high_risk_rows", F.try_divide("wins", pairs).alias("separation"), F.when(F.col("month") != first, F.col("shift")).alias("shift"))
    )


def risk_score_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    return risk_score_monitor(silver_upsert(build.silver(spark, folder)))


RISK_SCORE_MONITOR_SQL = with_layers(
    f""", scored AS (SELECT date_trunc('month', txn_ts)::DATE AS month, risk_score AS x, risk_category = 'high_risk' AS high
  FROM ({SILVER_UPSERT_SQL[SILVER_UPSERT_SQL.index("SELECT * FROM silver QUALIFY"):]}) WHERE risk_score IS NOT NULL AND risk_category IS NOT NULL),
months AS (SELECT month, count(*) AS rows, count(*) FILTER (high) AS high_risk_rows, lag(month) OVER (ORDER BY month) AS before FROM scored GROUP BY month),
ranked AS (SELECT month, high, rank() OVER w AS lo, count(*) OVER (PARTITION BY month, x) AS ties
  FROM scored WINDOW w AS (PARTITION BY month ORDER BY x)),
u AS (SELECT month, sum(lo + (ties - 1) / 2.0) FILTER (high) AS ranks FROM ranked GROUP BY month),
points AS (SELECT DISTINCT m.month, m.before, s.x FROM months m JOIN scored s ON s.month IN (m.month, m.before)),
shares AS (SELECT p.month, p.x, abs((SELECT avg((s.x <= p.x)::INT) FROM scored s WHERE s.month = p.month) - (SELECT avg((s.x <= p.x)::INT) FROM scored s WHERE s.month = p.before)) AS gap FROM points p)
SELECT m.month, m.rows, m.high_risk_rows,
  CASE WHEN high_risk_rows > 0 AND high_risk_rows < rows THEN (ranks - high_risk_rows * (high_risk_rows + 1) / 2.0) / (high_risk_rows * (rows - high_risk_rows)) END AS separation,
  (SELECT max(gap) FROM shares s WHERE s.month = m.month) AS shift
FROM months m JOIN u USING (month)"""
)
