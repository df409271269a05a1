"""Gold tables replayed over time: each mart as it stood after every silver batch.

``region_risk_as_of_batch`` keeps per-(batch, region) partial sums and runs a
prefix sum over batches. ``top_sales_as_of_batch`` never materialises every
receiver at every batch: each receiver's latest sale is a state valid from the
batch that set it until the batch that replaced it. Validity intervals are cut
into aligned power-of-two blocks of time (at most two per level), each block
keeps only its three best states, and a batch looks up the blocks that contain
it, one per level. Work and shuffle grow with states plus batches times levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import keep_first
from strata.plans import build
from strata.plans.gold import SALE
from strata.plans.layers_sql import with_layers
from strata.session import write_work_table

# Batch times are placed on a fixed integer axis: microseconds since
# 0001-01-01T00:00:00Z, which keeps every valid timestamp in [0, 2^LEVELS).
AXIS_ORIGIN_MICROS = -62135596800 * 1_000_000
LEVELS = 59


def region_risk_as_of_batch(silver: DataFrame) -> DataFrame:
    """For each silver batch b: mean risk per region over rows with batch_ts <= b."""
    per = silver.groupBy("batch_ts", "region").agg(
        F.sum("risk_score").alias("s"), F.count("risk_score").alias("c")
    )
    batches = silver.select(F.col("batch_ts").alias("as_of_batch_ts")).distinct()
    # One row per region: the planner broadcasts it when its measured size is
    # small (adaptive execution re-checks at run time) and otherwise plans a
    # nested-loop join of two aggregates whose product is the output itself.
    first = per.groupBy("region").agg(F.min("batch_ts").alias("first_batch"))
    grid = batches.join(first, F.col("as_of_batch_ts") >= F.col("first_batch")).select(
        "as_of_batch_ts", F.col("region").alias("g_region")
    )
    parts = per.select(F.col("batch_ts"), F.col("region").alias("p_region"), "s", "c")
    cond = (F.col("as_of_batch_ts") == F.col("batch_ts")) & F.col("g_region").eqNullSafe(F.col("p_region"))
    dense = grid.join(parts, cond, "left").select("as_of_batch_ts", F.col("g_region").alias("region"), "s", "c")
    # Two-level prefix sum, so no task holds a region's whole history: running
    # sums within each (region, day), plus each day's offset from a short window
    # over the day totals of its region.
    dense = dense.withColumn("day", F.date_trunc("day", "as_of_batch_ts"))
    day_totals = dense.groupBy("region", "day").agg(F.sum("s").alias("ds"), F.sum("c").alias("dc"))
    before = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_totals.select(
        F.col("region").alias("o_region"),
        F.col("day").alias("o_day"),
        F.coalesce(F.sum("ds").over(before), F.lit(0.0)).alias("s0"),
        F.coalesce(F.sum("dc").over(before), F.lit(0)).alias("c0"),
    )
    within = (
        Window.partitionBy("region", "day")
        .orderBy("as_of_batch_ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = dense.select(
        "as_of_batch_ts",
        "region",
        "day",
        F.coalesce(F.sum("s").over(within), F.lit(0.0)).alias("s_in"),
        F.coalesce(F.sum("c").over(within), F.lit(0)).alias("c_in"),
    )
    cond = F.col("region").eqNullSafe(F.col("o_region")) & (F.col("day") == F.col("o_day"))
    total = run.join(offsets, cond).select(
        "as_of_batch_ts",
        "region",
        (F.col("s_in") + F.col("s0")).alias("s"),
        (F.col("c_in") + F.col("c0")).alias("c"),
    )
    return total.select(
        "as_of_batch_ts", "region", F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("average_risk_score")
    )


def _latest_in_batches(silver: DataFrame) -> DataFrame:
    """Each receiver's latest sale in each batch; batches also have one row that is not ``sold``, if they hold other types."""
    sold = F.coalesce(F.col("txn_type") == SALE, F.lit(False))
    rows = silver.select("batch_ts", sold.alias("sold"), F.when(sold, F.col("receiver")).alias("receiver"), "txn_ts", "amount")
    return keep_first(rows, ["sold", "receiver", "batch_ts"], [F.col("txn_ts").desc(), F.col("amount").desc()])


def _receiver_states(latest: DataFrame) -> DataFrame:
    """Each receiver's latest-sale state changes: (receiver, start, end, txn_ts, amount).

    ``start`` is the batch that set the state, ``end`` the batch that replaced it
    (NULL while it is current).
    """
    best_in_batch = latest.where("sold").select("receiver", "batch_ts", F.struct("txn_ts", "amount").alias("own"))
    w = Window.partitionBy("receiver").orderBy("batch_ts")
    running = best_in_batch.withColumn(
        "state", F.max("own").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("prev", F.lag("state").over(w))
    changes = running.where(F.col("prev").isNull() | (F.col("state") != F.col("prev")))
    return changes.select(
        "receiver",
        F.col("batch_ts").alias("start"),
        F.lead("batch_ts").over(w).alias("end"),
        F.col("state.txn_ts").alias("txn_ts"),
        F.col("state.amount").alias("amount"),
    )


def _shl(c: Column, k: Column) -> Column:
    return F.call_function("shiftleft", c.cast("long"), k.cast("int"))


def _shr(c: Column, k: Column) -> Column:
    return F.call_function("shiftright", c.cast("long"), k.cast("int"))


def _one(k: Column) -> Column:
    return _shl(F.lit(1), k)


def _inside(k: Column, j: Column, a: Column, b: Column) -> Column:
    """Block (k, j), covering [j * 2^k, (j + 1) * 2^k), lies inside [a, b)."""
    lo = _shl(j, k)
    return (lo >= a) & (lo + _one(k) <= b)


def canonical_blocks(df: DataFrame, a: str, b: str, levels: int) -> DataFrame:
    """One row per aligned block (columns ``k``, ``j``) of the exact tiling of [a, b).

    A block is canonical when it lies inside [a, b) and its parent does not; per
    level only the blocks at the two ends of the interval can qualify, so each
    interval yields at most two blocks per level. Integer shifts only, so the
    arithmetic is exact over the whole 64-bit axis.
    """
    lo, hi = F.col(a), F.col(b)
    per_level = df.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    k = F.col("k")
    left = _shr(lo + _one(k) - F.lit(1), k)
    right = _shr(hi, k) - F.lit(1)
    cand = per_level.withColumn("j", F.explode(F.array_distinct(F.array(left, right))))
    j = F.col("j")
    parent_inside = _inside(k + F.lit(1), _shr(j, F.lit(1)), lo, hi)
    return cand.where(_inside(k, j, lo, hi) & ((k == F.lit(levels)) | ~parent_inside))


def _on_axis(time: str) -> Column:
    return F.unix_micros(time) - F.lit(AXIS_ORIGIN_MICROS)


def _largest_at(states: DataFrame, batches: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest of ``states`` at each of ``batches``, with their ``rank``."""
    blocks = canonical_blocks(states, "a", "b", LEVELS).select("receiver", "txn_ts", "amount", "k", "j")
    order = [F.col("amount").desc(), F.col("receiver").asc()]
    w = Window.partitionBy("k", "j").orderBy(*order)
    best = blocks.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k).drop("r")
    path = batches.select(
        "as_of_batch_ts",
        F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("k"),
    ).withColumn("j", _shr(_on_axis("as_of_batch_ts"), F.col("k")))
    cand = path.join(best, ["k", "j"])
    wb = Window.partitionBy("as_of_batch_ts").orderBy(*order)
    return cand.withColumn("rank", F.row_number().over(wb).cast("int")).where(F.col("rank") <= k)


def top_sales_as_of_batch(silver: DataFrame, k: int = 3) -> DataFrame:
    """For each silver batch b: gold 2 computed on silver rows with batch_ts <= b.

    Where ``k`` of the largest hundredth of all states are valid, no smaller one
    can be among the first ``k``. So only these are cut into blocks, and all states
    only for the batches that this leaves open, mostly the first ones.
    """
    latest, _ = write_work_table(_latest_in_batches(silver), "latest-sales")
    batches = latest.select(F.col("batch_ts").alias("as_of_batch_ts")).distinct()
    end = F.coalesce(_on_axis("end"), F.lit(1 << LEVELS))
    states = _receiver_states(latest).select("receiver", "txn_ts", "amount", _on_axis("start").alias("a"), end.alias("b"))
    states, _ = write_work_table(states, "sale-states")
    large = states.agg(F.percentile_approx("amount", 0.99)).first()[0]
    first, _ = write_work_table(_largest_at(states.where(F.col("amount") >= F.lit(large)), batches, k), "largest-sales")
    settled = first.where(F.col("rank") == k).select("as_of_batch_ts")
    left, _ = write_work_table(batches.join(settled, "as_of_batch_ts", "left_anti"), "open-batches")
    since, until = left.agg(F.min(_on_axis("as_of_batch_ts")), F.max(_on_axis("as_of_batch_ts"))).first()
    valid = states.where((F.col("a") <= F.lit(until)) & (F.col("b") > F.lit(since)))
    ranked = first.join(settled, "as_of_batch_ts", "left_semi").unionByName(_largest_at(valid, left, k).select(*first.columns))
    return ranked.select(
        "as_of_batch_ts",
        "rank",
        F.col("receiver").alias("address_receiver"),
        F.col("amount").alias("value"),
        F.col("txn_ts").alias("date_hour_transaction"),
    )


def region_risk_as_of_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_risk_as_of_batch(build.silver(spark, folder))


def top_sales_as_of_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_sales_as_of_batch(build.silver(spark, folder))


# Brute-force reference SQL (DuckDB dialect): every batch re-reads all earlier rows.

REGION_RISK_AS_OF_BATCH_SQL = with_layers(
    """, b AS (SELECT DISTINCT batch_ts AS as_of_batch_ts FROM silver)
SELECT b.as_of_batch_ts, s.region, avg(s.risk_score) AS average_risk_score
FROM b JOIN silver s ON s.batch_ts <= b.as_of_batch_ts GROUP BY ALL"""
)

TOP_SALES_AS_OF_BATCH_SQL = with_layers(
    """, b AS (SELECT DISTINCT batch_ts AS as_of_batch_ts FROM silver),
latest AS (
  SELECT b.as_of_batch_ts, s.receiver, s.amount, s.txn_ts
  FROM b JOIN silver s ON s.batch_ts <= b.as_of_batch_ts AND s.txn_type = 'sale'
  QUALIFY row_number() OVER (PARTITION BY b.as_of_batch_ts, s.receiver ORDER BY s.txn_ts DESC, s.amount DESC) = 1)
SELECT as_of_batch_ts, CAST(rank AS INTEGER) AS rank, receiver AS address_receiver, amount AS value,
       txn_ts AS date_hour_transaction
FROM (SELECT *, row_number() OVER (PARTITION BY as_of_batch_ts ORDER BY amount DESC, receiver) AS rank FROM latest)
WHERE rank <= 3"""
)
