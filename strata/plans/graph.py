"""Address graphs from silver: components, PageRank and fund-flow reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, hops_from, pagerank
from strata.plans import build
from strata.session import write_work_table


def addresses(silver: DataFrame) -> DataFrame:
    """Every address appearing as sender or receiver (including '')."""
    return (
        silver.select(F.col("sender").alias("id"))
        .unionByName(silver.select(F.col("receiver").alias("id")))
        .distinct()
    )


def payment_edges(silver: DataFrame) -> DataFrame:
    """Distinct directed sender -> receiver pairs."""
    return silver.select(F.col("sender").alias("src"), F.col("receiver").alias("dst")).distinct()


def stored_pairs(silver: DataFrame) -> DataFrame:
    """``sender, receiver`` of every row as a work table, so that silver is computed once."""
    return write_work_table(silver.select("sender", "receiver"), "pairs")[0]


def address_components(silver: DataFrame) -> DataFrame:
    """Each address with the smallest address (binary order) of its connected component."""
    pairs = stored_pairs(silver)
    edges = pairs.select(F.col("sender").alias("src"), F.col("receiver").alias("dst"))
    comp = connected_components(addresses(pairs), edges)
    return comp.select(F.col("id").alias("address"), "component")


def address_pagerank(silver: DataFrame, tol: float = 1e-6) -> DataFrame:
    """PageRank (damping 0.85) over distinct payer -> payee edges between different addresses."""
    pairs = stored_pairs(silver)
    edges = pairs.where("sender <> receiver").select(F.col("sender").alias("src"), F.col("receiver").alias("dst"))
    ranks = pagerank(addresses(pairs), edges, tol=tol)
    return ranks.select(F.col("id").alias("address"), "rank")


def most_active_sender(silver: DataFrame) -> DataFrame:
    """The sender with the most silver rows, ties to the smaller address (one row, ``id``)."""
    counts = silver.groupBy("sender").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("sender").asc()).limit(1).select(F.col("sender").alias("id"))


def fund_flow_hops(silver: DataFrame, max_hops: int = 4) -> DataFrame:
    """Addresses reachable from the most active sender within ``max_hops`` payments."""
    reach = hops_from(most_active_sender(silver), payment_edges(silver), max_hops)
    return reach.select(F.col("id").alias("address"), F.col("hops").cast("int").alias("hops"))


def address_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_components(build.silver(spark, folder))


def address_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return address_pagerank(build.silver(spark, folder))


def fund_flow_hops_job(spark: SparkSession, folder: str) -> DataFrame:
    return fund_flow_hops(build.silver(spark, folder))
