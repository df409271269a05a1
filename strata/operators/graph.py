"""Iterative graph algorithms over edge DataFrames.

Each round is a join of edges with the current vertex values followed by a
map-side combined aggregation, so a hub vertex (one address receiving a tenth
of all rows) contributes one partial row per task; adaptive execution splits
its skewed join partitions. Vertex values are cut from their lineage with a
checkpoint or a written table in the session's shared folder every
round, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import drop_work_table, ensure_checkpoint_dir, write_work_table


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops dropped, duplicates removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _pull_up(pairs: DataFrame) -> DataFrame:
    """``high, low`` pairs of every vertex with the smallest member of its neighbourhood.

    ``pairs`` are (hub, other) rows; each hub's smallest member ``m`` is found by a
    map-side combined minimum, then every other member above ``m`` is tied to it.
    """
    least = pairs.groupBy("hub").agg(F.least(F.min("other"), F.col("hub")).alias("low"))
    return pairs.join(least, "hub")


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """``id, n`` of every vertex, and the distinct edges as ``src, dst`` numbers with the path of their work table.

    Numbers are several times shorter than addresses, and every round moves them.
    """
    names, _ = write_work_table(vertices.select("id").distinct().withColumn("n", F.monotonically_increasing_id()), "vertices")
    ends = edges.select("src", "dst")
    for end in ("src", "dst"):
        ends = ends.join(names.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("n", f"{end}_n")
    links, path = write_work_table(ends.select(F.col("src_n").alias("src"), F.col("dst_n").alias("dst")).distinct(), "links")
    return names, links, path


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest vertex id of each vertex's connected component.

    Alternates two steps until the edge set stops changing. The first ties each
    vertex's larger neighbours to its smallest neighbour, the second ties its
    smaller neighbours to it; together they turn every component into a star
    around its smallest vertex in a number of rounds that grows with the
    logarithm of the component, also on long chains. There is no round limit.
    Each round is a work table in the shared folder; the one before is deleted.
    The rounds work on numbers; the smallest id of each star is told at the end.
    """
    spark = vertices.sparkSession
    names, ends, ends_path = numbered(vertices, edges)
    one_way = ends.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    links, path = write_work_table(one_way.where("high > low").distinct(), "components")
    drop_work_table(spark, ends_path)
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = links.select(F.col("high").alias("hub"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("hub"), F.col("high").alias("other"))
        )
        up = _pull_up(both).where("other > hub").select(F.col("other").alias("high"), "low").distinct()
        down = _pull_up(up.select(F.col("high").alias("hub"), F.col("low").alias("other")))
        tied = down.select(F.explode(F.array("hub", "other")).alias("high"), "low").where("high > low").distinct()
        last = path
        links, path = write_work_table(tied, "components")
        drop_work_table(spark, last)
    stars = names.join(links, F.col("n") == F.col("high"), "left").select("id", F.coalesce("low", "n").alias("star"))
    return stars.join(stars.groupBy("star").agg(F.min("id").alias("component")), "star").select("id", "component")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
    max_rounds: int = 200,
) -> DataFrame:
    """``id, rank``: PageRank with dangling vertices spreading their rank uniformly.

    ``edges`` are directed (src, dst) pairs of ``vertices`` without self-loops; repeated ones count once.
    Solves ``r = (1 - d)/N + d * (sum_in r(u)/out(u) + dangling/N)``. The parts that all
    vertices share only scale the solution, so it is that of ``w = 1 + d * sum_in w(u)/out(u)``,
    divided by its sum. Each round passes on only what the last one added, until that is
    below ``tol`` of every vertex's weight: vertices that nothing new reaches rest.
    Each round's weights are a work table; the one before is deleted.
    """
    spark = vertices.sparkSession
    names, links, links_path = numbered(vertices, edges)
    out = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    weights, path = write_work_table(
        names.join(out, F.col("n") == F.col("src"), "left").select("n", "share", F.lit(1.0).alias("weight"), F.lit(1.0).alias("added")),
        "weights",
    )
    for _ in range(max_rounds):
        passed = weights.where("added > 0 and share is not null").select(F.col("n").alias("src"), (F.col("added") * F.col("share")).alias("part"))
        came = links.join(passed, "src").groupBy(F.col("dst").alias("n")).agg(F.sum("part").alias("came"))
        added = F.coalesce("came", F.lit(0.0))
        last = path
        weights, path = write_work_table(
            weights.join(came, "n", "left").select("n", "share", (F.col("weight") + added).alias("weight"), added.alias("added")), "weights"
        )
        drop_work_table(spark, last)
        delta, total = weights.agg(F.max(F.col("added") / F.col("weight")), F.sum("weight")).first()
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta:.2g} after {max_rounds} rounds")
    drop_work_table(spark, links_path)
    return names.join(weights, "n").select("id", (F.col("weight") / F.lit(total)).alias("rank"))


def hops_from(start: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """``id, hops``: vertices reachable from the single vertex in ``start`` by 1 to
    ``max_hops`` directed edges, with the fewest edges needed. The start itself is
    not listed."""
    spark = start.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("src", "dst").distinct().cache()
    seen = start.select("id", F.lit(0).alias("hops")).checkpoint()
    frontier = seen
    for k in range(1, max_hops + 1):
        nxt = (
            frontier.join(e, frontier["id"] == e["src"])
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(seen, "id", "left_anti")
            .select("id", F.lit(k).alias("hops"))
            .checkpoint()
        )
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    e.unpersist()
    return seen.where(F.col("hops") > 0)
