"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the edge table with the current vertex values
followed by a grouped aggregation. Lineage is cut with ``checkpoint()``
(into the session's checkpoint folder) every few iterations, so a long run
neither grows its plan nor recomputes from the start after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark import StorageLevel
from pyspark.sql import functions as F

from stancelens.session import checkpoint_root


def _materialize(df: DataFrame, cut_lineage: bool) -> DataFrame:
    """Keep ``df`` in the cache (filled by its first use); every few steps also checkpoint.

    A checkpoint cuts the plan (so it does not grow with the iteration count)
    and keeps finished work on the shared file system if an executor is lost.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cut_lineage:
        cut = df.checkpoint(eager=True)
        df.unpersist()
        return cut
    return df


def _dangling_mass(ranks: DataFrame) -> float:
    """Total score of nodes without out-edges (this scan also fills the cache)."""
    return float(ranks.agg(F.sum(F.when(~F.col("_out"), F.col("score")).otherwise(F.lit(0.0)))).first()[0] or 0.0)


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    check_every: int = 5,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``node, score``: weighted PageRank with dangling mass spread evenly.

    score(v) = (1 - d)/N + d * (sum over u->v of score(u) * w(u,v)/W(u) + D/N),
    D the total score of nodes without out-edges. Scores sum to 1. Every
    ``check_every`` iterations the L1 change of one step is measured; the
    loop stops when it falls below ``tol``. Raises ``RuntimeError`` if
    ``max_iter`` steps don't suffice.

    The normalised edges are stored, then cached in partitions by source, so
    each step shuffles only the current scores, never the edge table.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("_W"))
    norm = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    # A checkpoint forgets its partitioning and a cache keeps it. With a fixed
    # number of partitions, adaptive execution leaves them as they are.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm = norm.checkpoint().repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    nodes = nodes.join(has_out, "node", "left").select("node", F.coalesce("_out", F.lit(False)).alias("_out"))
    nodes = _materialize(nodes.repartition("node"), cut_lineage=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    ranks = _materialize(nodes.select("node", "_out", F.lit(1.0 / n).alias("score")), cut_lineage=False)
    # The dangling mass is one number read from the cached scores, so each
    # step's plan refers to the previous scores only once.
    dangling = _dangling_mass(ranks)
    for i in range(1, max_iter + 1):
        # Every node appears once with no contribution (so nodes without
        # in-edges stay), and once per in-edge with its share; one grouped
        # sum, combined before the shuffle, gives the next scores.
        shares = norm.join(ranks.select(F.col("node").alias("src"), "score"), "src").select(
            F.col("dst").alias("node"), F.lit(None).cast("boolean").alias("_out"), (F.col("score") * F.col("p")).alias("_c")
        )
        # Taken from the fixed node table, so each step's plan refers to the
        # previous scores only once and grows linearly until the next checkpoint.
        everyone = nodes.select("node", "_out", F.lit(0.0).alias("_c"))
        step = (
            everyone.unionByName(shares)
            .groupBy("node")
            .agg(F.max("_out").alias("_out"), F.sum("_c").alias("_c"))
            .select(
                "node",
                "_out",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.col("_c") + F.lit(float(dangling) / n))
                ).alias("score"),
            )
        )
        step = _materialize(step, cut_lineage=i % checkpoint_every == 0)
        dangling = _dangling_mass(step)
        done = False
        if i % check_every == 0:
            delta = (
                step.alias("a")
                .join(ranks.alias("b"), "node")
                .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score"))).alias("d"))
                .first()["d"]
            )
            done = delta is not None and delta < tol
        ranks.unpersist()
        ranks = step
        if done:
            norm.unpersist()
            return ranks.select("node", "score")
    raise RuntimeError(f"scores still change after {max_iter} steps")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_iter: int = 100) -> DataFrame:
    """``node, component``: the smallest node of each connected component.

    Alternates two steps that replace edges by shorter ways to smaller nodes
    until every component is a star around its smallest node. In the first,
    each node links its larger neighbours to the smallest one it knows; in the
    second, it does so with itself and its smaller neighbours. The number of
    edges never grows, and the number of steps follows the logarithm of the
    longest path. Raises ``RuntimeError`` if ``max_iter`` steps don't suffice.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(a).alias("x"), F.col(b).alias("y"))
    nodes = pairs.select(F.col("x").alias("node")).union(pairs.select("y")).where(F.col("node").isNotNull()).distinct()
    # Every edge points from its larger node x to its smaller node y.
    links = _checked(pairs.where(F.col("x") != F.col("y")).select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")))
    before = None
    for _ in range(max_iter):
        both = links.union(links.select("y", "x"))
        least = both.groupBy("x").agg(F.min("y").alias("_m")).select("x", F.least("x", "_m").alias("_m"))
        far = both.join(least, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("x"), F.col("_m").alias("y"))
        far = _checked(far)
        least = far.groupBy("x").agg(F.min("y").alias("_m"))
        near = far.join(least, "x").where(F.col("y") != F.col("_m")).select(F.col("y").alias("x"), F.col("_m").alias("y"))
        links = _checked(near.union(least))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())
        if now == before:
            labels = links.select(F.col("x").alias("node"), F.col("y").alias("component"))
            return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        before = now
    raise RuntimeError(f"components not complete after {max_iter} steps")


def _checked(links: DataFrame) -> DataFrame:
    """The distinct links, stored, so the next step neither repeats this one nor carries its plan."""
    return links.distinct().checkpoint()
