"""Iterative graph algorithms as DataFrame joins and aggregates.

Every iteration is a join of an edge table with the current vertex values and a
grouped aggregate. Each iteration's vertex table is cached, and every
``CHECKPOINT_EVERY`` iterations it is checkpointed to the shared checkpoint
folder, which cuts the lineage: a job that loses an executor recomputes at most
that many iterations instead of all of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CHECKPOINT_EVERY = 5


def _keep(df: DataFrame, iteration: int) -> DataFrame:
    """Cache an iteration's result; checkpoint it every few iterations."""
    if iteration % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        return df.checkpoint()
    return df.persist()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    ``nodes`` has ``id``; ``edges`` has distinct ``src``, ``dst`` pairs. Iterates
    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N), D the rank
    held by nodes without out-edges, until the L1 change is below ``tol``.
    Returns id, rank, in_degree, out_degree.
    """
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    graph = (
        nodes.join(out_deg, "id", "left").join(in_deg, "id", "left")
        .fillna(0, subset=["out_degree", "in_degree"])
        .checkpoint()
    )
    n = graph.count()
    if n == 0:
        return graph.withColumn("rank", F.lit(None).cast("double")).select("id", "rank", "in_degree", "out_degree")
    weighted = edges.join(graph.select(F.col("id").alias("src"), "out_degree"), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")
    ).checkpoint()
    ranks = graph.select("id", F.lit(1.0 / n).alias("rank"), "out_degree").checkpoint()
    dangling = ranks.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_iter):
        contrib = weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        new = ranks.select("id", "out_degree", F.col("rank").alias("old")).join(contrib, "id", "left").select(
            "id", "out_degree", "old",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        )
        new = _keep(new, i)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks.unpersist()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        log.info("pagerank iteration %d: L1 change %.3g", i + 1, stats["delta"])
        if stats["delta"] < tol:
            break
    return ranks.join(graph.select("id", "in_degree"), "id").select("id", "rank", "in_degree", "out_degree")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Each round every node takes the smallest label among itself and its neighbours, and
    then the label of that label, so that long chains shorten quickly, until no label
    changes. ``edges`` holds undirected ``src``, ``dst`` pairs. Returns id, component.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    changed, rounds = 1, 0
    while changed:
        offered = both.join(labels.select(F.col("id").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.min("label").alias("offer"))
        nearer = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()
        jump = nearer.select(F.col("id").alias("label"), F.col("label").alias("further"))
        new = nearer.join(jump, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("further", "label")).alias("label")
        ).checkpoint()
        changed, rounds = new.where(F.col("old") != F.col("label")).count(), rounds + 1
        labels = new.drop("old")
        log.info("components round %d: %d labels changed", rounds, changed)
    return labels.select("id", F.col("label").alias("component"))
