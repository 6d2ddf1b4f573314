"""PageRank over a weighted edge table, iterated until the ranks settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """Ranks solving ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N)``.

    ``edges`` has ``src``, ``dst`` and ``w``; ``nodes`` has ``node`` and must
    list every endpoint.  ``W(u)`` is the total outgoing weight of ``u`` and
    ``D`` the summed rank of nodes without outgoing edges, spread evenly.
    Power iteration stops when the L1 change falls below ``tolerance``.  Each
    step is checkpointed so the plan does not grow with the iteration count.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("_out")).alias("_p"))
        .checkpoint(eager=True)
    )
    graph_nodes = (
        nodes.select("node")
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("_dangling"))
        .checkpoint(eager=True)
    )
    n = graph_nodes.count()
    if n == 0:
        return graph_nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = graph_nodes.select("node", "_dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = graph_nodes.agg(F.sum(F.col("_dangling").cast("double"))).first()[0] / n
    for _ in range(max_iterations):
        contrib = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(transitions, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (
            ranks.join(contrib, "node", "left")
            .select(
                "node",
                "_dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old"),
            )
            .checkpoint(eager=True)
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        ranks = updated.drop("_old")
        dangling_mass = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iterations} iterations")
