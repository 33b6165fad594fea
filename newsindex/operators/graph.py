"""Graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms keep the graph as an edge table and the per-node state as a
node table, and run every round as Spark joins and aggregations, so neither
ever gathers a component, a neighbourhood or the graph in one task or on
the driver. Each round is one job that writes the new node table as a
reliable checkpoint in the shared work folder (so lineage never grows and a
lost executor costs at most one round) and observes, in the same pass, the
few scalars that decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from newsindex.operators.skew import frequent_keys, join_spread
from newsindex.session import cut_lineage


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Link every member of a group to the group's smallest member.

    A group of ``k`` members gives ``k - 1`` edges (a star), not the
    ``k(k-1)/2`` pairs, yet connects the members the same way. A group with
    very many members stays spread over all tasks; ``memberships`` are read
    several times, so they should be a stored table or a checkpoint.
    """
    pairs = memberships.select(group, member)
    centre = pairs.groupBy(group).agg(F.min(member).alias("centre"))
    return join_spread(pairs, centre, group).where(F.col(member) != F.col("centre")).select(
        F.col(member).alias("src"), F.col("centre").alias("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    Each round gives every node the smallest among its label, its neighbours'
    labels and its label's own label, which roughly halves the remaining
    distance to the component minimum. Stops when a round changes no label;
    the count of changed labels is observed in the same job that checkpoints
    the round. Nodes with very many neighbours and labels that very many nodes
    share are joined without gathering their rows. Returns ``id, component``.
    """
    both = cut_lineage(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    hubs = cut_lineage(frequent_keys(both, "src"))
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")).distinct())
    for round_no in range(1, max_rounds + 1):
        own = labels.select(F.col("id").alias("src"), F.col("label").alias("offer"))
        offered = join_spread(both, own, "src", hubs).select(
            F.col("dst").alias("id"), "offer", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        jumped = join_spread(labels, own.withColumnRenamed("src", "label"), "label").select(
            "id", "offer", F.col("label").alias("old"))
        best = offered.unionByName(jumped).groupBy("id").agg(
            F.min("offer").alias("offer"), F.max("old").alias("old")).where("old IS NOT NULL").select(
            "id", "old", F.least("offer", "old").alias("label"))
        obs = Observation(f"components_round_{round_no}")
        best = cut_lineage(best.observe(
            obs, F.count_if(F.col("label") != F.col("old")).alias("changed")))
        labels = best.drop("old")
        if obs.get["changed"] == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.select("id", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-13,
             max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank by power iteration, to the fixed point.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``
    (self-loops are not edges). A node passes its rank along its out-edges in
    proportion to their weight; the rank of nodes without out-edges is spread
    evenly over all nodes. Stops when the summed change of ranks over a round
    is below ``tol``. Returns ``id, rank``; ranks sum to 1.

    Each round is one Spark job: the new ranks are checkpointed, and the
    same pass observes the round's rank change and the rank held by nodes
    without out-edges, which enters the next round as a constant.
    """
    nodes = cut_lineage(nodes.select("id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = cut_lineage(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")))
    has_out = links.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    state = cut_lineage(nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank")))
    dangling = state.where(~F.col("has_out")).count() / n
    base = (1.0 - damping) / n
    for round_no in range(1, max_rounds + 1):
        passed = links.join(state.select(F.col("id").alias("src"), "rank"), "src") \
            .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        spread = damping * dangling / n
        nxt = state.join(passed, state["id"] == passed["dst"], "left").select(
            "id", "has_out", F.col("rank").alias("previous"),
            (F.lit(base + spread) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0)))
            .alias("rank"))
        obs = Observation(f"pagerank_round_{round_no}")
        nxt = cut_lineage(nxt.observe(
            obs, F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
            .alias("dangling")))
        metrics = obs.get
        state, dangling = nxt.drop("previous"), float(metrics["dangling"])
        if metrics["delta"] < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
    return state.select("id", "rank")
