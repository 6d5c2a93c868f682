"""Graph analyses of the flown network as iterative DataFrame jobs.

Nodes are airport codes and edges are flown legs, so the graph is bounded by the number of
airports and routes, not by the number of legs: legs are first reduced to distinct weighted
edges with one aggregation. Each algorithm then iterates joins and aggregations over that small
edge table. Every few rounds the state is checkpointed to the session's checkpoint folder, which
cuts the growing lineage and lets a lost executor recover from storage instead of replaying all
rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .filters import flown


def weighted_edges(legs: DataFrame) -> DataFrame:
    """(src, dst, w): flown legs per directed airport pair; legs with a 'NAN' endpoint are ignored."""
    return (
        flown(legs)
        .where((F.col("ORIGIN") != "NAN") & (F.col("DEST") != "NAN"))
        .groupBy(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("code")).union(edges.select(F.col("dst").alias("code"))).distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    config.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(legs: DataFrame) -> DataFrame:
    """(code, component, component_size): component is the smallest code reachable ignoring direction.

    Minimum-label propagation: each round a node takes the smallest label among itself and its
    neighbours; it stops when no label changes (at most the graph diameter plus one rounds).
    """
    edges = weighted_edges(legs)
    nodes = graph_nodes(edges)
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    links = _checkpoint(links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _checkpoint(nodes.select("code", F.col("code").alias("component")))
    while True:
        offers = links.join(labels.withColumnRenamed("code", "src"), "src").select(
            F.col("dst").alias("code"), "component")
        updated = labels.unionByName(offers).groupBy("code").agg(F.min("component").alias("component"))
        updated = _checkpoint(updated)
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "code").where(
            F.col("component") != F.col("_old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("code", "component", "component_size")


def busiest_origin(legs: DataFrame) -> str | None:
    """The origin with the most flown departures (ties to the smallest code); one scalar."""
    top = (weighted_edges(legs).groupBy("src").agg(F.sum("w").alias("n"))
           .orderBy(F.col("n").desc(), F.col("src").asc()).limit(1).collect())
    return top[0]["src"] if top else None


def min_hops(legs: DataFrame, hub: str | None = None) -> DataFrame:
    """(code, hops): fewest directed flown legs from ``hub`` (default: the busiest origin).

    Breadth-first search: each round joins the frontier to the edges and keeps nodes not yet
    reached; it stops when the frontier is empty.
    """
    spark = legs.sparkSession
    hub = hub if hub is not None else busiest_origin(legs)
    if hub is None:
        return spark.createDataFrame([], "code string, hops int")
    links = _checkpoint(weighted_edges(legs).select("src", "dst"))
    reached = spark.createDataFrame([(hub, 0)], "code string, hops int")
    frontier = reached
    for step in count(1):
        nxt = (links.join(frontier.select(F.col("code").alias("src")), "src")
               .select(F.col("dst").alias("code")).distinct()
               .join(reached, "code", "left_anti")
               .withColumn("hops", F.lit(step)))
        nxt = _checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _checkpoint(reached.unionByName(nxt))
        frontier = nxt
    return reached


# Edges per partition of the graph tables: the edge table is bounded by the number of routes, so
# a handful of partitions carries it, and more partitions only add per-round task overhead.
EDGES_PER_PARTITION = 250_000


def graph_partitions(edges: DataFrame) -> int:
    """Partition count for iterating over ``edges``: one per EDGES_PER_PARTITION edges, at least one."""
    return max(1, -(-edges.count() // EDGES_PER_PARTITION))


def hub_rank(legs: DataFrame, damping: float = 0.85, tol: float = 1e-8, check_every: int = 10) -> DataFrame:
    """(code, rank): PageRank over leg-weighted edges; dangling nodes spread their rank evenly.

    With a uniform teleport and uniform redistribution of dangling mass, the ranks are the
    normalised solution of ``x = (1 - d) / N + d * P^T x`` (P the leg-weighted transition matrix
    with empty rows for dangling nodes). Iterating that system needs no global sum per round, so
    each round reads the previous state once and the lineage grows linearly.

    The transition table is hash-partitioned by source and the node table by code into the same
    number of partitions (sized from the edge count), and both are checkpointed that way. Each
    round joins the state to the edges without moving the edges and shuffles once, summing
    contributions by destination into the same partitioning, ready for the next round. Every
    ``check_every`` rounds the state is checkpointed and compared with the one checkpointed before; the
    iteration ends when no rank has changed by more than ``tol`` since. As every round shrinks the
    error by ``damping``, what remains is then below ``tol``. One final sum normalises.
    """
    spark = legs.sparkSession
    edges = _checkpoint(weighted_edges(legs))
    n_parts = graph_partitions(edges)
    nodes = _checkpoint(graph_nodes(edges))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "code string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    # A zero-weight self edge per node makes every node a destination, so each round's sum by
    # destination already yields the whole next state, without joining back to the node table.
    keep_alive = nodes.select(F.col("code").alias("src"), F.col("code").alias("dst"), F.lit(0.0).alias("p"))
    trans = _checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
        .unionByName(keep_alive).repartition(n_parts, "src"))
    teleport = F.lit((1.0 - damping) / n)
    state = _checkpoint(nodes.select(F.col("code").alias("src"), teleport.alias("x")).repartition(n_parts, "src"))
    checked = state
    for i in count(1):
        new = (trans.join(state, "src")
               .repartition(n_parts, "dst")
               .groupBy(F.col("dst").alias("src"))
               .agg((teleport + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x")))
        if i % check_every == 0:
            new = _checkpoint(new)
            delta = (new.join(checked.withColumnRenamed("x", "_old"), "src")
                     .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).collect()[0][0])
            state = checked = new
            if delta is None or delta < tol:
                break
        else:
            state = new
    total = F.broadcast(state.agg(F.sum("x").alias("_total")))
    return state.crossJoin(total).select(F.col("src").alias("code"), (F.col("x") / F.col("_total")).alias("rank"))


def core_numbers(legs: DataFrame) -> DataFrame:
    """(code, neighbours, core_number): how deep in the network each airport lies.

    Every airport starts with its number of neighbours. In each round it takes the largest k for which k
    neighbours hold at least k, until no number falls; these are then the core numbers. Neighbours'
    numbers are counted before they are compared, so a hub costs as many rows as it sees different numbers.
    """
    edges = weighted_edges(legs)
    edges = _checkpoint(edges.select("src", "dst").union(edges.select("dst", "src")).distinct())
    links = edges.where("src != dst")
    neighbours = edges.groupBy(F.col("src").alias("code")).agg(F.count_if(F.col("src") != F.col("dst")).alias("neighbours"))
    state = _checkpoint(neighbours.withColumn("core", F.col("neighbours")))
    falling = Window.partitionBy("code").orderBy(F.col("core").desc())
    total = None
    while True:
        now = state.agg(F.sum("core")).first()[0]
        if now == total:
            return state.select("code", "neighbours", F.col("core").cast("int").alias("core_number"))
        total = now
        seen = links.join(state.select(F.col("code").alias("dst"), "core"), "dst").groupBy(F.col("src").alias("code"), "core").count()
        holding = seen.withColumn("n", F.sum("count").over(falling))
        best = holding.groupBy("code").agg(F.max(F.least("core", "n")).alias("_core"))
        state = _checkpoint(state.join(best, "code", "left").select("code", "neighbours", F.coalesce("_core", F.lit(0)).alias("core")))
