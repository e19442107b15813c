"""Connected components and shortest paths, implemented with joins and aggregations.

No step collects a node's neighbours or enumerates their pairs, so a node with a third of all edges
is just a skewed join key, which Spark splits. Each iteration is checkpointed to scratch space,
which truncates lineage and limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.storage.scratch import ScratchDir

_FIRST_PRUNING_ROUND = 8


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, identified
    by one of its nodes. Pass isolated nodes as self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node is merged into
    the node with the lowest hash among itself and its neighbours. The graph shrinks by a constant
    factor in each iteration, so even a long chain takes only O(log n) iterations.
    """
    directed_edges = scratch.keep(_symmetrize_edges(edges))
    contractions = []
    for seed in count():
        leader = F.min_by("b", F.xxhash64(F.lit(seed), "b")).alias("leader")
        candidates = directed_edges.select(
            F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("b")
        )
        leaders = scratch.keep(candidates.groupBy("node").agg(leader))
        contractions.append(leaders)
        contracted = _relabel(_relabel(directed_edges, "a", leaders), "b", leaders)
        directed_edges = scratch.keep(
            contracted.filter(F.col("a") != F.col("b")).distinct()
        )
        if directed_edges.isEmpty():
            break

    # Compose the leader mappings in reverse order, so the smallest tables are joined first.
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "leader", labels)
    return scratch.keep(labels.withColumnRenamed("leader", "component"))


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` (``node``) to completion.

    Nodes are adjacent if they share a ``tie`` value in ``links`` (``node``, ``tie``). Returns each
    reachable ``node`` with its minimum ``hops`` and the smallest ``source`` at that distance.

    Most searches end within a few hops, so only longer ones are pruned: they are restricted to the
    components that contain the frontier, and drop visited nodes' links whenever the depth doubles.
    """
    # Most tie values belong to a single node and connect nothing, so drop them before iterating.
    links = scratch.keep(links)
    shared_keys = scratch.keep(links.groupBy("tie").count().filter(F.col("count") > 1))
    links = scratch.keep(links.join(shared_keys, "tie", "left_semi"))

    output_dir = ScratchDir(links.sparkSession, parent=scratch.path).path
    next_frontier = sources.select("node", F.col("node").alias("source")).distinct()
    reader = links.sparkSession.read.schema(next_frontier.schema)
    previous_frontier = next_frontier.limit(0)
    for hops in count():
        next_frontier.write.parquet(f"{output_dir}/hops={hops}")
        frontier = reader.parquet(f"{output_dir}/hops={hops}")
        if frontier.isEmpty():
            return reader.parquet(output_dir)
        if hops >= _FIRST_PRUNING_ROUND and hops.bit_count() == 1:
            visited = reader.parquet(output_dir).filter(F.col("hops") < hops)
            links = scratch.keep(links.join(visited, "node", "left_anti"))
        if hops == _FIRST_PRUNING_ROUND:
            links = scratch.keep(_filter_to_components(frontier, links, scratch))
        min_source = F.min("source").alias("source")
        frontier_keys = frontier.join(links, "node").groupBy("tie").agg(min_source)
        reached = (
            scratch.keep(frontier_keys)
            .join(links, "tie")
            .groupBy("node")
            .agg(min_source)
        )
        # In an undirected graph, visited neighbours can only be in the current or previous level.
        next_frontier = reached.join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        previous_frontier = frontier


def _filter_to_components(
    nodes: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Keep the links in connected components that contain at least one of ``nodes``."""
    representatives = scratch.keep(links.groupBy("tie").agg(F.min("node").alias("b")))
    components = connected_components(
        links.join(representatives, "tie").withColumnRenamed("node", "a"), scratch
    )
    active_components = (
        components.join(nodes, "node", "left_semi").select("component").distinct()
    )
    return links.join(
        components.join(active_components, "component", "left_semi"),
        "node",
        "left_semi",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge))).distinct()


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(F.col("node").alias(column), F.col("leader").alias("_new"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
