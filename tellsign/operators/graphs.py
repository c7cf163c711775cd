"""Iterative graph algorithms on edge tables.

All algorithms tolerate high-degree nodes: messages are pre-aggregated before each shuffle, and
edges are joined to node tables with :class:`~tellsign.operators.joins.SkewAwareJoiner`.
Intermediate results are checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to a few iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.operators.joins import (
    SkewAwareJoiner,
    fits_broadcast,
    lookup_join,
    with_size_stats,
)
from tellsign.operators.tables import record, union_all
from tellsign.sources.scratch import materialize, release

# Iterations between checkpoints. They share one query plan and reuse one shuffle of the edges.
_STEPS_PER_PLAN = 10
_MERGE_RADIUS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each edge endpoint as ``node``, with a representative node as its ``component``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): every node merges into the
    nearby node with the lowest hash. This shrinks any graph by a constant factor, so even a long
    chain takes only a logarithmic number of iterations, each cheaper than the last.

    Args:
        edges: Undirected edges with ``source`` and ``target`` columns of any orderable type.
    """
    edges = materialize(edges.select("source", "target"))
    merge_mappings = []
    for salt in count():
        merge_mappings.append(materialize(_find_merge_targets(edges, salt)))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))
        release(previous_edges)
        if edges.isEmpty():
            break
    components = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        final_labels = with_size_stats(components).toDF("component", "_final")
        components = lookup_join(mapping, final_labels, ["component"]).select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return components


def nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and nearest ``seed`` for each node reachable via shared groups.

    Runs a breadth-first search on the bipartite graph of nodes and groups, which avoids generating
    all pairs of a group's members. Ties are broken by the lowest seed.

    Args:
        memberships: A materialized table of distinct ``node`` and ``group`` pairs.
        seeds: Distinct values of ``node``.
    """
    node_joiner = SkewAwareJoiner(memberships, ["node"])
    group_joiner = SkewAwareJoiner(memberships, ["group"])
    min_seed = F.min("seed").alias("seed")
    frontiers = [
        materialize(
            seeds.select("node", F.lit(0).alias("hops"), F.col("node").alias("seed"))
        )
    ]
    while not frontiers[-1].isEmpty():
        hops = len(frontiers)
        groups = node_joiner.join(frontiers[-1], "inner").groupBy("group").agg(min_seed)
        if not fits_broadcast(memberships):
            groups = materialize(groups)
        neighbours = group_joiner.join(groups, "inner").withColumn("hops", F.lit(hops))
        # A neighbour that was already visited can only be in one of the last two frontiers.
        nearest = (
            union_all([*frontiers[-2:], neighbours.drop("group")])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), min_seed)
        )
        frontiers.append(materialize(nearest.filter(F.col("hops") == hops)))
    return union_all(frontiers)


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of personalized PageRank iterations.

    Each seed starts with a score of 1. In each iteration, every node distributes the ``damping``
    fraction of its score in proportion to its edge weights, and each seed receives a teleport score
    of ``1 - damping``.

    Args:
        edges: A materialized table of undirected edges with ``source``, ``target`` and a positive
            ``weight``.
        seeds: Distinct values of ``node``, each an endpoint of at least one edge.
    """
    nodes = _assign_node_ids(edges, seeds)
    # Every iteration shuffles one message per edge, so replace node names with numeric IDs.
    directed_edges = materialize(
        _relabel_endpoints(edges, nodes.select("name", "node")).select(
            "weight", _explode_both_directions()
        )
    )
    edge_joiner = SkewAwareJoiner(directed_edges, ["node"])
    teleport_scores = nodes.select(
        "node", "degree", ((1 - damping) * F.col("base")).alias("score")
    )
    score_per_weight = (damping * F.col("score") / F.col("degree")).alias("per_weight")
    contribution = (F.col("per_weight") * F.col("weight")).alias("score")
    scores = nodes.select("node", "degree", F.col("base").alias("score"))
    for iteration in range(1, num_iterations + 1):
        senders = scores.filter(F.col("score") > 0).select("node", score_per_weight)
        messages = edge_joiner.join(senders, "inner").select(
            F.col("neighbour").alias("node"), contribution
        )
        scores = (
            union_all([teleport_scores, messages])
            .groupBy("node")
            .agg(F.max("degree").alias("degree"), F.sum("score").alias("score"))
        )
        if iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select(F.col("name").alias("node"), "score")


def _assign_node_ids(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", F.explode(F.array("source", "target")).alias("node")
    )
    return materialize(
        union_all([endpoints, seeds.select("node", F.lit(1.0).alias("base"))])
        .groupBy(F.col("node").alias("name"))
        .agg(
            F.sum("weight").alias("degree"),
            F.coalesce(F.max("base"), F.lit(0.0)).alias("base"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _explode_both_directions() -> Column:
    source, target = F.col("source"), F.col("target")
    return F.inline(
        F.array(
            record(node=source, neighbour=target), record(node=target, neighbour=source)
        )
    )


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest hash within ``_MERGE_RADIUS`` hops."""
    min_hash_node = F.min_by("component", F.xxhash64(F.lit(salt), "component")).alias(
        "component"
    )
    directed_edges = edges.select(_explode_both_directions())
    candidates = F.explode(F.array("node", "neighbour")).alias("component")
    targets = (
        directed_edges.select("node", candidates).groupBy("node").agg(min_hash_node)
    )
    edge_joiner = SkewAwareJoiner(directed_edges, ["node"])
    for _ in range(_MERGE_RADIUS - 1):
        messages = edge_joiner.join(targets, "inner")
        recipients = F.explode(F.array("node", "neighbour")).alias("node")
        targets = (
            messages.select(recipients, "component").groupBy("node").agg(min_hash_node)
        )
    return targets


def _relabel_endpoints(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a materialized mapping of old to new labels."""
    relabelled = edges
    for endpoint in ("source", "target"):
        joined = SkewAwareJoiner(relabelled, [endpoint], keys_from=edges).join(
            label_mapping.toDF(endpoint, "_new"), "inner"
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("_new", endpoint)
    return relabelled


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return (
        _relabel_endpoints(edges, merge_mapping)
        .filter(F.col("source") != F.col("target"))
        .select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .distinct()
    )
