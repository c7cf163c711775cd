"""Exact k-core decomposition of an undirected graph.

Each node starts with its degree as an upper bound and lowers it to the largest k such that k of its
neighbours have a bound of at least k (Montresor, De Pellegrini and Miorandi, 2013). A node keeps
only a histogram of its neighbours' bounds and receives only deltas. The edges are therefore not
reshuffled once few nodes change, and a hub has one row per distinct bound rather than per edge.

On its own, this advances along a long chain by one node per iteration. When convergence stalls,
whole chains are found as connected components and their bounds are lowered at once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.operators.graphs import connected_components
from tellsign.operators.joins import SkewAwareJoiner, lookup_join, with_size_stats
from tellsign.operators.tables import record, union_all
from tellsign.sources.scratch import materialize, release

# Convergence has stalled if the number of changed nodes has not halved in this many iterations.
_ROUNDS_BEFORE_CHAIN_COLLAPSE = 6


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``degree`` and ``core`` for every node in the edge list.

    A node's core number is the largest k such that it belongs to a subgraph in which every node has
    at least k neighbours.

    Args:
        edges: Materialized, distinct undirected edges (``source``, ``target``) with no self-loops.
    """
    directed_edges = union_all(
        edges.select(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("source", "target"), ("target", "source"))
    )
    edge_joiner = SkewAwareJoiner(directed_edges, ["node"])
    degrees = materialize(
        directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    bounds = degrees.select("node", F.col("degree").alias("core"))
    messages = edge_joiner.join(bounds, "inner").select("neighbour", "core", F.lit(1))
    histograms = _update_core_bounds(
        union_all([bounds, messages.toDF("node", "bound", "links")])
    )
    change_counts = []
    while num_changed := _nodes_with_lowered_bounds(histograms).count():
        change_counts.append(num_changed)
        if (
            len(change_counts) > _ROUNDS_BEFORE_CHAIN_COLLAPSE
            and 2 * num_changed > change_counts[-1 - _ROUNDS_BEFORE_CHAIN_COLLAPSE]
        ):
            histograms = _replace_materialized(
                histograms, _collapse_chains(histograms, edge_joiner)
            )
            change_counts = []
        histograms = _replace_materialized(
            histograms, _propagate_lowered_bounds(histograms, edge_joiner)
        )
    return degrees.join(histograms.filter("first").select("node", "core"), "node")


def _update_core_bounds(df: DataFrame) -> DataFrame:
    """Sum each node's ``links`` by neighbour ``bound``, tighten its own bound and materialize.

    ``told`` is the bound last sent to the node's neighbours, and ``support`` is the number of
    neighbours whose bound is at least that high.
    """
    node_window = Window.partitionBy("node")
    descending_window = node_window.orderBy(F.desc("bound"))
    supporting_edges = F.when(F.col("bound") >= F.col("told"), F.col("links"))
    return materialize(
        df.groupBy("node", "bound")
        .agg(F.sum("links").alias("links"), F.max("core").alias("told"))
        .withColumn("told", F.max("told").over(node_window))
        .filter(F.col("links") > 0)
        .withColumn("first", F.row_number().over(descending_window) == 1)
        .withColumn(
            "core", F.least("told", "bound", F.sum("links").over(descending_window))
        )
        .withColumns(
            {
                "core": F.max("core").over(node_window),
                "support": F.sum(supporting_edges).over(node_window),
            }
        )
    )


def _nodes_with_lowered_bounds(histograms: DataFrame) -> DataFrame:
    is_lowered = F.col("first") & (F.col("core") < F.col("told"))
    return histograms.filter(is_lowered).select("node", "told", "core")


def _propagate_lowered_bounds(
    histograms: DataFrame, edge_joiner: SkewAwareJoiner
) -> DataFrame:
    deltas = F.array(
        record(bound=F.col("told"), links=-1), record(bound=F.col("core"), links=1)
    )
    affected_edges = edge_joiner.join(
        with_size_stats(_nodes_with_lowered_bounds(histograms)), "inner"
    )
    messages = affected_edges.select(F.col("neighbour").alias("node"), F.inline(deltas))
    return _update_core_bounds(union_all([histograms, messages]))


def _collapse_chains(histograms: DataFrame, edge_joiner: SkewAwareJoiner) -> DataFrame:
    """Lower the bound of every node connected to a lowered node through nodes with no slack.

    A node with no slack has support equal to its bound, so its bound must drop when that of any
    neighbour with the same bound does. The decrease is thus certain to cascade along the chain.
    """
    no_slack = histograms.filter(F.col("first") & (F.col("support") <= F.col("told")))
    tight_nodes = with_size_stats(no_slack.select("node", "told"))
    candidate_edges = edge_joiner.join(tight_nodes, "inner").filter(
        F.col("node") < F.col("neighbour")
    )
    chain_edges = lookup_join(
        candidate_edges,
        tight_nodes.toDF("neighbour", "told"),
        ["neighbour", "told"],
        "left_semi",
    )
    components = materialize(
        connected_components(chain_edges.toDF("source", "target", "told"))
    )
    affected_components = (
        components.join(_nodes_with_lowered_bounds(histograms), "node")
        .select("component")
        .distinct()
    )
    nodes_to_lower = lookup_join(
        components, with_size_stats(affected_components), ["component"], "left_semi"
    )
    lowered_bound = F.when(F.col("component").isNotNull(), F.col("told") - 1)
    joined = histograms.join(nodes_to_lower, "node", "left")
    return materialize(
        joined.withColumn("core", F.least("core", lowered_bound)).drop("component")
    )


def _replace_materialized(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    release(old_df)
    return new_df
