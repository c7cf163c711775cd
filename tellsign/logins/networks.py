"""Analyze the IP-user login graph for botnet campaigns, compromise spread and risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.predicates import is_failure, is_success
from tellsign.logins.detection import is_successful_login, suspicious_ips
from tellsign.operators.cores import core_numbers
from tellsign.operators.graphs import (
    connected_components,
    nearest_seeds,
    personalized_pagerank,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.tables import filter_not_null, union_all
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize


def detect_botnet_campaigns(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Assign each attacking IP to a campaign, a connected component of IPs with shared targets.

    An IP attacks an account if it has at least ``min_failures`` failures and no successful login
    there. The campaign ID is the lowest IP address in the component.
    """
    is_attack = (F.col("failures") >= min_failures) & (F.col("successes") == 0)
    edges = materialize(_build_ip_user_edges(logins).filter(is_attack))
    components = materialize(connected_components(edges))
    ip_nodes = components.filter(_node_type("node") == "ip")
    failure_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("failures").alias("failures")
    )
    is_ip = _node_type("node") == "ip"
    campaigns = (
        union_all([ip_nodes.join(failure_counts, "node"), components.filter(~is_ip)])
        .groupBy("component")
        .agg(
            _node_name(F.min(F.when(is_ip, F.col("node")))).alias("campaign_id"),
            F.count_if(is_ip).alias("ip_count"),
            F.count_if(~is_ip).alias("user_count"),
            F.sum("failures").alias("campaign_failures"),
        )
    )
    ip_components = ip_nodes.select(_node_name("node").alias("ip_address"), "component")
    return lookup_join(
        ip_components, with_size_stats(campaigns), ["component"], "inner"
    ).drop("component")


def compute_attack_core_numbers(logins: DataFrame) -> DataFrame:
    """Compute the k-core number of every IP and user in the failed-login graph.

    An edge joins an IP to an account where it failed and never succeeded. A ``core_number`` of k
    means that the node is in a subgraph where each IP attacks at least k accounts and each account
    is attacked by at least k IPs. Typos and single-IP credential stuffing get 1; botnets get more.
    """
    edges = _build_ip_user_edges(logins).filter(
        (F.col("failures") > 0) & (F.col("successes") == 0)
    )
    return core_numbers(materialize(edges.select("source", "target"))).select(
        _node_type("node").alias("node_type"),
        _node_name("node").alias("node_id"),
        F.col("degree").alias("link_count"),
        F.col("core").cast("int").alias("core_number"),
    )


def compromise_spread(logins: DataFrame, rules: LoginRules = LoginRules()) -> DataFrame:
    """Count shared-IP hops from each user to the nearest account accessed from a suspicious IP."""
    user_ips = materialize(
        filter_not_null(logins.filter(is_successful_login()), "ip_address")
        .select(F.col("user_id").alias("node"), F.col("ip_address").alias("group"))
        .distinct()
    )
    flagged_ips = with_size_stats(suspicious_ips(logins, rules).toDF("group"))
    seeds = (
        lookup_join(user_ips, flagged_ips, ["group"], "left_semi")
        .select("node")
        .distinct()
    )
    return nearest_seeds(user_ips, seeds).toDF("user_id", "hops", "nearest_seed")


def risk_scores(
    logins: DataFrame,
    rules: LoginRules = LoginRules(),
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score every user and IP with personalized PageRank, seeded from brute-force IPs."""
    edges = materialize(_build_ip_user_edges(logins))
    seeds = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("failures").alias("failures"))
        .filter(F.col("failures") > rules.max_failures)
    )
    return personalized_pagerank(edges, seeds, iterations, damping).select(
        _node_type("node").alias("node_type"),
        _node_name("node").alias("node_id"),
        F.col("score").alias("risk_score"),
    )


def _build_ip_user_edges(logins: DataFrame) -> DataFrame:
    """Build one edge per IP-user pair, prefixing node IDs by type to avoid collisions."""
    return (
        filter_not_null(logins, "ip_address", "user_id")
        .groupBy(
            F.concat(F.lit("ip:"), "ip_address").alias("source"),
            F.concat(F.lit("user:"), "user_id").alias("target"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
        )
    )


def _node_type(node: str) -> Column:
    return F.substring_index(node, ":", 1)


def _node_name(node: Column | str) -> Column:
    return F.substr(node, F.instr(node, ":") + 1)
