"""Graph analysis of callers, IP addresses and namespaces, for scoping investigations and prioritising hardening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, regexp_extract, split

from auditweir.functions.ecs import is_exec, succeeded
from auditweir.plans import graphs
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

# Matches a service account user name (namespace, then account name) and captures the namespace.
_SERVICE_ACCOUNT = r"\Asystem:serviceaccount:([^:]+):[^:]+\z"


def identity_components(
    events: DataFrame, max_users_per_address: int = 10
) -> DataFrame:
    """Find connected components of callers that share source IP addresses.

    Addresses with more than `max_users_per_address` users are treated as gateways and create no edges.
    """
    user_ips = materialize(
        events.filter("user_name IS NOT NULL")
        .select("user_name", "source_ip")
        .distinct()
    )
    addresses = user_ips.groupBy("source_ip").agg(
        count("*").alias("users"), F.min("user_name").alias("target")
    )
    shared_addresses = Lookup.of(
        addresses.filter(col("users").between(2, max_users_per_address))
    )
    # Linking each user to the address's first user gives the same components as linking all pairs.
    edges = shared_addresses.join(user_ips, ["source_ip"], "inner").selectExpr(
        "user_name AS source", "target"
    )
    labels = materialize(
        graphs.connected_components(
            user_ips.selectExpr("user_name AS node").distinct(), edges
        )
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return (
        Lookup.of(components)
        .join(labels, ["label"])
        .selectExpr("node AS user_name", "component", "component_size")
    )


def lateral_reach(events: DataFrame) -> DataFrame:
    """Count the other namespaces an attacker could reach from each namespace by chaining service account execs."""
    edges = _exec_edges(events).filter("source != target")
    return graphs.reach(edges, ["cluster_name"]).withColumnRenamed(
        "source", "origin_namespace"
    )


def compromise_spread(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find potentially compromised namespaces and when each was first reached from an exec reviewed as harmful."""
    edges = _exec_edges(events).filter("time IS NOT NULL")
    harmful = Lookup.of(
        reviews.filter("verdict = 'harmful'").select("event_id").distinct()
    )
    entry_points = harmful.join(
        edges.filter("source IS NULL"), ["event_id"], "left_semi"
    )
    reached = graphs.compute_earliest_arrivals(
        entry_points, edges.filter("source != target"), ["cluster_name"]
    )
    return reached.withColumnRenamed("node", "namespace_name")


def centrality(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of callers and namespaces in the graph of successful accesses."""
    accesses = (
        events.filter(succeeded())
        .select("user_name", "namespace_name")
        .dropna()
        .distinct()
    )
    edges = accesses.selectExpr(
        "'user:' || user_name AS source", "'namespace:' || namespace_name AS target"
    )
    node_parts = split("node", ":", 2)
    return graphs.page_rank(edges, iterations, damping).select(
        node_parts[0].alias("node_kind"),
        node_parts[1].alias("node_name"),
        "degree",
        "score",
    )


def _exec_edges(events: DataFrame) -> DataFrame:
    """Return successful execs as edges from the caller's namespace (null if none) to the `target` namespace."""
    execs = events.filter(is_exec() & succeeded()).dropna(
        subset=["user_name", "cluster_name", "namespace_name"]
    )
    return execs.select(
        "cluster_name",
        _service_account_namespace().alias("source"),
        col("namespace_name").alias("target"),
        col("event_start").alias("time"),
        "event_id",
    )


def _service_account_namespace() -> Column:
    return nullif(regexp_extract("user_name", _SERVICE_ACCOUNT, 1), lit(""))
