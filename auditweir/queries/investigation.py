"""Investigation jobs for analysts: event store searches, aggregations and access graph analysis."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from auditweir.operators import access_graph, activity, execs, roles, sketches
from auditweir.operators.documents import topic_documents
from auditweir.plans.scratch import new_scratch_path
from auditweir.sources.appends import write_atomic
from auditweir.sources.tables import Tables

# One week of namespaced pod and secret requests, excluding those made by nodes.
POD_AND_SECRET_ACCESS_SEARCH = activity.SearchFilters(
    since=datetime(2026, 3, 9, tzinfo=timezone.utc),
    until=datetime(2026, 3, 16, tzinfo=timezone.utc),
    one_of={"resource_type": ["pods", "secrets"]},
    containing={"request_uri": "/NAMESPACES/"},
    not_starting_with={"user_name": "system:node:"},
)


def search_events(
    spark: SparkSession,
    data_dir: str,
    filters: activity.SearchFilters = POD_AND_SECRET_ACCESS_SEARCH,
    page_size: int = 500,
) -> DataFrame:
    """Return the latest events matching the filters, with the total hit count."""
    output_columns = ["user_name", "event_action", "outcome", "request_uri"]
    return activity.get_latest_hits(
        Tables(spark, data_dir).event_store, filters, output_columns, page_size
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals by day, cluster and namespace, including the grand total."""
    return activity.rollup(Tables(spark, data_dir).event_store)


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active callers per cluster and day."""
    return activity.get_top_callers(Tables(spark, data_dir).event_store)


def exec_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session per exec request, with its duration and state."""
    return execs.sessions(Tables(spark, data_dir).event_store)


def concurrent_exec_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each namespace's peak exec concurrency and total time with at least one open session."""
    return execs.concurrency(Tables(spark, data_dir).event_store)


def exec_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unapproved exec with its caller's activity in the 15 minutes before and after it."""
    return execs.context(Tables(spark, data_dir).event_store)


def rare_exec_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pod exec commands run by at most two callers."""
    return execs.rare_commands(Tables(spark, data_dir).event_store)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of callers linked by shared source IPs."""
    return access_graph.identity_components(Tables(spark, data_dir).event_store)


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each namespace's blast radius by traversing the execs made by service accounts."""
    return access_graph.lateral_reach(Tables(spark, data_dir).event_store)


def compromise_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find namespaces that harmful execs may have compromised, with the earliest time of compromise."""
    tables = Tables(spark, data_dir)
    return access_graph.compromise_spread(tables.event_store, tables.exec_reviews)


def access_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank callers and namespaces by centrality in the access graph."""
    return access_graph.centrality(Tables(spark, data_dir).event_store)


def mine_role_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent permission sets used by at least 10% of callers."""
    return roles.role_candidates(Tables(spark, data_dir).event_store)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of callers with similar access patterns, such as duplicate accounts."""
    return roles.similar_users(Tables(spark, data_dir).event_store)


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate each cluster's distinct callers and IPs per day and week."""
    daily_sketches = sketches.build_daily_actor_sketches(
        Tables(spark, data_dir).event_store
    )
    return sketches.estimate_distinct_actors(
        write_atomic(daily_sketches, new_scratch_path(spark, "actor-sketches"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate API latency percentiles per cluster, verb and resource."""
    return sketches.estimate_latency_quantiles(Tables(spark, data_dir).event_store)


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of stored row IDs and use only the filter to identify definitely new incoming documents."""
    tables = Tables(spark, data_dir)
    bloom_filter = write_atomic(
        sketches.row_id_filter(tables.event_store),
        new_scratch_path(spark, "row-id-filter"),
    )
    incoming = (
        topic_documents(tables.ecs_topic)
        .groupBy("row_id")
        .agg(count("*").alias("copies"))
    )
    return sketches.maybe_stored(incoming, bloom_filter)
