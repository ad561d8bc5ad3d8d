"""Streaming monitoring jobs. Each processes its full backlog into a new table and returns that table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditweir.plans.scratch import new_scratch_path
from auditweir.schemas import POSITION_COLUMNS
from auditweir.sources.tables import Tables
from auditweir.streaming import approvals, dashboards, watchers


def stream_allowlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of each allowlist key from the changelog."""
    return approvals.track_allowlist(
        spark, *_build_stream_paths(spark, data_dir, "allowlist_topic")
    )


def stream_enrich_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each exec with an approval flag based on the allowlist changes written before it."""
    enriched = approvals.stamp_as_arrived(
        spark, *_build_stream_paths(spark, data_dir, "raw_topic", "allowlist_topic")
    )
    return enriched.select(*POSITION_COLUMNS, "user_name", "approved_exec")


def stream_unapproved_exec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per unapproved exec, deduplicated across stages and redeliveries."""
    return approvals.alert_unapproved_execs(
        spark, *_build_stream_paths(spark, data_dir, "ecs_topic")
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per cluster and outcome in hourly windows."""
    return dashboards.count_hourly(
        spark, *_build_stream_paths(spark, data_dir, "ecs_topic")
    )


def incremental_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the store's daily counts as documents are upserted from the ECS topic."""
    return dashboards.count_daily(
        spark, *_build_stream_paths(spark, data_dir, "ecs_topic", "event_store")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the callers and verbs that account for at least 0.1% of the raw stream, using a bounded-size sketch."""
    return dashboards.track_heavy_hitters(
        spark, *_build_stream_paths(spark, data_dir, "raw_topic")
    )


def stream_denied_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source IPs that reach five denied requests within a ten-minute sliding window."""
    return watchers.watch_denied_bursts(
        spark, *_build_stream_paths(spark, data_dir, "raw_topic")
    )


def stream_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track long-running requests (shells, tunnels and watches) that have started but not ended."""
    return watchers.watch_open_requests(
        spark, *_build_stream_paths(spark, data_dir, "raw_topic")
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each caller's events, splitting on inactivity gaps longer than 30 minutes."""
    return watchers.watch_sessions(
        spark, *_build_stream_paths(spark, data_dir, "event_store")
    )


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect (caller, source IP) pairs on the ECS topic that do not appear in the store."""
    return watchers.watch_new_sources(
        spark, *_build_stream_paths(spark, data_dir, "ecs_topic", "event_store")
    )


def _build_stream_paths(spark: SparkSession, data_dir: str, *sources: str) -> list[str]:
    """Return the source table paths, followed by new target and progress directory paths."""
    work_dir = new_scratch_path(spark, "stream")
    return [
        *map(Tables(spark, data_dir).path, sources),
        f"{work_dir}/target",
        f"{work_dir}/progress",
    ]
