"""Data quality and pipeline monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditweir import batch
from auditweir.operators import monitoring, quality
from auditweir.plans.scratch import new_scratch_path
from auditweir.schemas import POSITION_COLUMNS
from auditweir.sources.tables import Tables


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records rejected by the mapping to a quarantine table and return them with the rejection reason."""
    quarantine = batch.quarantine(
        spark,
        Tables(spark, data_dir).path("raw_topic"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantine.select(*POSITION_COLUMNS, "reason", "msg_value")


def validate_ecs_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ECS topic against the mapping rules and return all violations."""
    return quality.validate_documents(Tables(spark, data_dir).ecs_topic)


def diff_raw_ecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw events with their published ECS documents, field by field."""
    tables = Tables(spark, data_dir)
    return quality.diff_raw_and_documents(tables.raw_topic, tables.ecs_topic)


def trace_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each in-flight event through the raw topic, the ECS topic and the store."""
    tables = Tables(spark, data_dir)
    return quality.trace_delivery(
        tables.raw_topic, tables.ecs_topic, tables.event_store
    )


def lost_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event loss rate from stored requests that have an end event but no start event."""
    return quality.count_missing_stages(Tables(spark, data_dir).event_store)


def row_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find `row_id` collisions, where distinct events would overwrite each other."""
    return quality.row_id_collisions(Tables(spark, data_dir).raw_topic)


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types of raw events to detect schema drift."""
    return quality.profile_fields(Tables(spark, data_dir).raw_topic)


def sample_parser_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five raw events per request shape as regression cases for mapping changes."""
    return quality.sample_by_shape(Tables(spark, data_dir).raw_topic)


def hop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed, irrelevant, usable and duplicate records at each pipeline hop."""
    tables = Tables(spark, data_dir)
    return monitoring.hop_counts(tables.audit_log, tables.raw_topic, tables.ecs_topic)


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of the raw topic per cluster and day."""
    return monitoring.ingest_lag(Tables(spark, data_dir).raw_topic)


def topic_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped offsets and out-of-order events per partition of the raw topic."""
    return monitoring.topic_ordering_stats(Tables(spark, data_dir).raw_topic)


def hop_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records and errors per hop and minute from shipper counters, accounting for resets on restart."""
    return monitoring.counter_increases(Tables(spark, data_dir).hop_samples)


def hop_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downtime intervals of each shipper."""
    return monitoring.outages(Tables(spark, data_dir).hop_samples)


def cluster_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 30 minutes in each cluster's audit events."""
    return monitoring.find_event_gaps(Tables(spark, data_dir).event_store)


def audit_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw topic volume by caller and request type."""
    return monitoring.summarize_raw_volume(Tables(spark, data_dir).raw_topic)
