"""Jobs that map raw audit events to ECS documents, covering the full mapping and its individual rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from auditweir import batch
from auditweir.functions.times import micros_between, parse_time
from auditweir.operators import documents, field_map
from auditweir.operators.normalize import audit_events, decode_records, normalize
from auditweir.plans.scratch import new_scratch_path
from auditweir.schemas import (
    POSITION_COLUMNS,
    STAMP_FIELDS,
    STORE_COLUMNS,
    WRITE_ORDER_COLUMNS,
)
from auditweir.sources.tables import Tables


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that are valid JSON, with their `kind` and whether each is a JSON object."""
    decoded = decode_records(Tables(spark, data_dir).raw_topic, "kind")
    return decoded.filter("json_form != 'invalid'").select(
        *POSITION_COLUMNS, "json_form", "kind"
    )


def filter_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw records to audit events and return their event ID and stage."""
    return _select_event_columns(spark, data_dir, "event_id", "stage")


def normalize_ecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw audit event into the 30 leaf fields of its ECS document."""
    fields = [name for name in STORE_COLUMNS if name != "approved_exec"]
    return normalize(Tables(spark, data_dir).raw_topic).select(
        *POSITION_COLUMNS, *fields
    )


def truncate_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's `@timestamp` string, truncated to milliseconds, and its full-precision timestamp."""
    return _select_event_columns(
        spark, data_dir, "stage_timestamp_raw", "timestamp_text", "precise_time"
    )


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's outcome from its status code."""
    return _select_event_columns(spark, data_dir, "row_id", "status_code", "outcome")


def derive_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's action from its subresource, falling back to its verb."""
    return _select_event_columns(
        spark, data_dir, "row_id", "verb", "subresource", "event_action"
    )


def classify_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a start or end event of its request."""
    return _select_event_columns(spark, data_dir, "row_id", "stage", "event_type")


def build_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's `row_id`, its primary key in the store."""
    return _select_event_columns(spark, data_dir, "event_id", "stage", "row_id")


def extract_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user, groups and source IP of each request."""
    return _select_event_columns(
        spark, data_dir, "row_id", "user_name", "user_uid", "user_roles", "source_ip"
    )


def extract_authz_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's authorization decision."""
    return _select_event_columns(spark, data_dir, "row_id", "authz_decision")


def extract_exec_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per decoded `command` parameter in each event's request URI, with its position."""
    events = _select_event_columns(spark, data_dir, "exec_command")
    arguments = events.select(
        *POSITION_COLUMNS,
        posexplode_outer("exec_command").alias("argument_no", "argument"),
    )
    return arguments.filter("argument_no IS NOT NULL")


def stamp_ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time, ingestion time and ingestion delay of each event."""
    normalized = normalize(Tables(spark, data_dir).raw_topic, ingested=True)
    return (
        normalized.withColumn("event_ingested", parse_time(col("event_ingested")))
        .select(*POSITION_COLUMNS, "row_id", "event_time", "event_ingested")
        .withColumn("delay_micros", micros_between("event_time", "event_ingested"))
    )


def apply_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the field map to each raw event and return the extracted values with their target ECS paths."""
    tables = Tables(spark, data_dir)
    return field_map.extract_mapped_values(
        tables.raw_topic, field_map.load_mapping(tables.field_map)
    )


def serialize_ecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as nested ECS documents in JSON Lines format and read the export back."""
    export_path = new_scratch_path(spark, "export")
    batch.export_store(
        spark, Tables(spark, data_dir).path("event_store"), export_path, gzip=True
    )
    lines = batch.read_export(spark, export_path, "row_id", *STAMP_FIELDS)
    return lines.select(
        "row_id", "document", documents.standard_leaf_count(lines).alias("leaf_count")
    )


def dedupe_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ECS topic by `row_id`, keeping the most recently written document."""
    fields = ["event_id", "stage", "approved_exec"]
    ecs_documents = documents.topic_documents(
        Tables(spark, data_dir).ecs_topic, *fields
    )
    deduplicated = documents.dedupe(
        ecs_documents.select("row_id", "msg_value", *WRITE_ORDER_COLUMNS, *fields)
    )
    return deduplicated.select(
        "row_id", *POSITION_COLUMNS, *fields, "copies", "versions"
    )


def _select_event_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return audit_events(Tables(spark, data_dir).raw_topic, *columns).select(
        *POSITION_COLUMNS, *columns
    )
