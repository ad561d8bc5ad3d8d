"""Normalize raw audit records into ECS documents.

The output is flat, with one column per leaf field; `documents.nest_documents` and `documents.to_json_line` build
the nested ECS structure. All transformations are narrow, run in one stage and support batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from auditweir.functions import ecs
from auditweir.functions.json_text import INVALID, OBJECT, decode, might_contain
from auditweir.functions.times import format_time, parse_time
from auditweir.schemas import DOCUMENT_FIELDS, EVENT_FIELDS

# Maps each derived column to the function that computes it and its input event fields.
_DERIVED_COLUMNS: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "row_id": (ecs.row_id, ("event_id", "stage")),
    "timestamp_text": (ecs.timestamp_text, ("stage_timestamp_raw",)),
    "event_time": (ecs.event_time, ("stage_timestamp_raw",)),
    "precise_time": (parse_time, ("stage_timestamp_raw",)),
    "event_end": (lambda text: text, ("stage_timestamp_raw",)),
    "event_type": (ecs.event_type, ("stage",)),
    "event_action": (ecs.event_action, ("subresource", "verb")),
    "outcome": (ecs.outcome, ("status_code",)),
    "exec_command": (ecs.exec_command, ("request_uri",)),
    "user_roles": (lambda groups: coalesce(groups, array()), ("user_groups",)),
    "source_ip": (lambda addresses: get(addresses, 0), ("source_ips",)),
    "http_method": (lambda verb: verb, ("verb",)),
    "event_kind": (lambda: lit("event"), ()),
    "event_dataset": (lambda: lit("k8s.audit"), ()),
    "orchestrator_type": (lambda: lit("kubernetes"), ()),
}


def decode_records(
    records: DataFrame, *columns: str, text: str = "msg_value"
) -> DataFrame:
    """Add `json_form`, `is_event` and the requested event columns to every record.

    Only the source fields of the requested columns are decoded. Malformed records never fail the job.
    """
    fields = {"kind"}.union(
        *[
            _DERIVED_COLUMNS[name][1] if name in _DERIVED_COLUMNS else [name]
            for name in columns
        ]
    )
    decoded = decode(
        records, text, {name: EVENT_FIELDS[name] for name in sorted(fields)}
    )

    def resolve_column(name: str) -> Column | str:
        if name not in _DERIVED_COLUMNS:
            return name
        derive, inputs = _DERIVED_COLUMNS[name]
        return derive(*map(col, inputs)).alias(name)

    is_event = col("kind").eqNullSafe("Event").alias("is_event")
    return decoded.select(
        *records.columns, "json_form", is_event, *map(resolve_column, columns)
    )


def audit_events(
    records: DataFrame, *columns: str, text: str = "msg_value"
) -> DataFrame:
    """Return the records that are valid JSON objects of kind `Event`, with the requested event columns added."""
    return (
        decode_records(records, *columns, text=text)
        .filter("is_event")
        .drop("json_form", "is_event")
    )


def exec_events(records: DataFrame, *columns: str) -> DataFrame:
    """Return pod exec audit events, including `subresource`. A text prefilter avoids parsing non-candidates."""
    candidates = records.filter(might_contain(col("msg_value"), "exec"))
    return audit_events(candidates, "subresource", *columns).filter(ecs.is_exec())


def normalize(
    records: DataFrame, default_cluster: str | None = None, ingested: bool = False
) -> DataFrame:
    """Return one row per audit event with the input columns, the 30 ECS leaf fields and `event_time`.

    `default_cluster` fills in missing cluster names. `ingested` adds `event.ingested`, the time at which the
    record was written to its topic.
    """
    return (
        map_records(records, default_cluster, ingested)
        .filter("is_event")
        .drop("json_form", "is_event")
    )


def map_records(
    records: DataFrame, default_cluster: str | None = None, ingested: bool = False
) -> DataFrame:
    """Apply the `normalize` mapping without filtering. The ECS fields are valid only where `is_event` is true."""
    documents = with_default_cluster(
        decode_records(records, *DOCUMENT_FIELDS, "event_time"), default_cluster
    )
    return (
        documents.withColumn("event_ingested", format_time(col("msg_time"), 6))
        if ingested
        else documents
    )


def with_default_cluster(events: DataFrame, cluster: str | None) -> DataFrame:
    """Fill null cluster names with `cluster`, since an API server does not log its own cluster's name."""
    if cluster is None or "cluster_name" not in events.columns:
        return events
    return events.fillna({"cluster_name": cluster})


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return exactly the records that `normalize` drops, each with a rejection `reason`."""
    reason = (
        when(col("json_form") == OBJECT, "wrong_kind")
        .when(col("json_form") != INVALID, "not_object")
        .when(col("msg_value").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("empty")
    )
    return (
        decode_records(records)
        .filter("NOT is_event")
        .select(*records.columns, reason.alias("reason"))
    )
