"""Explicit schemas for audit events, ECS documents and their tables. Schemas are never inferred."""

from __future__ import annotations

from auditweir.functions.json_text import BOOLEAN, INT, STRINGS, Field

# Kubernetes audit event fields, keyed by the library's column names.
EVENT_FIELDS = {
    "kind": Field.at("kind"),
    "audit_level": Field.at("level"),
    "event_id": Field.at("auditID"),
    "stage": Field.at("stage"),
    "request_uri": Field.at("requestURI"),
    "verb": Field.at("verb"),
    "user_name": Field.at("user.username"),
    "user_uid": Field.at("user.uid"),
    "user_groups": Field.at("user.groups", STRINGS),
    "credential_ids": Field(
        ("user", "extra", "authentication.kubernetes.io/credential-id"), STRINGS
    ),
    "impersonated_user": Field.at("impersonatedUser.username"),
    "source_ips": Field.at("sourceIPs", STRINGS),
    "user_agent": Field.at("userAgent"),
    "resource_type": Field.at("objectRef.resource"),
    "namespace_name": Field.at("objectRef.namespace"),
    "resource_name": Field.at("objectRef.name"),
    "subresource": Field.at("objectRef.subresource"),
    "status_code": Field.at("responseStatus.code", INT),
    "event_start": Field.at("requestReceivedTimestamp"),
    "stage_timestamp_raw": Field.at("stageTimestamp"),
    "authz_decision": Field(("annotations", "authorization.k8s.io/decision")),
    "authz_reason": Field(("annotations", "authorization.k8s.io/reason")),
    "cluster_name": Field.at("cluster"),
}

# The 30 leaf fields present in every ECS document, keyed by column name.
DOCUMENT_FIELDS = {
    "timestamp_text": Field.at("@timestamp"),
    "event_id": Field.at("event.id"),
    "event_start": Field.at("event.start"),
    "event_end": Field.at("event.end"),
    "event_type": Field.at("event.type", STRINGS),
    "event_kind": Field.at("event.kind"),
    "event_action": Field.at("event.action"),
    "outcome": Field.at("event.outcome"),
    "event_dataset": Field.at("event.dataset"),
    "user_name": Field.at("user.name"),
    "user_uid": Field.at("user.id"),
    "user_roles": Field.at("user.roles", STRINGS),
    "source_ip": Field.at("source.ip"),
    "stage": Field.at("k8s.audit.stage"),
    "audit_level": Field.at("k8s.audit.level"),
    "verb": Field.at("k8s.audit.verb"),
    "subresource": Field.at("k8s.audit.subresource"),
    "request_uri": Field.at("k8s.audit.request_uri"),
    "stage_timestamp_raw": Field.at("k8s.audit.stage_timestamp_raw"),
    "row_id": Field.at("k8s.audit.row_id"),
    "exec_command": Field.at("k8s.audit.exec_command", STRINGS),
    "authz_decision": Field.at("k8s.audit.authz_decision"),
    "orchestrator_type": Field.at("orchestrator.type"),
    "cluster_name": Field.at("orchestrator.cluster.name"),
    "namespace_name": Field.at("orchestrator.namespace"),
    "resource_type": Field.at("orchestrator.resource.type"),
    "resource_name": Field.at("orchestrator.resource.name"),
    "http_method": Field.at("http.request.method"),
    "status_code": Field.at("http.response.status_code", INT),
    "user_agent": Field.at("user_agent.original"),
}

# Optional fields, present only in documents that were enriched with them.
STAMP_FIELDS = {
    "approved_exec": Field.at("k8s.audit.approved_exec", BOOLEAN),
    "event_ingested": Field.at("event.ingested"),
}

DOCUMENT_SECTIONS = list(
    dict.fromkeys(field.path[0] for field in DOCUMENT_FIELDS.values())
)

# Columns that define a record's position in its topic and its write order.
POSITION_COLUMNS = ["msg_partition", "msg_offset"]
WRITE_ORDER_COLUMNS = ["msg_time", *POSITION_COLUMNS]

# Columns that define a line's position in the audit logs.
LINE_POSITION_COLUMNS = ["log_file", "line_no"]

AUDIT_LOG = "log_file string, line_no bigint, line_text string"
CHANGELOG = "msg_offset bigint, msg_time timestamp, msg_key string, msg_value string"
TOPIC = "msg_offset bigint, msg_partition int, msg_time timestamp, topic string, msg_key string, msg_value string"

# Topic schema with lineage columns that identify each record's source log line.
TRACED_TOPIC = f"{TOPIC}, log_file string, line_no bigint"

# ECS topic schema. A field map can override any field, so mapped records carry their `row_id` in `document_id`.
DOCUMENT_TOPIC = f"{TRACED_TOPIC}, document_id string, mapped_paths string"

EVENT_STORE = """
    row_id string, event_time timestamp, event_id string, event_start timestamp, event_end timestamp,
    event_type array<string>, event_kind string, event_action string, outcome string, event_dataset string,
    user_name string, user_uid string, user_roles array<string>, source_ip string, stage string,
    audit_level string, verb string, subresource string, request_uri string, stage_timestamp_raw string,
    exec_command array<string>, authz_decision string, approved_exec boolean, orchestrator_type string,
    cluster_name string, namespace_name string, resource_type string, resource_name string,
    http_method string, status_code int, user_agent string
"""
STORE_COLUMNS = [declaration.split()[0] for declaration in EVENT_STORE.split(",")]

# Columns added to the store on load: `event.ingested`, the full field-mapped document, and the paths the map set.
OPTIONAL_STORE_COLUMNS = ["event_ingested", "mapped_document", "mapped_paths"]

HOP_SAMPLES = (
    "shipper string, hop string, metric string, scraped_at timestamp, reading bigint"
)
EXEC_REVIEWS = (
    "review_id bigint, event_id string, reviewed_at timestamp, verdict string"
)
FIELD_MAP = "source_path string, ecs_path string"
DETECTION_RULES = """
    rule_id bigint, rule_name string, severity string, enabled boolean, actions array<string>,
    resource_type string, outcome string, user_prefix string, command_text string,
    min_requests int, window_minutes int
"""
