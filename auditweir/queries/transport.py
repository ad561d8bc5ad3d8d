"""Jobs that move audit events from the logs through the raw and ECS topics into the store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, isnotnull, lit, zeroifnull

from auditweir import batch, schemas
from auditweir.functions.ecs import is_exec
from auditweir.functions.json_layout import leaf_count
from auditweir.functions.times import parse_time
from auditweir.operators import allowlist, approval, documents, shipping
from auditweir.operators.normalize import decode_records
from auditweir.plans.scratch import materialize, new_scratch_path
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.audit_log import read_audit_log
from auditweir.sources.store import EventStore, read_store
from auditweir.sources.tables import Tables
from auditweir.sources.topics import read_topic
from auditweir.streaming import hops
from auditweir.streaming.metrics import COUNTER_NAMES


def scan_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all collected audit log lines with their source file and line number."""
    return read_audit_log(spark, Tables(spark, data_dir).path("audit_log"))


def scan_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic from its earliest offset."""
    return read_topic(spark, Tables(spark, data_dir).path("raw_topic"))


def scan_allowlist_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full allowlist changelog, including keys, and flag tombstones."""
    return Tables(spark, data_dir).allowlist_topic.withColumn(
        "is_tombstone", col("msg_value").isNull()
    )


def scan_ecs_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ECS topic record's transport envelope and the `row_id` of its payload."""
    envelopes = documents.parse_envelopes(Tables(spark, data_dir).ecs_topic, ["row_id"])
    return envelopes.selectExpr(
        *schemas.POSITION_COLUMNS,
        *documents.TRANSPORT_KEYS,
        "payload.row_id AS payload_row_id",
    )


def lift_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each ECS topic record's payload into top-level columns alongside the transport keys."""
    envelopes = documents.parse_envelopes(
        Tables(spark, data_dir).ecs_topic, [*schemas.DOCUMENT_FIELDS, "approved_exec"]
    )
    return documents.flatten_payload(envelopes).drop("msg_time", "msg_key", "msg_value")


def drop_transport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the partition, offset and document fields of each ECS topic record."""
    return documents.drop_transport_keys(lift_payload(spark, data_dir))


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the API server's event time to each collected log line, as a timestamp and as epoch seconds."""
    timestamped = shipping.add_record_timestamp(Tables(spark, data_dir).audit_log)
    epoch_seconds = shipping.to_epoch_seconds("record_time").alias("epoch_seconds")
    return timestamped.select(
        *schemas.LINE_POSITION_COLUMNS, "line_text", "record_time", epoch_seconds
    )


def publish_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log into a new raw topic and return the message value published for each line."""
    work_dir = new_scratch_path(spark, "ship")
    hops.ship(
        spark,
        Tables(spark, data_dir).path("audit_log"),
        f"{work_dir}/raw",
        f"{work_dir}/progress",
    )
    return read_topic(spark, f"{work_dir}/raw", schemas.TRACED_TOPIC).select(
        *schemas.LINE_POSITION_COLUMNS, "msg_value"
    )


def ship_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship the audit log and return the timestamp and audit ID parsed from each published record."""
    records = ensure_parallelism(
        publish_raw(spark, data_dir), schemas.LINE_POSITION_COLUMNS
    )
    return decode_records(
        records, "precise_time", "event_id", "stage_timestamp_raw"
    ).select(
        *schemas.LINE_POSITION_COLUMNS,
        col("precise_time").alias("record_time"),
        shipping.to_epoch_seconds("precise_time").alias("epoch_seconds"),
        col("event_id").alias("audit_id"),
        col("stage_timestamp_raw").alias("stage_timestamp"),
    )


def publish_ecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a new ECS topic and return the published records, which have no message key."""
    return _run_transform(spark, data_dir, hops.DEFAULT_MAPPING).select(
        *schemas.WRITE_ORDER_COLUMNS, "msg_key", "msg_value"
    )


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: stream raw records into ECS documents and read the core fields back from the topic."""
    fields = ["event_action", "outcome", "user_name", "source_ip", "cluster_name"]
    published = _parse_documents(
        _run_transform(spark, data_dir, hops.DEFAULT_MAPPING),
        "timestamp_text",
        "event_type",
        *fields,
    )
    events = published.withColumns(
        {"event_time": documents.document_time(), "event_type": get("event_type", 0)}
    )
    return events.select("row_id", "event_time", "event_type", *fields)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw records into ECS documents with exec approval flags and read the flags back from the topic."""
    mapping = hops.Mapping(allowlist=Tables(spark, data_dir).path("allowlist_topic"))
    fields = ["row_id", "user_name", "cluster_name", "subresource", "approved_exec"]
    return _parse_documents(_run_transform(spark, data_dir, mapping), *fields).select(
        *fields
    )


def upsert_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ECS topic into a copy of the store and label each document as kept, overwritten or inserted."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "load")
    store = EventStore(spark, f"{work_dir}/store")
    store.import_documents(tables.event_store)
    hops.load(
        spark, tables.path("ecs_topic"), f"{work_dir}/store", f"{work_dir}/progress"
    )
    output_columns = [
        "event_time",
        "event_action",
        "outcome",
        "user_name",
        "source_ip",
        "approved_exec",
    ]
    return _add_row_origin(store.read(), tables.event_store, output_columns)


def replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic into a copy of the store and label each document as kept, overwritten or inserted."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "store")
    store = EventStore(spark, path)
    store.import_documents(tables.event_store)
    hops.replay(spark, tables.path("raw_topic"), path)
    return _add_row_origin(
        store.read(),
        tables.event_store,
        ["event_time", "event_action", "outcome", "source_ip"],
    )


def audit_log_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three pipeline hops into a new store and return its enriched, deduplicated documents."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "hops")
    paths = [f"{work_dir}/{name}" for name in ("raw", "ecs", "store", "progress")]
    hops.run_all_hops(
        spark,
        tables.path("audit_log"),
        *paths,
        mapping=hops.Mapping(tables.path("allowlist_topic")),
    )
    stored = EventStore(spark, f"{work_dir}/store").read()
    return stored.select(
        "row_id", "event_time", "user_name", "event_action", "approved_exec"
    )


def ingest_time_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate `event.ingested` through transform and load into a store copy, then read it back from an export."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "ingested")
    batch.import_store(spark, tables.path("event_store"), f"{work_dir}/store")
    _transform_and_load(tables, work_dir, hops.Mapping(ingested=True))
    batch.export_store(spark, f"{work_dir}/store", f"{work_dir}/export", gzip=True)
    return batch.read_export(
        spark,
        f"{work_dir}/export",
        "row_id",
        "timestamp_text",
        "user_name",
        "event_ingested",
    ).select(
        "row_id",
        documents.document_time().alias("event_time"),
        "user_name",
        parse_time(col("event_ingested")).alias("event_ingested"),
        isnotnull("event_ingested").alias("has_ingested"),
    )


def rebuild_store_by_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the raw topic using the field map and return its full documents."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "mapped")
    _transform_and_load(
        tables, work_dir, hops.Mapping(field_map=tables.path("field_map"))
    )
    leaf_count_expr = f"{leaf_count('mapped_document')} AS leaf_count"
    stored = EventStore(spark, f"{work_dir}/store").read()
    return stored.selectExpr(
        "row_id", "mapped_document AS document", leaf_count_expr, "mapped_paths"
    )


def switch_approval_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the store to the user-keyed allowlist and return each exec's historical and current approval."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "switch")
    policy = approval.Policy.USER
    batch.import_store(spark, tables.path("event_store"), f"{work_dir}/store")
    sources = tables.path("raw_topic"), tables.path("user_allowlist_topic")
    hops.switch_policy(
        spark, *sources, f"{work_dir}/store", f"{work_dir}/progress", policy=policy
    )
    required_columns = [
        "row_id",
        *policy.columns,
        "subresource",
        "approved_exec",
        "event_start",
        "load_no",
        "msg_time",
    ]
    stored = (
        EventStore(spark, f"{work_dir}/store").read(*required_columns).filter(is_exec())
    )
    timestamped = stored.withColumn(
        "judged_at", expr("if(load_no = 0, event_start, msg_time)")
    )
    output_columns = [*policy.columns, "judged_at"]
    execs = materialize(
        _add_row_origin(
            timestamped,
            tables.event_store,
            [*output_columns, "subresource", "approved_exec"],
        )
    )
    changes = allowlist.changes(tables.user_allowlist_topic)
    active_keys = allowlist.get_active_keys(tables.user_allowlist_topic)
    as_of_approvals = approval.evaluate_approval_as_of(
        execs, changes, "judged_at", ["row_id"], policy, granted_only=True
    )
    current = approval.stamp(
        execs.withColumnRenamed("approved_exec", "stored"), active_keys, policy
    ).filter("row_id IS NOT NULL")
    joined = current.join(as_of_approvals, "row_id", "left").fillna(
        {"status": "never_granted"}
    )
    approval_exprs = "stored AS approved_exec", "approved_exec AS approved_now"
    return joined.selectExpr(
        "row_id", "origin", *output_columns, "status", *approval_exprs
    )


def monitor_running_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each hop on its own source table and return its metric totals and target row count."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "monitor")

    def run_and_summarize(
        hop: Callable,
        source: str,
        read_target: Callable[[SparkSession, str], DataFrame],
    ) -> DataFrame:
        target_path = f"{work_dir}/{source}-target"
        progress_path = f"{work_dir}/{source}-progress"
        report = hop(spark, tables.path(source), target_path, progress_path)
        counter_sums = [zeroifnull(F.sum(name)).alias(name) for name in COUNTER_NAMES]
        row_count = (
            read_target(spark, target_path).agg(count("*")).scalar()
            if report.batches
            else lit(0).cast("bigint")
        )
        totals = hops.batch_metrics(spark, progress_path).agg(*counter_sums)
        return totals.select(
            lit(report.hop).alias("hop"), *COUNTER_NAMES, row_count.alias("target_rows")
        )

    return (
        run_and_summarize(hops.ship, "audit_log", read_topic)
        .unionByName(run_and_summarize(hops.transform, "raw_topic", read_topic))
        .unionByName(run_and_summarize(hops.load, "ecs_topic", read_store))
    )


def expire_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw topic's last seven days to a new topic and report expired and retained records per partition."""
    return batch.expire(
        spark, Tables(spark, data_dir).path("raw_topic"), new_scratch_path(spark, "raw")
    )


def _run_transform(
    spark: SparkSession, data_dir: str, mapping: hops.Mapping
) -> DataFrame:
    work_dir = new_scratch_path(spark, "transform")
    hops.transform(
        spark,
        Tables(spark, data_dir).path("raw_topic"),
        f"{work_dir}/ecs",
        f"{work_dir}/progress",
        mapping=mapping,
    )
    return read_topic(spark, f"{work_dir}/ecs")


def _transform_and_load(tables: Tables, work_dir: str, mapping: hops.Mapping) -> None:
    hops.transform(
        tables.spark,
        tables.path("raw_topic"),
        f"{work_dir}/ecs",
        f"{work_dir}/transform",
        mapping=mapping,
    )
    hops.load(tables.spark, f"{work_dir}/ecs", f"{work_dir}/store", f"{work_dir}/load")


def _parse_documents(records: DataFrame, *fields: str) -> DataFrame:
    return documents.topic_documents(
        ensure_parallelism(records, schemas.POSITION_COLUMNS), *fields
    )


def _add_row_origin(
    final_store: DataFrame, initial_store: DataFrame, output_columns: list[str]
) -> DataFrame:
    unchanged = final_store.filter("load_no = 0").withColumn("origin", lit("kept"))
    existing_keys = initial_store.select("row_id", lit("overwritten").alias("origin"))
    upserted = (
        final_store.filter("load_no > 0")
        .join(existing_keys, "row_id", "left")
        .fillna({"origin": "inserted"})
    )
    return unchanged.unionByName(upserted).select("row_id", "origin", *output_columns)
