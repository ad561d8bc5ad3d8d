"""The three hops of the audit event pipeline: audit log -> raw topic -> ECS topic -> event store.

Each hop saves its own checkpoint and metrics under `progress` and can be stopped and restarted at any time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from auditweir import schemas
from auditweir.files import AppendOnlyDirectory
from auditweir.functions.json_text import OBJECT
from auditweir.operators.allowlist import changes
from auditweir.operators.approval import Policy, restamp
from auditweir.operators.documents import (
    drop_transport_keys,
    parse_envelopes,
    flatten_payload,
    to_store_rows,
)
from auditweir.operators.shipping import deduplicate_lines, add_record_timestamp
from auditweir.plans.scratch import materialize, new_scratch_path, temporary_steps
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.audit_log import (
    number_lines,
    require_unchanged,
    stream_audit_log,
)
from auditweir.sources.keyed_table import BatchId, KeyedTable
from auditweir.sources.store import EventStore
from auditweir.sources.topics import (
    append_topic,
    is_topic_append_committed,
    read_topic,
    topic_name,
)
from auditweir.streaming.mapping import Mapper, Mapping
from auditweir.streaming.metrics import HopReport, MetricsTable, build_counter_columns
from auditweir.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    drain_batch,
    open_topic_stream,
    run,
)

_LOG = logging.getLogger(__name__)

# `monotonically_increasing_id` uses 33 bits for the row number in a partition. Reserve that offset range per batch.
_OFFSETS_PER_BATCH = 2**33

DEFAULT_MAPPING = Mapping()


def ship(
    spark: SparkSession,
    audit_log: str,
    raw_topic: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    log_format: str = "parquet",
) -> HopReport:
    """Append every log line to the raw topic exactly once, unfiltered, with the API server's time as `@timestamp`.

    Lines can arrive duplicated and out of order. Deduplication uses a bitmap with one bit per shipped line, whereas
    a streaming `dropDuplicates` would keep a state row per line. Fails if a text file has changed since it was shipped.
    """
    shipped_lines = KeyedTable(spark, f"{progress}/shipped_lines", ["log_file", "word"])
    shipped_files = KeyedTable(spark, f"{progress}/shipped_files", ["log_file"])

    def validate_shipped_files() -> None:
        if shipped_files.exists():
            require_unchanged(shipped_files.read(), audit_log)

    def publish_batch(lines: DataFrame, batch_id: BatchId) -> dict[str, int]:
        if log_format == "text":
            validate_shipped_files()
            lines, file_sizes = number_lines(lines)
            shipped_files.upsert(file_sizes)
        duplicate_positions, bitmap_updates = _find_duplicate_positions(
            lines, shipped_lines
        )
        records = _to_raw_records(
            deduplicate_lines(lines, duplicate_positions), batch_id
        )
        # Publish before updating the bitmap: after a crash in between, the retried batch finds its append committed.
        counts = _publish(
            records,
            col("is_new"),
            build_counter_columns(lit(True), col("copies")),
            raw_topic,
            batch_id,
        )
        shipped_lines.upsert(bitmap_updates)
        return counts

    validate_shipped_files()
    stream = stream_audit_log(spark, audit_log, log_format, **pace.source_options)
    return _run_hop("ship", stream, progress, pace, publish_batch)


def transform(
    spark: SparkSession,
    raw_topic: str,
    ecs_topic: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    mapping: Mapping = DEFAULT_MAPPING,
) -> HopReport:
    """Convert each audit event in the raw topic to one JSON document on the ECS topic, dropping all other records.

    Each document keeps the partition, offset and timestamp of its raw record, which preserves write order.
    """
    mapper = Mapper(spark, mapping)
    is_event = col("is_event")

    def publish_batch(records: DataFrame, batch_id: BatchId) -> dict[str, int]:
        return _publish(
            mapper.texts(ensure_parallelism(records, schemas.POSITION_COLUMNS)),
            is_event,
            build_counter_columns(is_event),
            ecs_topic,
            batch_id,
        )

    stream = open_topic_stream(spark, raw_topic, pace, schemas.TRACED_TOPIC)
    return _run_hop("transform", stream, progress, pace, publish_batch)


def load(
    spark: SparkSession,
    ecs_topic: str,
    store: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> HopReport:
    """Upsert documents from the ECS topic into the event store by `row_id`."""

    def to_documents(records: DataFrame) -> DataFrame:
        status_columns = {
            "json_form": coalesce("error", lit(OBJECT)),
            "is_event": isnotnull("row_id"),
        }
        return drop_transport_keys(
            _unpack_documents(records).withColumns(status_columns)
        )

    return _run_store_hop(
        "load",
        open_topic_stream(spark, ecs_topic, pace, schemas.DOCUMENT_TOPIC),
        store,
        progress,
        pace,
        to_documents,
    )


def replay(
    spark: SparkSession,
    raw_topic: str,
    store: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    mapping: Mapping = DEFAULT_MAPPING,
) -> HopReport:
    """Reprocess every retained raw event after a mapping change and overwrite its stored document.

    Each call starts from the earliest offset, so an interrupted replay can simply be rerun. Documents whose raw
    events have expired are left unchanged. Without an allowlist, replayed exec events lose their approval flag. A load
    that resumes afterwards overwrites a replayed document only with one that is newer than all replayed records.
    """
    (max_msg_time_micros,) = (
        read_topic(spark, raw_topic).agg(unix_micros(F.max("msg_time"))).first()
    )
    stream = open_topic_stream(spark, raw_topic, pace, schemas.TRACED_TOPIC)
    progress = new_scratch_path(spark, "replay")
    return _run_store_hop(
        "replay",
        stream,
        store,
        progress,
        pace,
        _build_document_transform(spark, mapping),
        max_msg_time_micros,
    )


def switch_policy(
    spark: SparkSession,
    raw_topic: str,
    allowlist: str,
    store: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    policy: Policy = Policy.USER,
    default_cluster: str | None = None,
) -> HopReport:
    """Migrate a store to another allowlist: backfill its exec approvals, then load events under the new policy.

    Stored exec events are re-evaluated as of their request time, on the first run only. Incoming ones are
    evaluated as of their record timestamp.
    """
    event_store = EventStore(spark, store)
    marker_dir = AppendOnlyDirectory(spark, progress)
    if not marker_dir.exists("restamped"):
        allowlist_history = changes(read_topic(spark, allowlist, schemas.CHANGELOG))
        with temporary_steps(spark):
            event_store.amend(
                lambda stored_df: restamp(
                    stored_df, allowlist_history, policy, col("event_start")
                )
            )
        marker_dir.create_text("restamped", policy.value)
    to_documents = _build_document_transform(
        spark, Mapping(allowlist, policy, default_cluster, as_arrived=True)
    )
    return _run_store_hop(
        "switch",
        open_topic_stream(spark, raw_topic, pace, schemas.TRACED_TOPIC),
        store,
        progress,
        pace,
        to_documents,
    )


def run_all_hops(
    spark: SparkSession,
    audit_log: str,
    raw_topic: str,
    ecs_topic: str,
    store: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    mapping: Mapping = DEFAULT_MAPPING,
    log_format: str = "parquet",
) -> Sequence[HopReport]:
    """Bring the store up to date with the audit log by processing each hop's backlog in sequence."""
    if pace.interval is not None:
        raise ValueError(
            "to keep running, start ship, transform and load as separate jobs"
        )
    return [
        ship(spark, audit_log, raw_topic, f"{progress}/ship", pace, log_format),
        transform(spark, raw_topic, ecs_topic, f"{progress}/transform", pace, mapping),
        load(spark, ecs_topic, store, f"{progress}/load", pace),
    ]


def batch_metrics(spark: SparkSession, progress: str) -> DataFrame:
    """Return the read, rejected and written counts of each completed batch. Safe to call while the hop is running."""
    return MetricsTable(spark, progress).read()


def _find_duplicate_positions(
    lines: DataFrame, shipped_lines: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's duplicate or already shipped positions and its bitmap updates, reading only position columns."""
    position_counts = lines.groupBy(*schemas.LINE_POSITION_COLUMNS).agg(
        count("*").alias("copies")
    )
    positions = materialize(
        position_counts.selectExpr(
            "*", "line_no >> 6 AS word", "1L << (line_no & 63) AS bit"
        )
    )
    if shipped_lines.exists():
        existing_bitmaps = shipped_lines.read(
            only=materialize(positions.select(*shipped_lines.keys).distinct())
        )
        positions = materialize(
            positions.join(existing_bitmaps, shipped_lines.keys, "left").fillna(
                {"bits": 0}
            )
        )
    else:
        positions = positions.withColumn("bits", lit(0))
    flagged_positions = positions.selectExpr(
        *schemas.LINE_POSITION_COLUMNS, "copies", "bit & bits = 0 AS is_new"
    )
    bitmap_updates = positions.groupBy(*shipped_lines.keys).agg(
        expr("bit_or(bit | bits) AS bits")
    )
    return flagged_positions.filter("copies > 1 OR NOT is_new"), bitmap_updates


def _to_raw_records(lines: DataFrame, batch_id: BatchId) -> DataFrame:
    """Convert log lines to topic records. Each Spark partition is a topic partition whose offsets increase across batches."""
    offset = (
        batch_id.number * _OFFSETS_PER_BATCH
        + monotonically_increasing_id() % _OFFSETS_PER_BATCH
    )
    return add_record_timestamp(lines).withColumns(
        {
            "msg_offset": offset,
            "msg_partition": spark_partition_id(),
            "msg_time": current_timestamp(),
        }
    )


def _publish(
    records: DataFrame,
    condition: Column,
    counters: dict[str, Column],
    topic: str,
    batch_id: BatchId,
) -> dict:
    """Append records matching `condition` with null keys. Return the `rows` added and counter totals over all records."""
    observation = Observation()
    counter_sums = [
        zeroifnull(F.sum(counter)).alias(name) for name, counter in counters.items()
    ]
    topic_records = records.withColumns(
        {"topic": lit(topic_name(topic)), "msg_key": lit(None).cast("string")}
    )
    columns = [
        name
        for name in StructType.fromDDL(schemas.DOCUMENT_TOPIC).names
        if name in topic_records.columns
    ]
    output_df = (
        topic_records.observe(observation, *counter_sums)
        .filter(condition)
        .select(*columns)
    )
    if is_topic_append_committed(records.sparkSession, topic, batch_id):
        drain_batch(output_df)
    return {"rows": append_topic(output_df, topic, batch_id), **observation.get}


def _unpack_documents(records: DataFrame) -> DataFrame:
    """Parse and flatten the documents in ECS topic records. Documents built with a field map also keep their full JSON."""
    mapped_document = when(isnotnull("document_id"), col("msg_value"))
    flattened_df = flatten_payload(parse_envelopes(records))
    return flattened_df.withColumns(
        {
            "row_id": coalesce("document_id", "row_id"),
            "mapped_document": mapped_document,
        }
    )


def _build_document_transform(
    spark: SparkSession, mapping: Mapping
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps raw records directly to the documents that `transform` and `load` would produce."""
    mapper = Mapper(spark, mapping)

    def to_documents(records: DataFrame) -> DataFrame:
        if mapping.field_map:
            serialized_df = mapper.texts(records).withColumnRenamed(
                "json_form", "raw_form"
            )
            return _unpack_documents(serialized_df).withColumnRenamed(
                "raw_form", "json_form"
            )
        mapped_df = mapper.leaves(records)
        return (
            mapped_df
            if mapping.allowlist
            else mapped_df.withColumn("approved_exec", lit(None).cast("boolean"))
        )

    return to_documents


def _run_store_hop(
    hop: str,
    stream: DataFrame,
    store: str,
    progress: str,
    pace: TriggerConfig,
    to_documents: Callable[[DataFrame], DataFrame],
    replay_cutoff_micros: int | None = None,
) -> HopReport:
    event_store = EventStore(stream.sparkSession, store)
    is_event = col("is_event")

    def upsert_batch(records: DataFrame, batch_id: BatchId) -> dict[str, int]:
        store_rows = to_store_rows(
            to_documents(ensure_parallelism(records, schemas.POSITION_COLUMNS))
        )
        keyed_rows = store_rows.withColumn("row_id", when(is_event, col("row_id")))
        return event_store.upsert(
            keyed_rows,
            batch_id,
            replay_cutoff_micros,
            **build_counter_columns(is_event),
        )

    return _run_hop(hop, stream, progress, pace, upsert_batch)


def _run_hop(
    hop: str,
    stream: DataFrame,
    progress: str,
    pace: TriggerConfig,
    write_batch: Callable[[DataFrame, BatchId], dict[str, int]],
) -> HopReport:
    report = HopReport(hop)
    metrics = MetricsTable(stream.sparkSession, progress)

    def write_batch_with_metrics(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Metrics are written last, so they also mark the batch as complete.
        if not metrics.has(batch_id):
            counts = write_batch(batch_df, batch_id)
            metrics.record(hop, batch_id, counts)
            report.add(counts)
            _LOG.info("%s", report)

    run(stream, f"{progress}/position", pace, write_batch_with_metrics)
    return report
