"""Streaming detection jobs. Each job returns the table that it maintains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from auditweir.functions import ecs
from auditweir.functions.aggregates import first_and_last_seen
from auditweir.functions.times import (
    MINUTE,
    floor_time,
    from_micros,
    to_micros,
    micros_between,
)
from auditweir.operators.documents import document_time, topic_documents
from auditweir.operators.normalize import audit_events
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize
from auditweir.schemas import WRITE_ORDER_COLUMNS
from auditweir.sources.keyed_table import DELETED_COLUMN, BatchId, KeyedTable
from auditweir.sources.store import read_store
from auditweir.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_count_deltas,
    deduplicate_stream,
    open_topic_stream,
    run,
)

# Unauthorized and Forbidden.
DENIAL_CODES = (401, 403)

_SESSION_COUNT_COLUMNS = ("events", "failures", "exec_events")


def watch_denied_bursts(
    spark: SparkSession,
    raw_topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_denials: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Detect source IPs with at least `min_denials` denied requests in a sliding window, a sign of probing.

    The target table holds only the alerts. Running counts for all windows are stored under `progress`.
    """
    table = KeyedTable(spark, target, ["source_ip", "window_start"])
    window_counts = KeyedTable(spark, f"{progress}/windows", table.keys)
    records = open_topic_stream(spark, raw_topic, pace)
    # Prefilter by substring to skip parsing. This is safe because JSON cannot escape the digits of a number.
    candidates = records.filter(
        greatest(*[col("msg_value").contains(str(code)) for code in DENIAL_CODES])
    )
    events = audit_events(
        candidates, "status_code", "precise_time", "event_id", "source_ip", "user_name"
    )
    denials = events.filter(col("status_code").isin(*DENIAL_CODES))
    valid_denials = denials.dropna(subset=["precise_time", "event_id", "source_ip"])
    unpivoted_df = (
        valid_denials.withColumn(
            "window_start", F.window("precise_time", window, slide)["start"]
        )
        .unpivot(table.keys, ["event_id", "user_name"], "field", "value")
        .filter("value IS NOT NULL")
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        count_exprs = (
            "int(field = 'event_id') AS denied_requests",
            "int(field = 'user_name') AS users",
        )
        deltas = materialize(batch_df.selectExpr(*table.keys, *count_exprs))
        apply_count_deltas(
            window_counts, deltas, ["denied_requests", "users"], batch_id
        )
        # Counts only increase, so an alert is never retracted.
        table.upsert(
            window_counts.read(only=deltas).filter(
                col("denied_requests") >= min_denials
            ),
            batch_id,
        )

    run(deduplicate_stream(unpivoted_df), f"{progress}/position", pace, write_batch)
    return table.read()


def watch_open_requests(
    spark: SparkSession,
    raw_topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track open long-running requests (exec, port-forward, watch). An end event may arrive before its start event."""
    table = KeyedTable(spark, target, ["event_id"])
    detail_columns = ["user_name", "cluster_name", "event_action"]
    events = audit_events(
        open_topic_stream(spark, raw_topic, pace),
        "event_id",
        "stage",
        "precise_time",
        *detail_columns,
    )
    is_start = col("stage") == ecs.STARTED
    is_end = col("stage").isin(ecs.COMPLETE, ecs.PANIC)
    start_details = struct(col("precise_time").alias("started_at"), *detail_columns)
    requests = (
        events.filter(col("event_id").isNotNull() & (is_start | is_end))
        .select(
            "event_id",
            when(
                is_start, struct(*WRITE_ORDER_COLUMNS, start_details.alias("details"))
            ).alias("start"),
        )
        .groupBy("event_id")
        .agg(
            F.max("start").alias("start"),
            bool_or(col("start").isNull()).alias(DELETED_COLUMN),
        )
    )
    started_requests = requests.filter("start IS NOT NULL").select(
        "event_id", "start.details.*", DELETED_COLUMN
    )
    run(started_requests, progress, pace, table.upsert)
    return table.read()


def watch_new_sources(
    spark: SparkSession,
    ecs_topic: str,
    store: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect (user, source IP) pairs that do not appear in the event store's history.

    The baseline is a snapshot of the store, taken on the first run and then reused. Otherwise a new IP would stop
    being reported as soon as its own events were stored.
    """
    key_columns = ["user_name", "source_ip"]
    table = KeyedTable(spark, target, key_columns)
    baseline = KeyedTable(spark, f"{progress}/history", key_columns)
    if not baseline.exists():
        baseline.overwrite(read_store(spark, store).select(*key_columns).distinct())
    known_users = Lookup.of(
        baseline.read().select("user_name", lit(True).alias("known_user")).distinct()
    )

    documents = topic_documents(
        open_topic_stream(spark, ecs_topic, pace), "timestamp_text", *key_columns
    )
    observed_pairs = (
        documents.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(*first_and_last_seen(document_time()))
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df = materialize(batch_df)
        new_pairs = materialize(
            batch_df.join(baseline.read(only=batch_df), key_columns, "left_anti")
        )
        flagged_pairs = known_users.join(new_pairs, ["user_name"]).fillna(
            {"known_user": False}
        )
        table.upsert(
            flagged_pairs.select(*key_columns, "known_user", "first_seen", "last_seen"),
            batch_id,
        )

    run(observed_pairs, f"{progress}/position", pace, write_batch)
    return table.read()


def watch_sessions(
    spark: SparkSession,
    documents: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Sessionize, per user, the store rows appended to a Parquet directory. A late row can merge two sessions.

    Spark's `session_window` needs a watermark and sorts all of a user's rows in one task. Here rows are pre-aggregated
    into one partial session per user and `gap`-sized time bucket, so a task's rows per user are bounded by the time span.
    """
    table = KeyedTable(spark, target, ["user_name", "session_start"])

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_applied(batch_id):
            return
        time_buckets = batch_df.groupBy(
            "user_name", floor_time(col("event_time"), gap).alias("slot")
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_event_at"),
            count("*").alias("events"),
            count_if(ecs.failed()).alias("failures"),
            count_if(ecs.is_exec()).alias("exec_events"),
        )
        partial_sessions = time_buckets.drop("slot").withColumn("stored", lit(False))
        if table.exists():
            partial_sessions = materialize(partial_sessions)
            partial_sessions = partial_sessions.unionByName(
                find_mergeable_sessions(table.read(), partial_sessions, gap).withColumn(
                    "stored", lit(True)
                )
            )
        table.upsert(_merge_sessions(partial_sessions, gap), batch_id)

    # Spark does not prune columns for `foreachBatch`, so declare only the required ones.
    read_schema = (
        "user_name string, event_time timestamp, outcome string, subresource string"
    )
    stream = open_topic_stream(spark, documents, pace, read_schema)
    run(stream.dropna(subset=["user_name", "event_time"]), progress, pace, write_batch)
    return table.read()


def find_mergeable_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that end no earlier than `gap` before the same user's earliest new partial session."""
    cutoff_micros = (F.min(unix_micros("session_start")) - to_micros(gap)).alias(
        "since"
    )
    user_cutoffs = Lookup.of(
        partial_sessions.groupBy("user_name").agg(cutoff_micros),
        earliest=F.min("since"),
    )
    recent_sessions = sessions.filter(
        col("last_event_at") >= from_micros(user_cutoffs.stats["earliest"])
    )
    return (
        user_cutoffs.join(recent_sessions, ["user_name"], "inner")
        .filter("unix_micros(last_event_at) >= since")
        .drop("since")
    )


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions. Return new or updated sessions, plus a tombstone for each stored session merged into another."""
    user_window = Window.partitionBy("user_name").orderBy("session_start", "stored")
    previous_max_end = F.max("last_event_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = partial_sessions.withColumn(
        "opens", micros_between(previous_max_end, "session_start") > to_micros(gap)
    )
    sessions = (
        with_start_flags.withColumn("session_no", count_if("opens").over(user_window))
        .groupBy("user_name", "session_no")
        .agg(
            F.min("session_start").alias("merged_start"),
            F.max("last_event_at").alias("last_event_at"),
            *[F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS],
            collect_list(when(col("stored"), col("session_start"))).alias(
                "former_starts"
            ),
            bool_and("stored").alias("untouched"),
        )
    )
    return (
        sessions.filter("NOT untouched")
        .withColumn(
            "session_start",
            explode(array_union(array("merged_start"), "former_starts")),
        )
        .withColumn(DELETED_COLUMN, col("session_start") != col("merged_start"))
        .select(
            "user_name",
            "session_start",
            "last_event_at",
            *_SESSION_COUNT_COLUMNS,
            DELETED_COLUMN,
        )
    )
