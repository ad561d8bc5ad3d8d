"""Streaming jobs that track allowlist state, evaluate exec approvals and alert on unapproved execs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    unix_micros,
)

from auditweir import schemas
from auditweir.functions.ecs import command_line, is_exec, is_unapproved
from auditweir.functions.json_text import might_contain
from auditweir.functions.times import from_micros
from auditweir.operators.allowlist import changes
from auditweir.operators.approval import Policy, evaluate_approval_as_of
from auditweir.operators.documents import topic_documents
from auditweir.operators.normalize import exec_events
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize_with_stats
from auditweir.sources.appends import append_idempotent, is_append_committed
from auditweir.sources.keyed_table import BatchId, KeyedTable
from auditweir.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    drain_batch,
    deduplicate_stream,
    open_topic_stream,
    run,
)


def track_allowlist(
    spark: SparkSession,
    allowlist: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of each allowlist key's current state and its grant and revocation counts."""
    table = KeyedTable(spark, target, ["msg_key"])
    changes_df = changes(open_topic_stream(spark, allowlist, pace, schemas.CHANGELOG))
    state_df = changes_df.groupBy("msg_key").agg(
        max_by("is_grant", "msg_offset").alias("is_live"),
        F.max("msg_offset").alias("last_offset"),
        max_by("msg_time", "msg_offset").alias("changed_at"),
        count_if("is_grant").alias("grants"),
        count_if(~col("is_grant")).alias("revocations"),
    )
    run(state_df, progress, pace, table.upsert)
    return table.read()


def stamp_as_arrived(
    spark: SparkSession,
    raw_topic: str,
    allowlist: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    policy: Policy = Policy.GROUP,
) -> DataFrame:
    """Maintain and return a table of execs, each evaluated against the allowlist as of its `msg_time`.

    The two streams are not synchronized. When an allowlist change arrives late, the affected execs are
    re-evaluated, so the result does not depend on micro-batch boundaries.
    """
    table = KeyedTable(spark, target, schemas.POSITION_COLUMNS)
    history_path = f"{progress}/changes"
    caller_columns = dict.fromkeys(["user_name", *policy.columns])
    execs_df = exec_events(
        open_topic_stream(spark, raw_topic, pace), *caller_columns
    ).select(*schemas.WRITE_ORDER_COLUMNS, *caller_columns)
    changes_df = changes(open_topic_stream(spark, allowlist, pace, schemas.CHANGELOG))
    changes_df = changes_df.select("msg_offset", "msg_time", "msg_key", "is_grant")
    is_change = col("is_grant").isNotNull()

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.has_applied(batch):
            return
        batch_df, stats = materialize_with_stats(batch_df, changes=count_if(is_change))
        pending_df = batch_df.filter(~is_change).select(
            *execs_df.columns, lit(None).cast("boolean").alias("approved_exec")
        )
        if stats["changes"] or not table.exists():
            append_idempotent(
                batch_df.filter(is_change)
                .select(*changes_df.columns)
                .hint("rebalance"),
                history_path,
                batch,
            )
        if stats["changes"] and table.exists():
            pending_df = pending_df.unionByName(
                find_affected_execs(table.read(), batch_df.filter(is_change), policy)
            )
        evaluated_df = evaluate_approval_as_of(
            pending_df,
            spark.read.schema(changes_df.schema).parquet(history_path),
            "msg_time",
            pending_df.columns,
            policy,
        )
        is_approved = col("status") == "approved"
        upserts_df = evaluated_df.filter(~is_approved.eqNullSafe(col("approved_exec")))
        table.upsert(
            upserts_df.select(*execs_df.columns, is_approved.alias("approved_exec")),
            batch,
        )

    run(
        execs_df.unionByName(changes_df, allowMissingColumns=True),
        f"{progress}/position",
        pace,
        write_batch,
    )
    return table.read()


def find_affected_execs(
    execs_df: DataFrame, changes_df: DataFrame, policy: Policy
) -> DataFrame:
    """Return the execs that match a changed allowlist key and were written at or after that change."""
    first_change_micros = F.min(unix_micros("msg_time")).alias("since")
    changed_keys = Lookup.of(
        changes_df.groupBy("msg_key").agg(first_change_micros), earliest=F.min("since")
    )
    recent_df = execs_df.filter(
        col("msg_time") >= from_micros(changed_keys.stats["earliest"])
    )
    matched_df = changed_keys.join(
        recent_df.withColumn("msg_key", explode(policy.keys())), ["msg_key"], "inner"
    )
    return (
        matched_df.filter("unix_micros(msg_time) >= since")
        .select(*execs_df.columns)
        .distinct()
    )


def alert_unapproved_execs(
    spark: SparkSession,
    ecs_topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append one alert per unapproved exec, deduplicated across audit stages and redeliveries. Return all alerts."""
    records_df = open_topic_stream(spark, ecs_topic, pace).filter(
        might_contain(col("msg_value"), "approved_exec")
    )
    id_columns = ["event_id", "user_name", "cluster_name", "namespace_name"]
    documents_df = topic_documents(
        records_df,
        *id_columns,
        "resource_name",
        "exec_command",
        "subresource",
        "approved_exec",
    )
    alerts_df = documents_df.filter(is_exec() & is_unapproved()).select(
        *id_columns,
        col("resource_name").alias("pod_name"),
        coalesce(command_line(), lit("")).alias("command"),
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if is_append_committed(spark, target, batch):
            drain_batch(batch_df)
        else:
            append_idempotent(batch_df, target, batch)

    run(deduplicate_stream(alerts_df), progress, pace, write_batch)
    return (
        spark.read.schema(alerts_df.schema).parquet(target).select(*alerts_df.columns)
    )
