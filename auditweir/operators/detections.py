"""Detections for patterns that span multiple events.

Time-based correlations use the sliced scans in `plans.ordered`, which avoid joining events pairwise
and sorting all of a caller's events in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from auditweir.functions import ecs
from auditweir.functions.addresses import is_internal
from auditweir.functions.aggregates import count_distinct_if, first_and_last_seen
from auditweir.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    later,
    to_micros,
    micros_between,
)
from auditweir.operators.normalize import audit_events
from auditweir.plans.joins import Lookup, prefilter_range_join
from auditweir.plans.ordered import (
    Timeline,
    aggregate_as_of,
    aggregate_as_of_offsets,
    aggregate_preceding,
)
from auditweir.plans.scratch import materialize

RBAC_RESOURCES = ("roles", "clusterroles", "rolebindings", "clusterrolebindings")


def secret_enumeration(
    store: DataFrame, window: timedelta = 10 * MINUTE, min_secrets: int = 5
) -> DataFrame:
    """Find the reads at which a caller had read at least `min_secrets` distinct secrets in the trailing `window`.

    The sliding distinct count is computed as a running sum of deltas: +1 when a secret enters the window and
    -1 when its last read expires.
    """
    secret_cols = ["cluster_name", "namespace_name", "resource_name"]
    ttl = window + MICROSECOND
    reads = materialize(
        store.filter(ecs.is_complete() & ecs.succeeded())
        .filter("verb = 'get' AND resource_type = 'secrets'")
        .dropna(subset=["user_name", "resource_name", "event_time"])
        .select("row_id", "user_name", "event_time", *secret_cols)
    )
    # A secret cannot expire within a window-sized time bucket, so only each bucket's first and last reads matter.
    intervals = reads.groupBy(
        "user_name", *secret_cols, floor_time(col("event_time"), window).alias("slot")
    ).agg(
        F.min("event_time").alias("enters"),
        later(F.max("event_time"), ttl).alias("leaves"),
    )
    next_start = lead("enters").over(
        Window.partitionBy("user_name", *secret_cols).orderBy("slot")
    )
    secret_deltas = intervals.withColumn(
        "leaves", least("leaves", next_start)
    ).selectExpr(
        "user_name", "stack(2, enters, 1, leaves, -1) AS (event_time, secrets)"
    )
    read_deltas = reads.withColumn("leaves", later("event_time", ttl)).selectExpr(
        "user_name", "stack(2, event_time, 1, leaves, -1) AS (event_time, reads)"
    )
    window_counts = aggregate_as_of(
        reads.drop(*secret_cols),
        secret_deltas.unionByName(read_deltas, allowMissingColumns=True),
        Timeline(["user_name"], ["event_time"]),
        distinct_secrets=(F.sum, col("secrets")),
        window_reads=(F.sum, col("reads")),
    )
    return window_counts.filter(col("distinct_secrets") >= min_secrets)


def denied_then_allowed(store: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Detect privilege escalation: requests allowed within `max_gap` after the caller was denied the same action."""
    attempt_cols = [
        "cluster_name",
        "user_name",
        "namespace_name",
        "resource_type",
        "subresource",
        "verb",
    ]
    authz_decisions = (
        store.filter(ecs.is_complete() & col("authz_decision").isin("allow", "forbid"))
        .dropna(subset=["user_name", "event_time"])
        .withColumns(
            {
                "attempt": struct(*attempt_cols),
                "allowed": col("authz_decision") == "allow",
            }
        )
        .select("attempt", "event_time", "row_id", "allowed")
    )
    # Few kinds of request are ever denied, and only those need to be sorted.
    denied_attempts = Lookup.of(
        authz_decisions.filter("NOT allowed").select("attempt").distinct()
    )
    sort_key = struct("event_time", "row_id")
    with_next_allow = aggregate_preceding(
        denied_attempts.join(authz_decisions, ["attempt"], "left_semi"),
        Timeline(["attempt"], ["event_time", "row_id"], backwards=True),
        allow=(F.min, when(col("allowed"), sort_key)),
    )
    denial_streaks = (
        with_next_allow.filter("NOT allowed AND allow IS NOT NULL")
        .groupBy("allow.row_id", "attempt.user_name", "allow.event_time")
        .agg(F.max(sort_key).alias("denial"), count("*").alias("denials"))
    )
    return (
        denial_streaks.withColumn(
            "gap_micros", micros_between("denial.event_time", "event_time")
        )
        .filter(col("gap_micros") <= to_micros(max_gap))
        .selectExpr(
            "row_id",
            "user_name",
            "event_time",
            "denial.row_id AS denied_row_id",
            "gap_micros",
            "denials",
        )
    )


def rbac_change_then_exec(store: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find execs started within `max_gap` after the caller changed roles or bindings on the same cluster."""
    caller_cols = ["user_name", "cluster_name"]
    events = store.filter(ecs.succeeded()).dropna(subset=[*caller_cols, "event_start"])
    is_rbac_change = col("verb").isin("create", "update", "patch") & col(
        "resource_type"
    ).isin(*RBAC_RESOURCES)
    rbac_changes = materialize(
        events.filter(ecs.is_complete() & is_rbac_change).select(
            "row_id", *caller_cols, "event_start"
        )
    )
    execs = events.filter(ecs.is_exec() & (col("stage") == ecs.STARTED)).select(
        *rbac_changes.columns
    )
    as_of_totals = aggregate_as_of_offsets(
        prefilter_range_join(execs, rbac_changes, caller_cols, "event_start", max_gap),
        rbac_changes,
        Timeline(caller_cols, ["event_start"]),
        {"too_early": -max_gap - MICROSECOND, "so_far": timedelta(0)},
        changes=(F.sum, lit(1)),
        last=(F.max, struct("event_start", "row_id")),
    )
    return as_of_totals.select(
        "row_id",
        *caller_cols,
        (col("so_far.changes") - zeroifnull("too_early.changes")).alias("changes"),
        col("so_far.last.row_id").alias("change_row_id"),
        micros_between("so_far.last.event_start", "event_start").alias("gap_micros"),
    ).filter("changes > 0")


def short_lived_exec_pods(
    store: DataFrame, max_lifetime: timedelta = HOUR
) -> DataFrame:
    """Find pods that were created, exec'd into and deleted within `max_lifetime`."""
    pod_cols = ["cluster_name", "namespace_name", "resource_name"]
    pod_events = store.filter(
        ecs.succeeded() & (col("resource_type") == "pods")
    ).dropna(subset=[*pod_cols, "event_start"])
    is_pod_operation = ecs.is_complete() & (coalesce("subresource", lit("")) == "")
    is_exec = ecs.is_exec() & col("event_id").isNotNull()
    is_creation = is_pod_operation & (col("verb") == "create")

    # Match each creation to the next deletion. An exec with the same timestamp as a deletion belongs to both the
    # pod lifecycle that ends then and any that starts then, so it is looked up at that time and 1 microsecond later.
    start_micros = unix_micros("event_start")
    creations_and_execs = pod_events.filter(is_creation | is_exec).select(
        *pod_cols,
        "event_start",
        when(is_exec, col("event_id")).alias("exec_id"),
        when(is_creation, struct("row_id", "user_name")).alias("creation"),
        explode(
            when(is_exec, array(start_micros, start_micros + 1)).otherwise(
                array(start_micros + 1)
            )
        ).alias("time"),
    )
    with_next_deletion = aggregate_as_of(
        creations_and_execs,
        pod_events.filter(is_pod_operation & (col("verb") == "delete")).withColumn(
            "time", start_micros
        ),
        Timeline(pod_cols, ["time"], backwards=True),
        deleted_at=(F.min, col("event_start")),
    )
    candidates = materialize(
        with_next_deletion.filter(
            micros_between("event_start", "deleted_at") <= to_micros(max_lifetime)
        )
    )

    lifecycle_cols = [*pod_cols, "deleted_at"]
    execs = (
        candidates.filter("exec_id IS NOT NULL")
        .groupBy(*lifecycle_cols, "exec_id")
        .agg(F.max("event_start").alias("event_start"))
    )
    pod_exec_counts = aggregate_as_of(
        candidates.filter("creation IS NOT NULL"),
        execs,
        Timeline(lifecycle_cols, ["event_start"], backwards=True),
        exec_requests=(F.sum, lit(1)),
    )
    return pod_exec_counts.filter("exec_requests > 0").selectExpr(
        "creation.row_id",
        "cluster_name",
        "namespace_name",
        "resource_name AS pod_name",
        "creation.user_name AS created_by",
        "event_start AS created_at",
        "deleted_at",
        "exec_requests",
    )


def first_seen_access(store: DataFrame, lookback: timedelta = 7 * DAY) -> DataFrame:
    """Find resource types that a known caller first accessed in a namespace within `lookback` of the latest event."""
    access_cols = ["user_name", "cluster_name", "namespace_name", "resource_type"]
    events = store.dropna(
        subset=["user_name", "cluster_name", "resource_type", "event_time"]
    )
    accesses = materialize(
        events.groupBy(struct(*access_cols).alias("access")).agg(*first_and_last_seen())
    )
    cutoff = accesses.agg(later(F.max("last_seen"), -lookback)).scalar()
    accesses = accesses.select(
        "access", "access.user_name", (col("first_seen") > cutoff).alias("is_new")
    )
    known_users = Lookup.of(
        accesses.filter("NOT is_new").select("user_name").distinct()
    )
    new_accesses = Lookup.of(
        known_users.join(accesses.filter("is_new"), ["user_name"], "left_semi").select(
            "access"
        )
    )

    # Request ids are shuffled only for the few accesses that are new.
    details = events.select(
        struct(*access_cols).alias("access"), "event_time", "row_id", "event_id"
    )
    return (
        new_accesses.join(details, ["access"], "left_semi")
        .groupBy(*[f"access.{name}" for name in access_cols])
        .agg(
            F.min("event_time").alias("first_seen"),
            F.min(struct("event_time", "row_id"))["row_id"].alias("first_row_id"),
            count_distinct("event_id").alias("requests"),
        )
    )


def shared_credentials(records: DataFrame) -> DataFrame:
    """Find likely stolen credentials: those used from multiple source IPs and user agents in the same hour."""
    count_cols = {
        "addresses": "source_ip",
        "agents": "user_agent",
        "users": "user_name",
        "requests": "event_id",
    }
    events = audit_events(
        records, "credential_ids", "precise_time", *count_cols.values()
    )
    credential_usage = events.select(
        explode("credential_ids").alias("credential_id"),
        floor_time(col("precise_time"), HOUR).alias("hour_start"),
        *count_cols.values(),
    )
    by_hour = credential_usage.dropna(subset=["credential_id", "hour_start"]).groupBy(
        "credential_id", "hour_start"
    )
    return by_hour.agg(
        *[count_distinct(column).alias(name) for name, column in count_cols.items()]
    ).filter("addresses > 1 AND agents > 1")


def external_access(store: DataFrame) -> DataFrame:
    """Summarize API server requests from outside the private address ranges, by source IP and user."""
    return (
        store.filter(~is_internal(col("source_ip")))
        .groupBy("source_ip", "user_name")
        .agg(
            count_distinct("event_id").alias("requests"),
            count_distinct_if("event_id", ecs.succeeded()).alias("successful_requests"),
            count_distinct_if("event_id", ecs.succeeded() & ecs.is_exec()).alias(
                "successful_execs"
            ),
            *first_and_last_seen(),
        )
    )
