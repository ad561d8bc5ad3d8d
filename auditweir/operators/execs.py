"""Pod exec analytics: sessions, concurrency, surrounding activity and commands."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from auditweir.functions import ecs
from auditweir.functions.aggregates import first_and_last_seen
from auditweir.functions.times import MICROSECOND, MINUTE, micros_between
from auditweir.plans.joins import prefilter_range_join
from auditweir.plans.ordered import (
    Timeline,
    aggregate_as_of_offsets,
    aggregate_preceding,
)


def sessions(store: DataFrame) -> DataFrame:
    """Aggregate the stages of each exec request into one session, including refused and unfinished requests."""
    stage = col("stage")
    stage_time = col("event_end")
    started_at = F.min(when(stage == ecs.STARTED, stage_time))
    ended_at = F.max(when(stage.isin(ecs.COMPLETE, ecs.PANIC), stage_time))
    state = (
        when(bool_or(ecs.failed()), "refused")
        .when(started_at.isNotNull() & ended_at.isNotNull(), "closed")
        .when(started_at.isNotNull(), "open")
        .when(ended_at.isNotNull(), "end_only")
        .otherwise("unknown")
    )
    return (
        store.filter(ecs.is_exec() & col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            micros_between(started_at, ended_at).alias("duration_micros"),
            state.alias("state"),
            F.min("user_name").alias("user_name"),
            F.min("cluster_name").alias("cluster_name"),
            F.min("resource_name").alias("pod_name"),
            bool_and("approved_exec").alias("approved"),
        )
    )


def concurrency(store: DataFrame) -> DataFrame:
    """Compute each namespace's peak concurrent exec sessions and total time with at least one session open."""
    group_cols = ["cluster_name", "namespace_name"]
    completed_execs = store.filter(
        ecs.is_exec() & ecs.is_complete() & ecs.succeeded()
    ).filter("event_start < event_end")
    deltas = completed_execs.selectExpr(
        *group_cols, "stack(2, event_start, 1, event_end, -1) AS (time, step)"
    )
    agg_exprs = F.sum("step").alias("step"), count_if(col("step") > 0).alias("opened")
    net_deltas = deltas.groupBy(*group_cols, "time").agg(*agg_exprs)
    running_totals = aggregate_preceding(
        net_deltas,
        Timeline(group_cols, ["time"]),
        before=(F.sum, col("step")),
        since=(F.max, col("time")),
    )
    open_sessions = zeroifnull("before") + col("step")
    return running_totals.groupBy(*group_cols).agg(
        F.sum("opened").alias("sessions"),
        F.max(open_sessions).alias("peak_sessions"),
        F.min(struct(-open_sessions, "time"))["time"].alias("peak_at"),
        F.sum(when(col("before") > 0, micros_between("since", "time"))).alias(
            "busy_micros"
        ),
    )


def context(store: DataFrame, window: timedelta = 15 * MINUTE) -> DataFrame:
    """Summarize the caller's non-exec requests within `window` before and after each unapproved exec."""
    valid_events = store.dropna(subset=["user_name", "event_start"])
    count_conditions = {
        "context_requests": lit(True),
        "failed_requests": ecs.failed(),
        "secret_requests": col("resource_type") == "secrets",
    }
    unapproved = valid_events.filter(ecs.is_unapproved()).select(
        "row_id", "user_name", "event_start"
    )
    non_execs = valid_events.filter(ecs.is_complete() & ~ecs.is_exec().eqNullSafe(True))
    as_of_totals = aggregate_as_of_offsets(
        unapproved,
        prefilter_range_join(
            non_execs, unapproved, ["user_name"], "event_start", window
        ),
        Timeline(["user_name"], ["event_start"]),
        {
            "too_early": -window - MICROSECOND,
            "just_before": -MICROSECOND,
            "at_end": window,
        },
        last=(F.max, struct("event_start", "row_id")),
        **{
            name: (F.sum, condition.cast("int"))
            for name, condition in count_conditions.items()
        },
    )
    window_counts = [
        (zeroifnull(f"at_end.{name}") - zeroifnull(f"too_early.{name}")).alias(name)
        for name in count_conditions
    ]
    previous_row_id = when(
        ~col("just_before.last").eqNullSafe(col("too_early.last")),
        col("just_before.last.row_id"),
    )
    null_key_execs = store.filter(ecs.is_unapproved()).filter(
        "user_name IS NULL OR event_start IS NULL"
    )
    return (
        as_of_totals.select(
            "row_id",
            "user_name",
            *window_counts,
            previous_row_id.alias("previous_row_id"),
        )
        .unionByName(
            null_key_execs.select("row_id", "user_name"), allowMissingColumns=True
        )
        .fillna(0, list(count_conditions))
    )


def commands(store: DataFrame) -> DataFrame:
    """Return the exec rows with a non-empty command line, added as `command`."""
    return (
        store.filter(ecs.is_exec())
        .withColumn("command", ecs.command_line())
        .filter("command != ''")
    )


def rare_commands(store: DataFrame, max_users: int = 2) -> DataFrame:
    """Return the commands run by at most `max_users` distinct users."""
    by_command = commands(store).groupBy("command")
    return by_command.agg(
        count_distinct("user_name").alias("users"),
        count_distinct("event_id").alias("requests"),
        count_distinct("cluster_name").alias("clusters"),
        *first_and_last_seen(),
    ).filter(col("users") <= max_users)
