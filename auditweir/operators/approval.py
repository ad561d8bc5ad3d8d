"""Approval checks for pod execs. Deny by default: an exec is approved only if it matches an active allowlist key."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from auditweir.functions.ecs import command_line, exec_command, is_exec
from auditweir.operators.normalize import audit_events, with_default_cluster
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import Timeline, aggregate_as_of, get_latest_per_key
from auditweir.plans.scratch import materialize
from auditweir.schemas import POSITION_COLUMNS, WRITE_ORDER_COLUMNS


class Policy(Enum):
    """How an allowlist is keyed: `cluster:group` or `namespace:username`."""

    GROUP = "group"
    USER = "user"

    @property
    def columns(self) -> list[str]:
        return (
            ["cluster_name", "user_roles"]
            if self is Policy.GROUP
            else ["namespace_name", "user_name"]
        )

    def keys(self) -> Column:
        """Return a document's distinct candidate allowlist keys, omitting any with a null component."""
        scope_col, subject_col = self.columns
        subjects = (
            coalesce(subject_col, array())
            if self is Policy.GROUP
            else array(subject_col)
        )
        return array_distinct(
            array_compact(
                transform(subjects, lambda name: concat(scope_col, lit(":"), name))
            )
        )


def find_matching_grants(
    documents: DataFrame, allowlist: DataFrame | Lookup, policy: Policy = Policy.GROUP
) -> DataFrame:
    """Join each distinct `caller` in the documents to its matching allowlist rows.

    A caller is the struct of the policy's columns. Millions of documents share one, so keys are built and
    looked up once per caller, and the documents themselves are neither exploded nor regrouped.
    """
    callers = documents.select(*policy.columns).distinct()
    caller_keys = callers.select(
        caller(policy), explode(policy.keys()).alias("msg_key")
    )
    allowlist_lookup = (
        allowlist if isinstance(allowlist, Lookup) else Lookup.of(allowlist)
    )
    return allowlist_lookup.join(caller_keys, ["msg_key"], "inner")


def caller(policy: Policy = Policy.GROUP) -> Column:
    """Return the policy's columns as a struct, for use as a null-safe join key."""
    return struct(*policy.columns).alias("caller")


def stamp(
    documents: DataFrame,
    active_keys: DataFrame | Lookup,
    policy: Policy = Policy.GROUP,
    execs: DataFrame | None = None,
) -> DataFrame:
    """Set `approved_exec`: true or false on every stage of an exec, refused or not, and null on other rows.

    No row is added or dropped and no other column changes. The execs are read twice, first to find their
    callers. If `documents` is expensive to compute, pass a cheaper source of the same execs as `execs` for that
    first pass, and the documents are then computed only once.
    """
    matching_grants = find_matching_grants(
        documents.filter(is_exec()) if execs is None else execs, active_keys, policy
    )
    return _stamp_by_key(
        documents,
        caller(policy),
        matching_grants.select("caller").distinct(),
        costly=execs is not None,
    )


def stamp_on_arrival(
    documents: DataFrame, changes: DataFrame, policy: Policy, execs: DataFrame
) -> DataFrame:
    """Set `approved_exec` like `stamp`, using the allowlist as of each topic record's `msg_time`."""
    approved_execs = evaluate_approval_as_of(
        execs, changes, "msg_time", POSITION_COLUMNS, policy, granted_only=True
    ).filter("status = 'approved'")
    return _stamp_by_key(
        documents,
        struct(*POSITION_COLUMNS),
        approved_execs.select(struct(*POSITION_COLUMNS)),
        costly=True,
    )


def evaluate_approval_as_of(
    execs: DataFrame,
    changes: DataFrame,
    time_col: str,
    id_cols: Sequence[str],
    policy: Policy = Policy.GROUP,
    granted_only: bool = False,
) -> DataFrame:
    """Evaluate execs against the allowlist changes at or before `time_col`. A key's highest offset takes precedence.

    Returns `id_cols`, which must uniquely identify an exec, with `status` (approved, revoked or
    never_granted) and the `grant_offset` of the latest grant that approved it. `granted_only` omits the
    never_granted execs, which avoids a second pass over `execs`.
    """
    # Most of a caller's groups never had a grant, so filter them out before the as-of aggregation.
    granted_keys = Lookup.of(changes.filter("is_grant").select("msg_key").distinct())
    exec_keys = execs.select(
        *id_cols, col(time_col).alias("_time"), explode(policy.keys()).alias("msg_key")
    )
    key_states = aggregate_as_of(
        granted_keys.join(exec_keys, ["msg_key"], "left_semi"),
        changes.withColumnRenamed("msg_time", "_time"),
        Timeline(["msg_key"], ["_time"]),
        last_change=(F.max, col("msg_offset")),
        last_grant=(F.max, when(col("is_grant"), col("msg_offset"))),
    )
    if granted_only:
        key_states = key_states.filter("last_grant IS NOT NULL")
    else:
        key_states = key_states.unionByName(
            execs.select(*id_cols), allowMissingColumns=True
        )
    active_grant_offset = F.max(
        when(col("last_grant") == col("last_change"), col("last_grant"))
    )
    status = when(active_grant_offset.isNotNull(), "approved").when(
        count("last_grant") > 0, "revoked"
    )
    return key_states.groupBy(*id_cols).agg(
        status.otherwise("never_granted").alias("status"),
        active_grant_offset.alias("grant_offset"),
    )


def backfill_missing_stamps(
    store: DataFrame, changes: DataFrame, policy: Policy = Policy.GROUP
) -> DataFrame:
    """Return the stored execs missing `approved_exec`, backfilled from the allowlist as of their `event_start`.

    Falls back to `event_time` if `event_start` is null. An exec with neither is not approved.
    """
    return restamp(
        store.filter("approved_exec IS NULL"),
        changes,
        policy,
        coalesce("event_start", "event_time"),
    )


def restamp(
    store: DataFrame, changes: DataFrame, policy: Policy, as_of_time: Column
) -> DataFrame:
    """Return all stored execs with `approved_exec` recomputed at `as_of_time`, or false if that time is null."""
    execs = materialize(store.filter(is_exec() & isnotnull("row_id")))
    statuses = evaluate_approval_as_of(
        execs.withColumn("_at", as_of_time),
        changes,
        "_at",
        ["row_id"],
        policy,
        granted_only=True,
    )
    joined = execs.join(statuses, "row_id", "left")
    return joined.withColumn(
        "approved_exec", col("status").eqNullSafe("approved")
    ).select(*store.columns)


def find_unapproved_execs(
    records: DataFrame,
    active_keys: DataFrame,
    default_cluster: str | None = None,
    policy: Policy = Policy.GROUP,
) -> DataFrame:
    """Find the unapproved execs in raw records, with their user, pod and command. Returns one row per `row_id`."""
    detail_cols = [
        "event_time",
        "subresource",
        "resource_name",
        "request_uri",
        *Policy.GROUP.columns,
        *Policy.USER.columns,
    ]
    events = audit_events(records, "row_id", *detail_cols)
    # Any event can overwrite an exec with the same row_id, but the detail columns are shuffled only for execs.
    writes = events.select(
        "row_id",
        *WRITE_ORDER_COLUMNS,
        when(is_exec(), struct(*detail_cols)).alias("exec"),
    )
    execs = (
        get_latest_per_key(writes, ["row_id"], WRITE_ORDER_COLUMNS)
        .filter("exec IS NOT NULL")
        .select("row_id", "exec.*")
    )
    stamped = stamp(
        with_default_cluster(materialize(execs), default_cluster), active_keys, policy
    )
    unapproved = stamped.filter("NOT approved_exec").withColumn(
        "exec_command", exec_command(col("request_uri"))
    )
    return unapproved.select(
        "row_id",
        "event_time",
        "user_name",
        "cluster_name",
        "namespace_name",
        col("resource_name").alias("pod_name"),
        command_line().alias("command"),
    )


def _stamp_by_key(
    documents: DataFrame, join_key: Column, approved_keys: DataFrame, costly: bool
) -> DataFrame:
    """Set `approved_exec` on each exec to whether its `join_key` is in `approved_keys`, which must be distinct."""
    approved_lookup = Lookup.of(
        approved_keys.toDF("_key").withColumn("_covered", lit(True))
    )

    def add_approval_flag(df: DataFrame) -> DataFrame:
        joined = approved_lookup.join(
            df.withColumn("_key", when(is_exec(), join_key)), ["_key"]
        )
        is_approved = when(is_exec(), col("_covered").isNotNull())
        return joined.withColumn("approved_exec", is_approved).drop("_key", "_covered")

    if approved_lookup.small:
        return add_approval_flag(documents)
    # This join requires a shuffle, so exclude the non-exec documents, which are the vast majority.
    documents = materialize(documents) if costly else documents
    non_execs = documents.filter(~is_exec().eqNullSafe(True)).withColumn(
        "approved_exec", lit(None).cast("boolean")
    )
    return add_approval_flag(documents.filter(is_exec())).unionByName(non_execs)
