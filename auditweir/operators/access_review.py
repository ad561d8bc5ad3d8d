"""Access reviews: which grants, bindings and permissions are actually used, and where the policy has gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    exists,
    inline,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from auditweir.functions.aggregates import count_distinct_if, first_and_last_seen
from auditweir.functions.ecs import failed, is_exec, succeeded
from auditweir.functions.json_text import might_contain
from auditweir.operators.approval import Policy, caller, find_matching_grants, stamp
from auditweir.operators.normalize import audit_events
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

# Matches the reason the RBAC authoriser gives for allowing a request.
_RBAC_REASON = r'\ARBAC: allowed by ((?:Cluster)?RoleBinding) "([^"]*)" of ((?:Cluster)?Role) "([^"]*)"'


def grant_usage(events: DataFrame, active_keys: DataFrame) -> DataFrame:
    """Summarise usage per active grant. `sole_requests` counts requests that would lose approval if it were revoked."""
    active_keys = materialize(active_keys)
    covered_execs = _with_grants(
        events.filter(is_exec()), active_keys, "event_id", "user_name", "event_time"
    )
    usage = (
        covered_execs.select("*", inline("grants"))
        .groupBy("msg_key")
        .agg(
            count_distinct("event_id").alias("exec_requests"),
            count_distinct("user_name").alias("users"),
            count_distinct_if("event_id", size("grants") == 1).alias("sole_requests"),
            F.max("event_time").alias("last_used_at"),
        )
    )
    return active_keys.join(usage, "msg_key", "left").fillna(
        0, ["exec_requests", "users", "sole_requests"]
    )


def self_approved_execs(events: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Find execs covered by a grant the caller approved, and flag those also covered by an independent grant."""
    covered_execs = _with_grants(
        events.filter(is_exec()),
        allowlist.select("msg_key", "approved_by"),
        "row_id",
        "user_name",
    )
    has_other_approver = exists(
        "grants", lambda grant: grant["approved_by"] != col("user_name")
    ).eqNullSafe(True)
    return (
        covered_execs.select("*", inline("grants"))
        .filter("approved_by = user_name")
        .select(
            "row_id",
            "msg_key",
            "user_name",
            has_other_approver.alias("independently_covered"),
        )
    )


def compare_policies(
    events: DataFrame, group_keys: DataFrame, user_keys: DataFrame
) -> DataFrame:
    """Count the execs per namespace approved by the group-keyed allowlist, the user-keyed one, both or neither."""
    callers = materialize(
        events.filter(is_exec())
        .groupBy(*Policy.GROUP.columns, *Policy.USER.columns)
        .count()
    )
    evaluated = stamp(
        callers.withColumn("subresource", lit("exec")), group_keys, Policy.GROUP
    )
    evaluated = stamp(
        evaluated.withColumnRenamed("approved_exec", "by_group"),
        user_keys,
        Policy.USER,
        execs=callers,
    )
    group_approved = col("by_group")
    user_approved = col("approved_exec")
    conditions = {
        "by_both": group_approved & user_approved,
        "by_group_only": group_approved & ~user_approved,
        "by_user_only": ~group_approved & user_approved,
        "by_neither": ~group_approved & ~user_approved,
    }
    return evaluated.groupBy("cluster_name", "namespace_name").agg(
        F.sum("count").alias("exec_events"),
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def ungranted_pod_access(events: DataFrame, active_keys: DataFrame) -> DataFrame:
    """Find callers with no exec grant who attach or port-forward to pods, which `approved_exec` does not cover."""
    accesses = events.filter(
        col("subresource").isin("attach", "portforward") & succeeded()
    )
    granted_callers = Lookup.of(
        find_matching_grants(accesses, active_keys).select("caller").distinct()
    )
    group_cols = ["cluster_name", "user_name", "subresource"]
    accesses = accesses.select(
        caller(),
        *group_cols,
        "event_id",
        "namespace_name",
        "resource_name",
        "event_time",
    )
    return (
        granted_callers.join(accesses, ["caller"], "left_anti")
        .groupBy(*group_cols)
        .agg(
            count_distinct("event_id").alias("requests"),
            count_distinct("namespace_name", "resource_name").alias("pods"),
            *first_and_last_seen(),
        )
    )


def used_permissions(events: DataFrame) -> DataFrame:
    """List the verbs of each caller's allowed requests per resource, as the basis for a least-privilege role."""
    allowed = events.filter("authz_decision = 'allow'").dropna(
        subset=["user_name", "verb", "resource_type"]
    )
    resource = concat_ws("/", "resource_type", nullif("subresource", lit("")))
    group_cols = ["cluster_name", "user_name", "namespace_name", "resource"]
    # Count requests before collecting verbs; otherwise Spark would sort every request to build the lists.
    preaggregated = (
        allowed.withColumn("resource", resource)
        .groupingSets(
            [[*group_cols, "verb"], [*group_cols, "event_id"]],
            *group_cols,
            "verb",
            "event_id",
        )
        .agg(F.max("event_time").alias("last_used_at"))
    )
    last_used = F.max("last_used_at").alias("last_used_at")
    return (
        preaggregated.groupBy(*group_cols, "verb")
        .agg(count("event_id").alias("requests"), last_used)
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list("verb")).alias("verbs"),
            F.sum("requests").alias("requests"),
            last_used,
        )
    )


def binding_usage(records: DataFrame) -> DataFrame:
    """Summarise the requests authorised by each role binding, using an annotation found only in raw events."""
    events = audit_events(
        records, "cluster_name", "authz_reason", "event_id", "subresource", "user_name"
    )
    binding_cols = [
        regexp_extract("authz_reason", _RBAC_REASON, group_index).alias(name)
        for group_index, name in enumerate(
            ["binding_kind", "binding_name", "role_kind", "role_name"], start=1
        )
    ]
    return (
        events.filter(col("authz_reason").rlike(_RBAC_REASON))
        .groupBy("cluster_name", *binding_cols)
        .agg(
            count_distinct("event_id").alias("requests"),
            count_distinct_if("event_id", is_exec()).alias("exec_requests"),
            count_distinct("user_name").alias("users"),
        )
    )


def impersonations(records: DataFrame) -> DataFrame:
    """Summarise requests by caller and impersonated user.

    This needs raw events, because mapped documents and approval flags reflect only the authenticated caller.
    """
    group_cols = ["cluster_name", "user_name", "impersonated_user"]
    candidates = records.filter(might_contain(col("msg_value"), "impersonatedUser"))
    events = audit_events(
        candidates, *group_cols, "event_id", "subresource", "outcome", "event_time"
    )
    return (
        events.filter("impersonated_user IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count_distinct("event_id").alias("requests"),
            count_distinct_if("event_id", failed()).alias("failed_requests"),
            count_distinct_if("event_id", is_exec()).alias("exec_requests"),
            *first_and_last_seen(),
        )
    )


def _with_grants(execs: DataFrame, allowlist: DataFrame, *columns: str) -> DataFrame:
    """Return the covered execs with an array of matching `grants`, at most one for each of the caller's groups."""
    matching_grants = find_matching_grants(execs, allowlist)
    grants = matching_grants.groupBy("caller").agg(
        collect_list(struct(*allowlist.columns)).alias("grants")
    )
    return Lookup.of(grants).join(execs.select(caller(), *columns), ["caller"], "inner")
