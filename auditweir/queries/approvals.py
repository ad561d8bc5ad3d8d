"""Jobs for allowlist state, exec approval and grant usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auditweir import batch
from auditweir.functions.ecs import is_exec
from auditweir.operators import access_review, allowlist, approval
from auditweir.operators.allowlist import get_active_keys
from auditweir.plans.scratch import new_scratch_path
from auditweir.sources.store import read_store
from auditweir.sources.tables import Tables


def hunt_unapproved_exec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unapproved pod execs in the raw topic, with the caller and command for each."""
    tables = Tables(spark, data_dir)
    return batch.hunt(spark, tables.path("raw_topic"), tables.path("allowlist_topic"))


def fold_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current allowlist from its changelog of grants and revocations."""
    return allowlist.build_current_allowlist(Tables(spark, data_dir).allowlist_topic)


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted changelog containing only the latest record per key."""
    changelog_path = Tables(spark, data_dir).path("allowlist_topic")
    return batch.compact_allowlist(
        spark, changelog_path, new_scratch_path(spark, "allowlist")
    )


def lint_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely errors in the changelog, such as a mistyped revocation that left a grant active."""
    return allowlist.lint_changelog(Tables(spark, data_dir).allowlist_topic)


def grant_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each key was allowlisted."""
    return allowlist.grant_intervals(Tables(spark, data_dir).allowlist_topic)


def stamp_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored document's approval flag from the current allowlist and report whether it changed."""
    tables = Tables(spark, data_dir)
    stored = tables.event_store.withColumn("stored_approval", col("approved_exec"))
    return approval.stamp(stored, get_active_keys(tables.allowlist_topic)).selectExpr(
        "row_id",
        "approved_exec",
        "stored_approval",
        "NOT approved_exec <=> stored_approval AS changed",
    )


def stamp_approval_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored document's approval flag from the allowlist keyed by namespace and user name."""
    tables = Tables(spark, data_dir)
    with_approval = approval.stamp(
        tables.event_store,
        get_active_keys(tables.user_allowlist_topic),
        approval.Policy.USER,
    )
    return with_approval.select(
        "row_id", "namespace_name", "user_name", "approved_exec"
    )


def approval_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each exec against the allowlist as of the time the request arrived."""
    tables = Tables(spark, data_dir)
    execs = tables.event_store.filter(is_exec()).filter("event_start IS NOT NULL")
    return approval.evaluate_approval_as_of(
        execs, allowlist.changes(tables.allowlist_topic), "event_start", ["row_id"]
    )


def backfill_missing_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing approval flags from the point-in-time allowlist in a copy of the store and return all execs."""
    tables = Tables(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    batch.import_store(spark, tables.path("event_store"), store_path)
    backfilled = batch.backfill_stamps(
        spark, store_path, tables.path("allowlist_topic")
    )
    execs = (
        read_store(spark, store_path)
        .filter(is_exec())
        .select("row_id", "user_name", "cluster_name", "approved_exec")
    )
    return execs.join(
        backfilled.selectExpr("row_id", "true AS backfilled"), "row_id", "left"
    ).fillna(False, "backfilled")


def grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of each active grant and what would become unapproved if it were revoked."""
    tables = Tables(spark, data_dir)
    return access_review.grant_usage(
        tables.event_store, get_active_keys(tables.allowlist_topic)
    )


def self_approved_exec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find execs covered by a grant that the caller approved themselves."""
    tables = Tables(spark, data_dir)
    return access_review.self_approved_execs(
        tables.event_store, allowlist.build_current_allowlist(tables.allowlist_topic)
    )


def approval_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exec approvals under the group-keyed and user-keyed allowlists, per namespace."""
    tables = Tables(spark, data_dir)
    group_keys = get_active_keys(tables.allowlist_topic)
    user_keys = get_active_keys(tables.user_allowlist_topic)
    return access_review.compare_policies(tables.event_store, group_keys, user_keys)


def unstamped_pod_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who attach or port-forward to pods without any exec grant."""
    tables = Tables(spark, data_dir)
    return access_review.ungranted_pod_access(
        tables.event_store, get_active_keys(tables.allowlist_topic)
    )


def least_privilege_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permissions that each caller actually uses."""
    return access_review.used_permissions(Tables(spark, data_dir).event_store)


def rbac_binding_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests and execs authorized by each role binding."""
    return access_review.binding_usage(Tables(spark, data_dir).raw_topic)


def impersonation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report callers who make requests and exec into pods while impersonating another user."""
    return access_review.impersonations(Tables(spark, data_dir).raw_topic)
