"""The allowlist changelog: a log of grants (any valid JSON) and revocations (null) per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    max_by,
    min_by,
    split,
    struct,
    trim,
    when,
)

from auditweir.functions.checks import matching_condition_names
from auditweir.functions.json_text import INVALID, OBJECT, OTHER_VALUE, Field, decode
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import (
    Timeline,
    aggregate_as_of,
    get_latest_per_key,
    aggregate_preceding,
)

GRANT_FIELDS = {"approved_by": Field.at("approved_by"), "reason": Field.at("reason")}


def changes(changelog: DataFrame) -> DataFrame:
    """Return the valid records, with `is_grant` and the grant fields. Records with a malformed value are dropped."""
    decoded = decode(changelog, "msg_value", GRANT_FIELDS).withColumn(
        "is_grant", col("msg_value").isNotNull()
    )
    return decoded.filter(~col("is_grant") | (col("json_form") != INVALID)).drop(
        "json_form"
    )


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Return the latest valid record per key. Tombstones are kept so that lagging consumers still see revocations."""
    return get_latest_per_key(
        changes(changelog).select(*changelog.columns), ["msg_key"], ["msg_offset"]
    )


def get_active_keys(changelog: DataFrame) -> DataFrame:
    """Return the `msg_key` of every active grant, which is all that stamping needs."""
    key_states = (
        changes(changelog)
        .groupBy("msg_key")
        .agg(max_by("is_grant", "msg_offset").alias("is_live"))
    )
    return key_states.filter("is_live").select("msg_key")


def build_current_allowlist(changelog: DataFrame) -> DataFrame:
    """Build the current allowlist: one row per active key, with its latest grant."""
    latest_changes = get_latest_per_key(
        changes(changelog).drop("msg_value"), ["msg_key"], ["msg_offset"]
    )
    key_parts = when(col("msg_key").contains(":"), split("msg_key", ":", 2))
    return latest_changes.filter("is_grant").select(
        "msg_key",
        get(key_parts, 0).alias("cluster_name"),
        get(key_parts, 1).alias("group_name"),
        "msg_offset",
        col("msg_time").alias("granted_at"),
        *GRANT_FIELDS,
    )


def grant_intervals(changelog: DataFrame) -> DataFrame:
    """Return the intervals in which each key was active. Grants with the same next tombstone form one interval."""
    grants = aggregate_as_of(
        changes(changelog)
        .filter("is_grant")
        .select("msg_key", "msg_offset", "msg_time"),
        changelog.filter("msg_value IS NULL"),
        Timeline(["msg_key"], ["msg_offset"], backwards=True),
        tombstone=(F.min, struct("msg_offset", "msg_time")),
    )
    intervals = grants.groupBy("msg_key", "tombstone").agg(
        F.min("msg_offset").alias("start_offset"),
        min_by("msg_time", "msg_offset").alias("granted_at"),
        count("*").alias("grants"),
    )
    return intervals.select(
        "msg_key",
        "start_offset",
        "granted_at",
        col("tombstone.msg_offset").alias("end_offset"),
        col("tombstone.msg_time").alias("revoked_at"),
        "grants",
    )


def lint_changelog(changelog: DataFrame) -> DataFrame:
    """Report likely mistakes in the changelog, one row per record and `problem`.

    A `malformed_value` is skipped. A value that is `not_an_object` (even the JSON text `null`) or an object with
    `no_approver` still counts as a grant. An `incomplete_key` or a `padded_key` is unlikely to match any caller. An
    `idle_tombstone` revoked nothing, and is also a `missed_revocation` if an earlier grant is still active under
    a key that differs only in case or padding.
    """
    key = col("msg_key")
    json_form = col("json_form")
    is_tombstone = col("is_tombstone")
    normalized_key = lower(trim(key)).alias("spelling")
    decoded = decode(changelog, "msg_value", GRANT_FIELDS).withColumn(
        "is_tombstone", col("msg_value").isNull()
    )
    records = aggregate_preceding(
        decoded.drop("msg_value", "reason"),
        Timeline(["msg_key"], ["msg_offset"]),
        last_change=(
            F.max,
            when(
                is_tombstone | (json_form != INVALID),
                struct("msg_offset", "is_tombstone"),
            ),
        ),
    )
    active_grants = Lookup.of(
        build_current_allowlist(changelog)
        .groupBy(normalized_key)
        .agg(F.min("msg_offset").alias("live_offset"))
    )
    is_noop_tombstone = is_tombstone & coalesce("last_change.is_tombstone", lit(True))
    checks = {
        "malformed_value": ~is_tombstone & (json_form == INVALID),
        "not_an_object": json_form == OTHER_VALUE,
        "no_approver": (json_form == OBJECT) & col("approved_by").isNull(),
        "incomplete_key": ~key.rlike("(?s).:."),
        "padded_key": key != trim(key),
        "idle_tombstone": is_noop_tombstone,
        "missed_revocation": is_noop_tombstone
        & (col("live_offset") < col("msg_offset")),
    }
    return active_grants.join(records.select("*", normalized_key), ["spelling"]).select(
        "msg_offset",
        "msg_time",
        "msg_key",
        explode(matching_condition_names(checks)).alias("problem"),
    )
