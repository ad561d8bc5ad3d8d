"""Expressions that derive Elastic Common Schema (ECS) values from the fields of an audit event."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, coalesce, col, concat_ws, lit, when

from auditweir.functions.times import floor_time, format_time, parse_time
from auditweir.functions.uris import query_values

# Request stages, as named by the API server.
STARTED = "ResponseStarted"
COMPLETE = "ResponseComplete"
PANIC = "Panic"


def row_id(audit_id: Column, stage: Column) -> Column:
    """Build the store's primary key. All stages of a request share an audit ID, so the key includes the stage."""
    return concat_ws(
        ":", *[coalesce(key_part, lit("None")) for key_part in (audit_id, stage)]
    )


def event_time(stage_timestamp: Column) -> Column:
    """Parse the stage timestamp and truncate it to milliseconds."""
    return floor_time(parse_time(stage_timestamp), timedelta(milliseconds=1))


def timestamp_text(stage_timestamp: Column) -> Column:
    """Format `@timestamp` with three fractional digits, never rounding. Input without a fraction is unchanged."""
    return when(
        stage_timestamp.contains("."), format_time(parse_time(stage_timestamp), 3)
    ).otherwise(stage_timestamp)


def event_type(stage: Column) -> Column:
    """Return a one-element array: `start` for the stage that opens a long-running request, otherwise `end`."""
    return array(when(stage == STARTED, "start").otherwise("end"))


def event_action(subresource: Column, verb: Column) -> Column:
    """Return the subresource, falling back to the verb, so that a shell is `exec` rather than `get` or `create`."""
    return when(subresource != "", subresource).otherwise(verb)


def outcome(status_code: Column) -> Column:
    """Map a status code to an ECS outcome. Codes below 400 are successes, including an exec's 101 protocol switch."""
    return (
        when(status_code < 400, "success")
        .when(status_code >= 400, "failure")
        .otherwise("unknown")
    )


def exec_command(request_uri: Column) -> Column:
    """Extract the program and its arguments from the repeated `command` query parameters."""
    return query_values(request_uri, "command")


def command_line() -> Column:
    """Join a document's exec arguments with spaces. Null if `exec_command` is null."""
    return array_join("exec_command", " ")


def is_exec() -> Column:
    """Match pod exec requests. Attach and port-forward requests are separate subresources and do not match."""
    return col("subresource") == "exec"


def is_long_running() -> Column:
    """Match watch, exec, attach and port-forward requests, which stay open and so are logged at start and end."""
    return (
        (col("verb") == "watch")
        | col("subresource").isin("exec", "attach", "portforward")
    ).eqNullSafe(True)


def is_complete() -> Column:
    """Match the final stage of a request. Filter on this to count each request once."""
    return col("stage") == COMPLETE


def succeeded() -> Column:
    """Match events with a status code below 400. An event without a status neither succeeded nor failed."""
    return col("outcome") == "success"


def failed() -> Column:
    """Match events with a status code of 400 or above."""
    return col("outcome") == "failure"


def is_unapproved() -> Column:
    """Match documents whose `approved_exec` is false. Null if it is unset, so filters and counts exclude those."""
    return ~col("approved_exec")
