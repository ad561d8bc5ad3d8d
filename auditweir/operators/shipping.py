"""Timestamping and deduplication of shipped log lines, and retention for the raw topic."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    lit,
    octet_length,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)

from auditweir.functions.json_layout import drop_member
from auditweir.functions.json_text import might_contain
from auditweir.functions.times import from_micros, timestamp_literal, later
from auditweir.operators.normalize import decode_records
from auditweir.plans.key_sets import KeySet
from auditweir.schemas import LINE_POSITION_COLUMNS

RAW_RETENTION = timedelta(days=7)
TIMESTAMP_FIELD = "@timestamp"


def add_record_timestamp(lines: DataFrame) -> DataFrame:
    """Add `record_time` (the API server's timestamp) and `msg_value` (the line with that time as `@timestamp`).

    The timestamp is spliced into the JSON text as the last member, replacing any existing one, so all other fields
    are preserved verbatim. Lines without a parseable `stageTimestamp` pass through unchanged. `json_form` and
    `is_event` classify each line.
    """
    decoded = decode_records(lines, "precise_time", text="line_text").withColumnRenamed(
        "precise_time", "record_time"
    )
    text = col("line_text")
    record_time = col("record_time")
    seconds = (unix_micros(record_time).cast("decimal(20,0)") / 1_000_000).cast(
        "decimal(18,6)"
    )

    # Slicing by bytes rather than characters avoids two passes over the text.
    prefix_length_sql = "octet_length(line_text) - octet_length(substring_index(line_text, '}', -1)) - 1"
    prefix_sql = f"string(substring(binary(line_text), 1, {prefix_length_sql}))"
    other_members = concat(
        lit("{"),
        expr(
            drop_member(
                f"substr({prefix_sql}, instr(line_text, '{{') + 1)", TIMESTAMP_FIELD
            )
        ),
    )
    without_timestamp = when(
        might_contain(text, TIMESTAMP_FIELD), other_members
    ).otherwise(expr(prefix_sql))
    with_timestamp = concat(
        without_timestamp, lit(f',"{TIMESTAMP_FIELD}":'), seconds, lit("}")
    )
    return decoded.withColumn(
        "msg_value", when(record_time.isNull(), text).otherwise(with_timestamp)
    )


def to_epoch_seconds(time_column: str) -> Column:
    """Extract the epoch seconds that `add_record_timestamp` wrote to `msg_value`, or null if `time_column` is null."""
    seconds_text = substring_index(substring_index("msg_value", ":", -1), "}", 1)
    return when(isnotnull(time_column), seconds_text.try_cast("double"))


def deduplicate_lines(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per line, with a `copies` count and an `is_new` flag.

    `duplicates` is a materialized table of the repeated or previously seen positions, with those two columns. Only
    the lines at those positions are shuffled.
    """
    positions = KeySet.of(duplicates, LINE_POSITION_COLUMNS)
    unique_lines = positions.outside(lines).withColumns(
        {"copies": lit(1), "is_new": lit(True)}
    )
    return unique_lines.unionByName(
        positions.among(lines).distinct().join(duplicates, LINE_POSITION_COLUMNS)
    )


def is_retained(
    records: DataFrame,
    now: datetime | None = None,
    retention: timedelta = RAW_RETENTION,
) -> Column:
    """Return a predicate for records within the retention period. `now` defaults to the latest `msg_time`."""
    as_of = (
        timestamp_literal(now)
        if now
        else from_micros(records.agg(unix_micros(F.max("msg_time"))).first()[0])
    )
    return col("msg_time") >= later(as_of, -retention)


def build_retention_report(records: DataFrame, retained: Column) -> DataFrame:
    """Summarize expired and retained records per partition, with the earliest replayable offset and time."""
    return records.groupBy("msg_partition").agg(
        count_if(~retained).alias("expired_records"),
        count_if(retained).alias("kept_records"),
        zeroifnull(F.sum(when(retained, octet_length("msg_value")))).alias(
            "kept_bytes"
        ),
        F.min(when(retained, col("msg_offset"))).alias("earliest_offset"),
        F.min(when(retained, col("msg_time"))).alias("earliest_time"),
    )
