"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when


def count_distinct_if(column: str, condition: Column) -> Column:
    """Count the distinct non-null values among the rows that meet the condition."""
    return count_distinct(when(condition, col(column)))


def first_and_last_seen(
    timestamp: Column | str = "event_time",
) -> tuple[Column, Column]:
    """Return the earliest and latest timestamps, aliased as `first_seen` and `last_seen`."""
    return F.min(timestamp).alias("first_seen"), F.max(timestamp).alias("last_seen")
