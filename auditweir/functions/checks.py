"""Reporting which of several named conditions a row meets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Null conditions are treated as false."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
