"""Idempotent Parquet sink that commits each labelled append exactly once.

Spark's built-in file sink is tied to a single stream: it skips batch IDs it has already committed, so a replay with
a new progress directory would silently write nothing. Labels let any number of streams share a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from auditweir.files import AppendOnlyDirectory


def is_append_committed(spark: SparkSession, path: str, label: object) -> bool:
    """Return whether an append with this label has been committed."""
    return AppendOnlyDirectory(spark, path).exists(f"append={label}")


def append_idempotent(df: DataFrame, path: str, label: object) -> int:
    """Write `df` to the `append=LABEL` directory unless it already exists. Return the number of rows written."""
    if is_append_committed(df.sparkSession, path, label):
        return 0
    directory = AppendOnlyDirectory(df.sparkSession, path)
    staging_name = directory.draft_name()
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(
        directory / staging_name
    )
    directory.publish(staging_name, f"append={label}")
    return observation.get["rows"]


def write_atomic(df: DataFrame, path: str) -> DataFrame:
    """Atomically write `df` as a new table and return a DataFrame that reads from it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    directory = AppendOnlyDirectory(df.sparkSession, parent or ".")
    if directory.exists(name):
        raise FileExistsError(f"{path} exists already; give a new location")
    staging_name = directory.draft_name()
    df.write.parquet(directory / staging_name)
    directory.publish(staging_name, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)
