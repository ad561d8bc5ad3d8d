"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from auditweir.files import resolve_path

_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the folder that the cluster names in `spark.checkpoint.dir`."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="auditweir-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by `materialize` inside this block.

    DataFrames built on them cannot be used afterwards, so write or collect results inside the block.
    """
    scratch_paths: list[str] = []
    token = _SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCRATCH_PATHS.reset(token)
        for scratch_path in scratch_paths:
            file_system, path = resolve_path(spark, scratch_path)
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    Writes Parquet instead of calling `checkpoint()`, so that downstream reads can prune columns and
    the planner sees the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    if (scratch_paths := _SCRATCH_PATHS.get()) is not None:
        scratch_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_stats(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, collecting the row count (under the key `rows`) and extra aggregates in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(name)
        for name, aggregate in {"rows": count("*"), **aggregates}.items()
    ]
    return materialize(rows.observe(observation, *metrics)), observation.get
