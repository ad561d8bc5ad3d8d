"""Per-batch counts of the records a hop read, rejected and wrote, collected in the same pass as the write."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from auditweir.files import AppendOnlyDirectory
from auditweir.functions.json_text import INVALID
from auditweir.sources.keyed_table import BatchId

COUNTER_NAMES = ("records_read", "malformed", "non_events", "records_written")
METRICS_SCHEMA = "hop string, batch bigint, finished_at timestamp, " + ", ".join(
    f"{name} bigint" for name in COUNTER_NAMES
)


@dataclass
class HopReport:
    """Totals for one run of a hop. `rows_stored` counts the written records that remain after per-batch deduplication."""

    hop: str
    batches: int = 0
    records_read: int = 0
    malformed: int = 0
    non_events: int = 0
    records_written: int = 0
    rows_stored: int = 0

    def add(self, counts: dict[str, int]) -> None:
        self.batches += 1
        self.rows_stored += counts["rows"]
        for name in COUNTER_NAMES:
            setattr(self, name, getattr(self, name) + counts[name])


def build_counter_columns(
    is_written: Column, row_weight: Column | int = 1
) -> dict[str, Column]:
    """Return the per-row increment for each of `COUNTER_NAMES`.

    Rows must have `json_form` and `is_event` columns. Each row counts as `row_weight` records.
    """
    is_malformed = col("json_form") == INVALID
    conditions = lit(True), is_malformed, ~is_malformed & ~col("is_event"), is_written
    return {
        name: when(condition, row_weight).otherwise(0)
        for name, condition in zip(COUNTER_NAMES, conditions, strict=True)
    }


class MetricsTable:
    """Stores one JSON line per completed batch under a hop's `progress` directory. Safe to read while the hop runs."""

    def __init__(self, spark: SparkSession, progress: str):
        self._spark = spark
        self._folder = AppendOnlyDirectory(spark, progress)

    def has(self, batch_id: BatchId) -> bool:
        return self._folder.exists(f"metrics/{batch_id}.json")

    def record(self, hop: str, batch_id: BatchId, counts: dict[str, int]) -> None:
        metadata = {
            "hop": hop,
            "batch": batch_id.number,
            "finished_at": datetime.now(timezone.utc).isoformat(),
        }
        self._folder.create_text(
            f"metrics/{batch_id}.json",
            json.dumps(metadata | {name: counts[name] for name in COUNTER_NAMES}),
        )

    def read(self) -> DataFrame:
        paths = [self._folder / "metrics"] if self._folder.exists("metrics") else []
        return self._spark.read.schema(METRICS_SCHEMA).json(paths)
