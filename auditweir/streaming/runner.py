"""Shared runner for streaming queries: resume from a checkpoint and write micro-batches to an idempotent sink.

No job sets a watermark. Audit events must be processed however late they arrive, so state is never evicted by age.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    forall,
    struct,
    zeroifnull,
)

from auditweir import schemas
from auditweir.plans.joins import join_null_safe
from auditweir.plans.scratch import materialize, temporary_steps
from auditweir.sources.keyed_table import DELETED_COLUMN, BatchId, KeyedTable
from auditweir.sources.topics import stream_topic

# State never expires, so use RocksDB to keep it off the executor heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a streaming job.

    Without an `interval` the job processes all available data and returns; with one it keeps running. File
    batches are limited by `max_files` if set, otherwise by `max_bytes`; Kafka batches by `max_records`.
    """

    interval: timedelta | None = None
    max_files: int | None = None
    max_bytes: int = 512 * 1024**3
    max_records: int = 500_000_000

    @property
    def source_options(self) -> dict[str, object]:
        """The limits as reader options. Also sets `maxFileAge`, as Spark ignores files over a week late by default."""
        file_options = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return {
            **file_options,
            "maxOffsetsPerTrigger": self.max_records,
            "maxFileAge": "36500d",
        }


AVAILABLE_NOW = TriggerConfig()


def open_topic_stream(
    spark: SparkSession,
    location: str,
    trigger: TriggerConfig,
    schema: str = schemas.TOPIC,
) -> DataFrame:
    """Read a topic as a stream with the trigger's batch size limits. Kafka partitions are split to use every core."""
    parallelism = spark.sparkContext.defaultParallelism
    return stream_topic(
        spark, location, schema, minPartitions=parallelism, **trigger.source_options
    )


def run(
    stream: DataFrame,
    checkpoint_dir: str,
    trigger: TriggerConfig,
    write_batch: Callable[[DataFrame, BatchId], object],
) -> None:
    """Pass each batch's new or updated rows to `write_batch`, resuming from the checkpoint in `checkpoint_dir`.

    After a crash the last batch is retried with the same id, so `write_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_steps(batch_df.sparkSession):
            write_batch(batch_df, BatchId(query_id, batch_number))

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    if trigger.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger.interval.total_seconds()} seconds"
        )
    with _state_store_settings(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation combines them before
    the shuffle. In a stream, `current_timestamp` is the batch timestamp, so a row is new if its min and max are equal.
    """
    timestamped_df = stream.withColumn("_batch", current_timestamp())
    first_last_seen_df = timestamped_df.groupBy(*stream.columns).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last")
    )
    return first_last_seen_df.filter("_first = _last").select(*stream.columns)


def apply_count_deltas(
    table: KeyedTable,
    deltas: DataFrame,
    count_columns: Sequence[str],
    batch_id: BatchId,
) -> None:
    """Add signed deltas to the table's counts, once per batch. A key whose counts all reach zero is deleted."""
    if table.has_applied(batch_id):
        drain_batch(deltas)
        return
    totals = deltas.groupBy(*table.keys).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    if table.exists():
        totals = materialize(totals)
        stored_counts = table.read(only=totals).select(
            *table.keys, struct(*count_columns).alias("stored")
        )
        totals = join_null_safe(totals, stored_counts, table.keys, "left")
        totals = totals.withColumns(
            {name: col(name) + zeroifnull(f"stored.{name}") for name in count_columns}
        )
    all_counts_zero = forall(array(*count_columns), lambda total: total == 0)
    table.upsert(
        totals.select(
            *table.keys, *count_columns, all_counts_zero.alias(DELETED_COLUMN)
        ),
        batch_id,
    )


def drain_batch(batch_df: DataFrame) -> None:
    """Evaluate a batch with the `noop` sink. Spark commits a batch's state only when its rows are consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. They are needed only at query start, when the session config is copied."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
