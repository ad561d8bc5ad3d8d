"""Streaming aggregations that update dashboard counts incrementally. Each job returns the table it maintains."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, struct, when

from auditweir.functions.ecs import is_exec, is_unapproved
from auditweir.functions.times import HOUR, floor_time, utc_date
from auditweir.operators.documents import document_time, topic_documents
from auditweir.operators.normalize import audit_events
from auditweir.operators.sketches import get_frequent_items, merge_item_counts
from auditweir.plans.ordered import get_latest_per_key
from auditweir.plans.scratch import materialize
from auditweir.schemas import WRITE_ORDER_COLUMNS
from auditweir.sources.keyed_table import BatchId, KeyedTable
from auditweir.sources.store import read_store
from auditweir.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    apply_count_deltas,
    deduplicate_stream,
    open_topic_stream,
    run,
)


def count_hourly(
    spark: SparkSession,
    ecs_topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct events and exec events per hour, cluster and outcome. Redelivered records are deduplicated."""
    table = KeyedTable(spark, target, ["window_start", "cluster_name", "outcome"])
    records_df = open_topic_stream(spark, ecs_topic, pace)
    documents_df = topic_documents(
        records_df, "timestamp_text", "cluster_name", "outcome", "subresource"
    )
    windowed_df = documents_df.withColumn(
        "window_start", floor_time(document_time(), HOUR)
    )
    # Duplicates of a row_id can disagree on whether it is an exec, so deduplicate events and execs separately.
    exec_flags = when(is_exec(), lit([False, True])).otherwise(lit([False]))
    exploded_df = windowed_df.filter("window_start IS NOT NULL").select(
        *table.keys, "row_id", explode(exec_flags).alias("as_exec")
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        deltas_df = batch_df.selectExpr(
            *table.keys, "int(NOT as_exec) AS events", "int(as_exec) AS exec_events"
        )
        apply_count_deltas(table, deltas_df, ["events", "exec_events"], batch)

    run(deduplicate_stream(exploded_df), progress, pace, write_batch)
    return table.read()


def count_daily(
    spark: SparkSession,
    ecs_topic: str,
    store: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain a daily summary of the store as documents are inserted and overwritten.

    The first run aggregates the store and records each `row_id`'s group in a state table. After that,
    overwriting a document retracts the previous version's count, and the store is not read again.

    Each batch scans the state table's keys once, without shuffling them. Scanning a key is a few hundred times faster
    than parsing a document, so configure the trigger for batches of at least a few thousandths of the store's size.
    """
    summary = KeyedTable(spark, target, ["event_day", "cluster_name", "event_action"])
    counted = KeyedTable(spark, f"{progress}/counted", ["row_id"], day="event_day")
    state_columns = [*summary.keys, "approved_exec"]

    documents = topic_documents(
        open_topic_stream(spark, ecs_topic, pace), "timestamp_text", *state_columns[1:]
    )
    documents = documents.withColumn("event_day", utc_date(document_time()))
    documents = documents.select(
        "row_id", *state_columns, struct(*WRITE_ORDER_COLUMNS).alias("written")
    )

    if not counted.exists():
        store_df = read_store(spark, store).withColumn(
            "event_day", utc_date(col("event_time"))
        )
        null_write_order = lit(None).cast(documents.schema["written"].dataType)
        counted.overwrite(
            store_df.select("row_id", *state_columns, null_write_order.alias("written"))
        )
    if not summary.exists():
        count_aggs = count("*").alias("events"), count_if(is_unapproved()).alias(
            "unapproved_execs"
        )
        summary.overwrite(counted.read().groupBy(*summary.keys).agg(*count_aggs))

    run(
        documents,
        f"{progress}/position",
        pace,
        partial(_update_summary_counts, summary, counted),
    )
    return summary.read()


def track_heavy_hitters(
    spark: SparkSession,
    raw_topic: str,
    target: str,
    progress: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    share: float = 0.001,
    counters: int = 10_000,
) -> DataFrame:
    """Track the (user, verb) pairs with at least `share` of all events, using a sketch of at most `counters` rows."""
    table = KeyedTable(spark, target, ["user_name", "verb"])
    events_df = (
        audit_events(open_topic_stream(spark, raw_topic, pace), *table.keys)
        .select(*table.keys)
        .dropna()
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not table.has_applied(batch):
            table.overwrite(
                merge_item_counts(
                    batch_df, table.read() if table.exists() else None, counters
                ),
                batch,
            )

    run(events_df, progress, pace, write_batch)
    return get_frequent_items(table.read(), share, counters).toDF(
        *table.keys, "estimated_events", "total_events"
    )


def _update_summary_counts(
    summary: KeyedTable, counted: KeyedTable, documents: DataFrame, batch: BatchId
) -> None:
    """Count each upserted `row_id` in its new group and retract it from its previous group, if any."""
    if counted.has_applied(batch):
        return

    def to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
        unapproved_delta = when(is_unapproved(), sign).otherwise(0)
        return df.select(
            *summary.keys,
            lit(sign).alias("events"),
            unapproved_delta.alias("unapproved_execs"),
        )

    latest_df = materialize(get_latest_per_key(documents, ["row_id"], ["written"]))
    previous_df = counted.read(only=latest_df)
    joined_df = latest_df.join(
        previous_df.select("row_id", struct("*").alias("former")), "row_id", "left"
    )
    upserts_df = materialize(
        joined_df.filter("former.written IS NULL OR written > former.written")
    )
    deltas_df = to_count_deltas(upserts_df, 1).unionByName(
        to_count_deltas(upserts_df.filter("former IS NOT NULL").select("former.*"), -1)
    )
    # Commit the summary first: if the job stops between the two writes, the retried batch computes the same upserts.
    apply_count_deltas(summary, deltas_df, ["events", "unapproved_execs"], batch)
    counted.upsert(upserts_df.drop("former"), batch)
