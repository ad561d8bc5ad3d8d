"""Pipeline health metrics: record counts, ingest lag, out-of-order events, outages and volume by source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from auditweir.functions.json_text import INVALID, decode
from auditweir.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from auditweir.operators.normalize import audit_events, decode_records
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import Timeline, aggregate_as_of, aggregate_preceding
from auditweir.plans.scratch import materialize, materialize_with_stats
from auditweir.schemas import DOCUMENT_FIELDS, POSITION_COLUMNS


def hop_counts(
    lines: DataFrame, raw_records: DataFrame, ecs_records: DataFrame
) -> DataFrame:
    """Count the total, malformed, non-event, emitted and duplicate records at each pipeline hop."""

    def summarize_hop(hop: str, decoded: DataFrame, is_valid: Column) -> DataFrame:
        classified = decoded.select(
            (col("json_form") == INVALID).alias("malformed"),
            when(is_valid, col("row_id")).alias("row_id"),
        )
        return classified.agg(
            lit(hop).alias("hop"),
            count("*").alias("records_read"),
            count_if("malformed").alias("malformed"),
            count_if(~col("malformed") & col("row_id").isNull()).alias("non_events"),
            count("row_id").alias("emitted"),
            (count("row_id") - count_distinct("row_id")).alias("duplicates"),
        )

    documents = decode(ecs_records, "msg_value", {"row_id": DOCUMENT_FIELDS["row_id"]})
    return (
        summarize_hop(
            "audit_log",
            decode_records(lines, "row_id", text="line_text"),
            col("is_event"),
        )
        .unionByName(
            summarize_hop(
                "raw_topic", decode_records(raw_records, "row_id"), col("is_event")
            )
        )
        .unionByName(summarize_hop("ecs_topic", documents, col("row_id").isNotNull()))
    )


def ingest_lag(records: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Summarize the lag from event time to the raw topic per cluster and day, with exact percentiles."""
    keys = ["cluster_name", "ingest_day"]
    lag = col("lag")
    events = audit_events(records, "cluster_name", "precise_time").withColumns(
        {
            "ingest_day": utc_date(col("msg_time")),
            "lag": micros_between("precise_time", "msg_time"),
        }
    )
    lag_counts = materialize(events.groupBy(*keys, "lag").count()).filter(
        lag.isNotNull()
    )
    ranked = aggregate_preceding(
        lag_counts, Timeline(keys, ["lag"]), shorter=(F.sum, col("count"))
    )
    group_sizes = Lookup.of(
        lag_counts.groupBy(struct(*keys).alias("group")).agg(
            F.sum("count").alias("size")
        )
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.max(
            when(zeroifnull("shorter") * 100 < col("size") * percent, lag)
        ).alias(f"p{percent}_micros")

    return (
        group_sizes.join(ranked.withColumn("group", struct(*keys)), ["group"])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("events"),
            count_events_where(lag < 0).alias("early_events"),
            count_events_where(lag > to_micros(late_after)).alias("late_events"),
            percentile(50),
            percentile(99),
            F.max(lag).alias("max_micros"),
        )
    )


def topic_ordering_stats(records: DataFrame) -> DataFrame:
    """Report skipped offsets and event lateness relative to the running maximum event time, per partition."""
    decoded = decode_records(records, "precise_time")
    times = decoded.select(
        *POSITION_COLUMNS,
        when(col("is_event"), unix_micros("precise_time")).alias("time"),
    )
    running_max = aggregate_preceding(
        times, Timeline(["msg_partition"], ["msg_offset"]), newest=(F.max, col("time"))
    )
    lateness = greatest("newest", "time") - col("time")
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return running_max.groupBy("msg_partition").agg(
        count("*").alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("skipped_offsets"),
        count("time").alias("timed_events"),
        count_if(lateness > to_micros(MINUTE)).alias("behind_minute"),
        count_if(lateness > to_micros(HOUR)).alias("behind_hour"),
        F.max(lateness).alias("max_behind_micros"),
    )


def counter_increases(samples: DataFrame) -> DataFrame:
    """Convert cumulative shipper counters to increases per hop and minute. A decrease is a counter reset."""
    counters = samples.filter(
        col("metric").endswith("_total") & col("reading").isNotNull()
    )
    timeline = Timeline(["shipper", "hop", "metric"], ["scraped_at"])
    with_previous = aggregate_preceding(
        counters, timeline, previous=(F.max, struct("scraped_at", "reading"))
    )
    was_reset = col("reading") < col("previous.reading")
    # This filter also drops duplicate samples, since they have the same timestamp as the previous sample.
    return (
        with_previous.filter("previous.scraped_at < scraped_at")
        .groupBy(
            "hop", "metric", floor_time(col("scraped_at"), MINUTE).alias("minute_start")
        )
        .agg(
            F.sum(
                col("reading") - when(was_reset, 0).otherwise(col("previous.reading"))
            ).alias("increase"),
            count_if(was_reset).alias("resets"),
            count_distinct("shipper").alias("shippers"),
        )
    )


def outages(samples: DataFrame) -> DataFrame:
    """Find shipper outages by grouping failed scrapes on the time of the next successful scrape."""
    probes = samples.filter("metric = 'up'")
    failed_scrapes = aggregate_as_of(
        probes.filter("reading = 0").select("shipper", "hop", "scraped_at"),
        probes.filter("reading != 0"),
        Timeline(["shipper", "hop"], ["scraped_at"], backwards=True),
        recovered_at=(F.min, col("scraped_at")),
    )
    intervals = failed_scrapes.groupBy("shipper", "hop", "recovered_at").agg(
        F.min("scraped_at").alias("down_from"),
        F.max("scraped_at").alias("last_down_at"),
        count_distinct("scraped_at").alias("failed_scrapes"),
    )
    duration = micros_between("down_from", "recovered_at").alias("down_micros")
    return intervals.select(
        "shipper",
        "hop",
        "down_from",
        "last_down_at",
        "failed_scrapes",
        "recovered_at",
        duration,
    )


def find_event_gaps(
    store: DataFrame, gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find intervals in which a cluster produced no events, a sign of disabled logging or data loss.

    A gap longer than `gap_threshold` cannot fit in a bucket of that width, so only the first and last event of
    each bucket are needed.
    """
    event_time = col("event_time")
    buckets = materialize(
        store.dropna(subset=["cluster_name", "event_time"])
        .groupBy("cluster_name", floor_time(event_time, gap_threshold).alias("slot"))
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("silent_from"))
    )
    max_event_time = buckets.agg(F.max("silent_from")).scalar()
    gaps = buckets.withColumn(
        "resumed",
        lead("first").over(Window.partitionBy("cluster_name").orderBy("slot")),
    )
    return (
        gaps.withColumn("silent_until", coalesce("resumed", max_event_time))
        .withColumn("silent_micros", micros_between("silent_from", "silent_until"))
        .filter(col("silent_micros") > to_micros(gap_threshold))
        .selectExpr(
            "cluster_name",
            "silent_from",
            "silent_until",
            "silent_micros",
            "resumed IS NULL AS ongoing",
        )
    )


def summarize_raw_volume(records: DataFrame) -> DataFrame:
    """Sum raw topic bytes per user, verb and resource, with the cumulative share of groups at least as large."""
    keys = ["user_name", "verb", "resource_type"]
    grouped = audit_events(records, *keys).groupBy(*keys)
    sources, stats = materialize_with_stats(
        grouped.agg(
            count("*").alias("records"),
            F.sum(octet_length("msg_value")).alias("total_bytes"),
        ),
        bytes=F.sum("total_bytes"),
    )
    totals_by_size = sources.groupBy("total_bytes").agg(
        F.sum("total_bytes").alias("tied")
    )
    by_bytes_desc = Timeline([], ["total_bytes"], backwards=True)
    running_totals = Lookup.of(
        aggregate_preceding(totals_by_size, by_bytes_desc, louder=(F.sum, col("tied")))
    )
    grand_total = stats["bytes"] or 1
    return running_totals.join(sources, ["total_bytes"], "inner").select(
        *sources.columns,
        (col("total_bytes") / grand_total).alias("byte_share"),
        ((zeroifnull("louder") + col("tied")) / grand_total).alias("cumulative_share"),
    )
