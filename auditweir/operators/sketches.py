"""Mergeable sketches for approximate distinct counts, quantiles, set membership and frequent items."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nth_value,
    percentile_approx,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from auditweir.functions.ecs import is_complete, is_long_running
from auditweir.functions.times import micros_between, utc_date
from auditweir.plans import bloom

# 2^14 registers give HyperLogLog a standard error below 1%.
HLL_PRECISION = 14
_SKETCH_COLUMNS = {"users": "user_name", "addresses": "source_ip"}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_daily_actor_sketches(store: DataFrame) -> DataFrame:
    """Count events and build HyperLogLog sketches of users and source IPs per cluster and day."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    events = store.filter("event_time IS NOT NULL").withColumn(
        "event_day", utc_date(col("event_time"))
    )
    # Sketch aggregation falls back to sorting when there are many groups, so deduplicate with a hash aggregate first.
    actors = events.groupBy(
        "cluster_name", "event_day", *_SKETCH_COLUMNS.values()
    ).count()
    return actors.groupBy("cluster_name", "event_day").agg(
        F.sum("count").alias("events"), *sketches
    )


def estimate_distinct_actors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users and source IPs per day and over the trailing `days`, using only the daily sketches."""
    is_current_day = col("age") == 0

    def estimate(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("cluster_name", date_add("event_day", "age").alias("event_day"))
        .agg(
            F.sum(when(is_current_day, col("events"))).alias("events"),
            *[
                estimate(when(is_current_day, col(name))).alias(name)
                for name in _SKETCH_COLUMNS
            ],
            *[estimate(col(name)).alias(f"{name}_{days}d") for name in _SKETCH_COLUMNS],
        )
        .filter("events IS NOT NULL")
    )


def estimate_latency_quantiles(store: DataFrame) -> DataFrame:
    """Estimate latency percentiles per cluster, verb and resource, excluding long-running requests."""
    requests = store.filter(is_complete() & ~is_long_running()).filter(
        "event_start <= event_end"
    )
    latency = micros_between("event_start", "event_end")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        latency, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return requests.groupBy("cluster_name", "verb", "resource_type").agg(
        count("*").alias("requests"),
        *[
            estimates[index].alias(f"p{percent}_micros")
            for index, percent in enumerate(percentiles)
        ],
        F.max(latency).alias("max_micros"),
    )


def row_id_filter(store: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored `row_id`s, as a table with one row per block.

    Unlike Spark's built-in Bloom filter, it is never collected on a single node, so it has no size limit.
    """
    num_blocks = bloom.compute_num_blocks(store.count())
    return bloom.build(store, ["row_id"], num_blocks).withColumn(
        "blocks", lit(num_blocks).cast("bigint")
    )


def maybe_stored(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_stored` to rows with distinct `row_id`s. False positives are rare; there are no false negatives."""
    metadata = bloom_filter.select("blocks").first()
    return bloom.probe(
        df,
        bloom_filter,
        ["row_id"],
        metadata["blocks"] if metadata else 1,
        "maybe_stored",
    )


def merge_item_counts(
    items: DataFrame, summary: DataFrame | None, num_counters: int
) -> DataFrame:
    """Merge a batch of items without nulls into a Misra-Gries summary (mergeable form: Agarwal et al., 2012).

    The summary holds at most `num_counters` items, each with a `count` underestimated by less than
    total / `num_counters`, plus one row with null keys whose `count` is the exact total.
    """
    keys = items.columns
    counts = items.groupingSets([keys, []], *keys).count()
    if summary is not None:
        counts = (
            counts.unionByName(summary)
            .groupBy(*keys)
            .agg(F.sum("count").alias("count"))
        )
    sort_order = [desc("count"), *map(asc_nulls_first, keys)]
    # Take the total row, the retained items and the first evicted item, whose count is subtracted from every item.
    top_counts = counts.orderBy(*sort_order).limit(num_counters + 2)
    full_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = when(
        col(keys[0]).isNotNull(), nth_value("count", num_counters + 2).over(full_window)
    )
    return top_counts.withColumn("count", col("count") - zeroifnull(decrement)).filter(
        "count > 0"
    )


def get_frequent_items(
    summary: DataFrame, min_share: float, num_counters: int
) -> DataFrame:
    """Return the items that may account for at least `min_share` of the `total`, with no false negatives."""
    if min_share * num_counters < 1:
        raise ValueError(
            f"a share of {min_share} needs at least {math.ceil(1 / min_share)} counters"
        )
    with_total = summary.withColumn(
        "total", summary.agg(F.max("count")).scalar()
    ).dropna()
    return with_total.filter(
        col("count") >= col("total") * (min_share - 1 / num_counters)
    )
