"""Forecast hourly audit volume per cluster for capacity planning.

A single cluster's hourly counts are too noisy to estimate seasonality, so the seasonal profile is fleet-wide: the
mean rate for each weekday and weekend hour. A cluster's forecast is its share of fleet volume times that rate,
adjusted towards the cluster's own seasonality as far as its counts support it (gamma-Poisson shrinkage).

All history is used, with weights that decay exponentially with age. Hours are also down-weighted while the cumulative
event count is very low, so that the empty hours after an old outlier timestamp are not mistaken for low traffic.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from auditweir.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_date,
)
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

# Prior strength: the expected event count at which cluster and fleet seasonality have equal weight.
PRIOR_EVENTS = 200.0

# An hour's weight is halved when the cumulative share of events at the end of that hour equals this value.
ONSET_SHARE = 0.01

HOURS_PER_WEEK = 168


def forecast_volume(
    events: DataFrame,
    start: datetime,
    horizon: timedelta = 7 * DAY,
    half_life: timedelta = 28 * DAY,
) -> DataFrame:
    """Return hourly `actual_events` and `predicted_events` from `start` for each cluster with history.

    The model is fitted on all rows before `start`, and only those.
    """
    # Hours are offsets from `start`, so historical hours are negative.
    hour = floor(
        micros_between(timestamp_literal(start), "event_time") / to_micros(HOUR)
    ).alias("hour")
    hour_start = timestamp_micros(
        unix_micros(timestamp_literal(start)) + col("hour") * to_micros(HOUR)
    )
    slot = _seasonal_slot(hour_start)
    valid_events = events.dropna(subset=["cluster_name", "event_time"])
    counts = materialize(
        valid_events.groupBy("cluster_name", hour).agg(count("*").alias("events"))
    )

    decay = 0.5 ** (HOUR / half_life)
    fleet = Lookup.of(_hourly_fleet_volume(counts.filter("hour < 0"), decay))
    weights = fleet.narrowed(lambda df: df.select("hour", "weight"))
    history = weights.join(counts, ["hour"], "inner").withColumn(
        "events", expr("events * weight")
    )
    seasonality = Lookup.of(
        _seasonal_profile(fleet.rows, slot, decay),
        events=F.sum("weighted"),
        hours=F.sum("exposure"),
    )
    total_events, total_hours = (
        lit(seasonality.stats[name] or 0.0) for name in ("events", "hours")
    )
    rate = coalesce(
        try_divide("weighted", "exposure"), try_divide(total_events, total_hours)
    )

    # Measure each cluster's share from its first hour, so that a new cluster is not mistaken for a small one.
    totals = history.groupBy("cluster_name").agg(
        F.sum("events").alias("total"), F.min("hour").alias("hour")
    )
    shares = fleet.join(totals, ["hour"]).selectExpr(
        "cluster_name", "total", "try_divide(total, since) AS share"
    )
    observed = history.groupBy("cluster_name", slot).agg(
        F.sum("events").alias("observed")
    )
    expected = zeroifnull(col("total") * try_divide("weighted", total_events))
    correction = (zeroifnull("observed") + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)

    clusters = counts.filter("hour < 0").select("cluster_name").distinct()
    forecast_hours = clusters.selectExpr(
        "*", f"explode(sequence(0L, {horizon // HOUR - 1})) AS hour"
    ).select("*", slot)
    return (
        seasonality.join(forecast_hours, ["slot"])
        .join(shares, "cluster_name", "left")
        .join(observed, ["cluster_name", "slot"], "left")
        .join(counts.filter("hour >= 0"), ["cluster_name", "hour"], "left")
        .select(
            "cluster_name",
            hour_start.alias("hour_start"),
            zeroifnull("events").alias("actual_events"),
            zeroifnull(col("share") * rate * correction).alias("predicted_events"),
        )
    )


def _hourly_fleet_volume(history: DataFrame, decay: float) -> DataFrame:
    """Return each non-empty hour's `weight` and fleet-wide `weighted` event count.

    `since` is the weighted total from that hour onwards, and `until` is the next non-empty hour. The table has at
    most one row per hour, so the unpartitioned windows stay small.
    """
    fleet = history.groupBy("hour").agg(F.sum("events").alias("events"))
    hour_window = Window.orderBy("hour")
    cumulative_share = F.sum("events").over(hour_window) / F.sum("events").over(
        Window.partitionBy()
    )
    return (
        fleet.withColumns(
            {
                "onset": 1 / (1 + (ONSET_SHARE / cumulative_share) ** 2),
                "until": lead("hour", 1, 0).over(hour_window),
            }
        )
        .withColumn("weight", col("onset") * decay ** -col("hour"))
        .withColumn("weighted", expr("events * weight"))
        .withColumn("since", F.sum("weighted").over(Window.orderBy(desc("hour"))))
    )


def _seasonal_profile(fleet_hours: DataFrame, slot: Column, decay: float) -> DataFrame:
    """Return each slot's `weighted` fleet event count and `exposure`, the total weight of its hours, empty or not.

    Only the last week of a gap is exploded into rows. Earlier weeks repeat the same slots, so their weights are
    summed as a geometric series.
    """
    last_week = expr(f"sequence(greatest(begin, until - {HOURS_PER_WEEK}), until - 1)")
    hours = fleet_hours.withColumnRenamed("hour", "begin").withColumn(
        "hour", explode(last_week)
    )
    hour_offset = col("hour") - col("begin")
    weekly_decay = decay**HOURS_PER_WEEK
    geometric_sum = (1 - weekly_decay ** (floor(hour_offset / HOURS_PER_WEEK) + 1)) / (
        1 - weekly_decay
    )
    return hours.groupBy(slot).agg(
        F.sum(
            when(hour_offset % HOURS_PER_WEEK == 0, col("weighted")).otherwise(0)
        ).alias("weighted"),
        F.sum(col("onset") * decay ** -col("hour") * geometric_sum).alias("exposure"),
    )


def _seasonal_slot(hour_start: Column) -> Column:
    """Return the UTC hour of the day, plus 24 on Saturdays and Sundays."""
    hour_of_day = pmod(floor(unix_seconds(hour_start) / 3600), lit(24))
    return (
        hour_of_day + when(weekday(utc_date(hour_start)) >= 5, 24).otherwise(0)
    ).alias("slot")
