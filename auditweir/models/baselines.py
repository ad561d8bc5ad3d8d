"""Count-based baselines of caller behaviour, and anomaly scores for deviations from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log2,
    median,
    struct,
    when,
    zeroifnull,
)

from auditweir.functions.ecs import is_complete
from auditweir.functions.times import HOUR, floor_time, timestamp_literal, utc_date
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import Timeline, aggregate_preceding
from auditweir.plans.scratch import materialize


def rate_anomalies(
    events: DataFrame, min_hours: int = 8, min_score: float = 6.0
) -> DataFrame:
    """Find hours when a caller's request count is at least `min_score` median absolute deviations above their median.

    Requests are aggregated by hour first, so the medians buffer at most one value per hour for each caller.
    """
    requests = events.filter(is_complete()).dropna(subset=["user_name", "event_time"])
    by_hour = requests.groupBy(
        "user_name", floor_time(col("event_time"), HOUR).alias("hour_start")
    )
    user_window = Window.partitionBy("user_name")
    deviation = col("requests") - col("median_requests")
    return (
        by_hour.agg(count("*").alias("requests"))
        .withColumns(
            {
                "hours": count("*").over(user_window),
                "median_requests": median("requests").over(user_window),
            }
        )
        .filter(col("hours") >= min_hours)
        .withColumn("mad", median(F.abs(deviation)).over(user_window))
        .withColumn("score", deviation / greatest("mad", lit(1.0)))
        .filter(col("score") >= min_score)
        .drop("hours")
    )


def sequence_surprise(events: DataFrame, score_from: datetime) -> DataFrame:
    """Compute the surprisal, in bits, of each caller's action transitions per day.

    A first-order Markov model with add-one smoothing is fitted on all transitions before `score_from`
    and used to score the rest.
    """
    requests = events.filter(is_complete()).dropna(
        subset=["user_name", "event_start", "resource_type", "event_action"]
    )
    with_previous = aggregate_preceding(
        requests.select(
            "user_name",
            "event_start",
            "row_id",
            struct("resource_type", "event_action").alias("action"),
        ),
        Timeline(["user_name"], ["event_start", "row_id"]),
        previous=(F.max, struct("event_start", "row_id", "action")),
    )
    user_day = struct("user_name", utc_date(col("event_start")).alias("event_day"))
    transitions = materialize(
        with_previous.groupBy(
            when(col("event_start") >= timestamp_literal(score_from), user_day).alias(
                "scored"
            ),
            col("previous.action").alias("origin"),
            "action",
        ).count()
    )
    vocab_size = transitions.agg(count_distinct("action")).scalar()

    training = transitions.filter("origin IS NOT NULL AND scored IS NULL")
    pair_counts = Lookup.of(
        training.groupBy("origin", "action").agg(F.sum("count").alias("taken"))
    )
    origin_counts = Lookup.of(
        pair_counts.rows.groupBy("origin").agg(F.sum("taken").alias("left"))
    )
    to_score = transitions.filter("origin IS NOT NULL AND scored IS NOT NULL")
    to_score = origin_counts.join(
        pair_counts.join(to_score, ["origin", "action"]), ["origin"]
    )
    return (
        to_score.withColumn(
            "surprise",
            log2((zeroifnull("left") + vocab_size) / (zeroifnull("taken") + 1)),
        )
        .groupBy("scored.user_name", "scored.event_day")
        .agg(
            F.sum("count").alias("transitions"),
            (F.sum(col("surprise") * col("count")) / F.sum("count")).alias(
                "mean_surprise"
            ),
            F.max("surprise").alias("max_surprise"),
        )
    )
