"""Join strategies for fact tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from auditweir.functions.times import MICROSECOND, floor_time, later
from auditweir.plans.hot_keys import HotKeys
from auditweir.plans.scratch import materialize_with_stats

BROADCAST_BYTES_CONF = "spark.auditweir.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of the broadcast side of a join."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def json_bytes(*columns: str) -> Column:
    """Return an aggregate of the columns' size in bytes as JSON. Unlike file size, this is uncompressed."""
    return zeroifnull(F.sum(octet_length(to_json(struct(*columns)))))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized and with a known size.

    It is broadcast if its measured size is within `spark.auditweir.broadcastBytes`. Otherwise a shuffle
    join is used and hot keys are salted.
    """

    rows: DataFrame
    stats: dict[str, Any]
    small: bool

    @classmethod
    def of(cls, rows: DataFrame, **aggregates: Column) -> Lookup:
        """Materialize and measure `rows`. `stats` holds the row count, size in bytes and any extra aggregates."""
        materialized, stats = materialize_with_stats(
            rows, bytes=json_bytes("*"), **aggregates
        )
        return cls(
            materialized,
            stats,
            stats["bytes"] <= get_broadcast_limit(rows.sparkSession),
        )

    @classmethod
    def of_written(cls, rows: DataFrame) -> Lookup:
        """Measure already materialized rows without rewriting them."""
        stats = (
            rows.agg(count("*").alias("rows"), json_bytes("*").alias("bytes"))
            .first()
            .asDict()
        )
        return cls(
            rows, stats, stats["bytes"] <= get_broadcast_limit(rows.sparkSession)
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a filtered or renamed view, reusing the measured size as an upper bound."""
        return replace(self, rows=transform(self.rows))

    def join(self, facts: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Return the equivalent of `facts.join(rows, on, how)`. Supports inner, left, semi and anti joins."""
        if self.small:
            return facts.join(broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with salting: split each hot key's facts across tasks and replicate its lookup rows to each."""
    hot_keys = HotKeys.find(facts, on)
    if hot_keys is None:
        return facts.join(lookup, list(on), how)
    # Salt by input partition ID. Unlike a random salt it is stable across task retries,
    # and unlike a row hash it also distributes exact duplicates.
    salted = hot_keys.with_ways(facts).withColumn(
        "_salt", spark_partition_id() % col("_ways")
    )
    replicated = hot_keys.with_ways(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_ways") - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*on, "_salt"], how)
        .drop("_salt")
    )


def prefilter_range_join(
    rows: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Drop most rows with no same-key anchor within `tolerance` of their timestamp, without shuffling `rows`.

    Matching rows are never dropped. If the anchors are too large to broadcast, `rows` is returned unchanged.
    """

    def hash_bucket(timestamp: Column) -> Column:
        return xxhash64(*keys, floor_time(timestamp, 2 * tolerance + MICROSECOND))

    overlapping_buckets = explode(
        array(
            hash_bucket(later(time_col, -tolerance)),
            hash_bucket(later(time_col, tolerance)),
        )
    )
    anchor_buckets = Lookup.of(
        anchors.select(overlapping_buckets.alias("_cell")).distinct()
    )
    if not anchor_buckets.small:
        return rows
    return anchor_buckets.join(
        rows.withColumn("_cell", hash_bucket(col(time_col))), ["_cell"], "left_semi"
    ).drop("_cell")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Supports inner, left, semi and anti joins."""
    join_key = struct(*on)
    return (
        left.withColumn("_key", join_key)
        .join(right.withColumn("_key", join_key).drop(*on), "_key", how)
        .drop("_key")
    )
