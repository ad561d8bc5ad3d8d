"""Skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    least,
    lit,
    struct,
    xxhash64,
)

from auditweir.plans.scratch import materialize_with_stats

HOT_KEY_ROWS_CONF = "spark.auditweir.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys with more than `spark.auditweir.hotKeyRows` rows, identified by hash.

    At most four per shuffle partition are kept, which bounds the broadcast size. Any key beyond that cap has less
    than a quarter of one task's share of the rows. `ways` is the total number of splits across all hot keys.
    """

    key_hash: Column
    table: DataFrame
    ways: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys | None:
        """Return the hot keys, or None if there are none. Skip the scan if `row_count` is within the threshold."""
        conf = df.sparkSession.conf
        threshold = int(conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
        if row_count is not None and row_count <= threshold:
            return None
        max_splits = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        key_hash = xxhash64(struct(*keys)).alias("_key_hash")
        top_keys = (
            df.groupBy(key_hash)
            .count()
            .filter(col("count") > threshold)
            .orderBy(desc("count"))
            .limit(max_splits)
        )
        num_splits = least(ceil(col("count") / threshold), lit(max_splits))
        table, stats = materialize_with_stats(
            top_keys.select("_key_hash", num_splits.alias("_ways")), ways=F.sum("_ways")
        )
        return (
            cls(key_hash, table, min(stats["ways"], max_splits))
            if stats["rows"]
            else None
        )

    def with_ways(self, df: DataFrame) -> DataFrame:
        """Add `_ways`, the number of splits for the row's key (1 unless the key is hot)."""
        joined = df.select("*", self.key_hash).join(
            broadcast(self.table), "_key_hash", "left"
        )
        return joined.fillna({"_ways": 1}).drop("_key_hash")
