"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions.

Documents are sorted by text hash and then by id hash, which randomises the corpus order and keeps identical texts
adjacent. Splitters are found from histograms of the sort keys, so the documents themselves are shuffled only once.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from auditweir.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from auditweir.plans.scratch import materialize_with_stats

ID_BITS = 64
MAX_KEY = (1 << 2 * ID_BITS) - 1
PROBES_PER_PASS = 4096
MIN_PROBES = 4
# Splitters within a shard only divide work among tasks, so they may be off target by this fraction of a range.
RANGE_TOLERANCE = 0.25


@dataclass(frozen=True, order=True)
class Boundary:
    """A sort key with the exact byte and row counts of the documents that sort before it."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.002
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus one for a separator), `shard` and `slot` (consecutive from 0 in each shard).

    Each shard's byte size is within `tolerance * mean` of the mean, or within the size of the largest document if
    that is greater. Identical texts share a shard unless that would violate this bound. Rows with the same text and
    `doc_id`, including nulls, always share a shard and get consecutive slots. Null text is treated as empty. Small
    inputs may leave some shards empty. The result is independent of the input partitioning. Other columns pass
    through unless an output column has the same name.

    Each shard is sorted as several range partitions, about `spark.sql.shuffle.partitions` in total. The histograms
    give the first slot of each range, so no task has to hold a whole shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = coalesce(col("text").cast("string"), lit(""))
    sort_key = concat(
        *(
            lpad(F.hex(xxhash64(column)), ID_BITS // 4, "0")
            for column in (text, "doc_id")
        )
    )
    keyed_df = alias_passthrough_columns(
        docs, key=sort_key, size=octet_length(text).cast("long") + 1
    )
    ranges_per_shard = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    shard_bounds, splitters = _find_splitters(
        keyed_df.select("key", "size"), shards, ranges_per_shard, tolerance
    )

    origin = Boundary(0, 0, 0)
    shard_ids = [0, *(bisect_right(shard_bounds, splitter) for splitter in splitters)]
    range_starts = zip([origin, *splitters], shard_ids, strict=True)
    slot_offsets = [
        start.rows_below - [origin, *shard_bounds][shard].rows_below
        for start, shard in range_starts
    ]
    partitioned_df = _with_range(
        keyed_df, [splitter.key for splitter in splitters]
    ).repartitionById(len(shard_ids), "range")
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded_df = partitioned_df.withColumns(
        {
            "shard": get(_array_literal(shard_ids, "int"), "range"),
            "slot": get(_array_literal(slot_offsets, "long"), "range") + row_index,
        }
    )
    return restore_passthrough_columns(sharded_df, docs, ["size", "shard", "slot"])


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, tolerance: float = 0.002
) -> None:
    """Write the documents to a new directory as Parquet, partitioned by `shard` with consecutive slots in each file."""
    sharded_df = assign_shards(docs, shards, tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    keys_df: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[Boundary], list[Boundary]]:
    """Return the shard boundaries and the range boundaries. Every shard boundary is also a range boundary."""
    keys_df, stats = materialize_with_stats(
        keys_df, bytes=F.sum("size"), largest=F.max("size")
    )
    if not stats["rows"]:
        return [], []
    shard_bytes = stats["bytes"] / shards
    num_ranges = shards * ranges_per_shard
    slack = stats["largest"] / 2
    shard_searches = [
        _BoundarySearch(shard_bytes * i, tolerance * shard_bytes / 2, slack, shards)
        for i in range(1, shards)
    ]
    range_searches = [
        _BoundarySearch(
            shard_bytes * i / ranges_per_shard,
            RANGE_TOLERANCE * shard_bytes / ranges_per_shard,
            slack,
            num_ranges,
        )
        for i in range(1, num_ranges)
        if i % ranges_per_shard
    ]
    while pending := [
        search for search in shard_searches + range_searches if search.found is None
    ]:
        probes = sorted({probe for search in pending for probe in search.probes})
        histogram = _Histogram(keys_df, probes)
        for search in pending:
            search.refine(histogram)
    return sorted(search.found for search in shard_searches), sorted(
        {search.found for search in shard_searches + range_searches}
    )


class _Histogram:
    """Byte and row counts between consecutive probes, computed in one pass. Only one row per bucket is collected."""

    def __init__(self, keys_df: DataFrame, probes: Sequence[int]):
        buckets = _with_range(keys_df, probes).groupBy("range")
        stats_df = buckets.agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
        self._starts: list[Boundary] = []
        self._ends: list[Boundary] = []
        bytes_below = rows_below = 0
        for _, min_key, max_key, num_bytes, num_rows in sorted(stats_df.collect()):
            self._starts.append(Boundary(int(min_key, 16), bytes_below, rows_below))
            bytes_below = bytes_below + num_bytes
            rows_below = rows_below + num_rows
            self._ends.append(Boundary(int(max_key, 16) + 1, bytes_below, rows_below))

    def bracket(
        self, target: float, probes: Sequence[int]
    ) -> tuple[Boundary, Boundary]:
        """Return tight bounds on the documents in the interval of `probes` that contains byte offset `target`."""
        bucket_start = self._starts[
            bisect_right(self._starts, target, key=lambda start: start.bytes_below) - 1
        ]
        upper_index = bisect_right(probes, bucket_start.key)
        bounds = probes[upper_index - 1 : upper_index + 1]
        start_index, end_index = (
            bisect_left(self._starts, bound, key=lambda start: start.key)
            for bound in bounds
        )
        return self._starts[start_index], self._ends[end_index - 1]


class _BoundarySearch:
    """Iterative search for a boundary within `allowed` bytes of byte offset `target`.

    An error of up to `slack` bytes is accepted to avoid splitting identical texts. The probes per pass are divided
    by `num_partitions`. Each search uses only its own probes, so its result does not depend on which other searches
    share a histogram.
    """

    def __init__(
        self, target: float, allowed: float, slack: float, num_partitions: int
    ):
        self._target = target
        self._allowed = allowed
        self._slack = slack
        self._fan_out = max(PROBES_PER_PASS // num_partitions, MIN_PROBES)
        self.probes = self._spread(0, MAX_KEY)
        self.found: Boundary | None = None

    def refine(self, histogram: _Histogram) -> None:
        start, end = histogram.bracket(self._target, self.probes)
        error, nearest = min(
            (abs(bound.bytes_below - self._target), bound) for bound in (start, end)
        )
        low, high = start.key, end.key - 1
        if (
            error <= self._allowed
            or low == high
            or (low >> ID_BITS == high >> ID_BITS and error <= self._slack)
        ):
            self.found = nearest
        else:
            self.probes = self._spread(low, high)

    def _spread(self, low: int, high: int) -> list[int]:
        """Return evenly spaced probes covering the keys from `low` to `high`, inclusive.

        If the two keys have different text hashes, the probes are aligned so that they never split identical texts.
        """
        align_bits = ID_BITS if low >> ID_BITS != high >> ID_BITS else 0
        probes = (
            low + (high - low) * step // self._fan_out
            for step in range(1, self._fan_out + 1)
        )
        return [
            low,
            *(max(probe >> align_bits << align_bits, low) for probe in probes),
            high + 1,
        ]


def _with_range(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add `range`, the number of sorted `bounds` less than or equal to `key`, using binary search."""
    bounds_array = _array_literal(
        [f"{bound:0{ID_BITS // 2}X}" for bound in bounds if bound <= MAX_KEY], "string"
    )
    strides = _array_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= col("key"), index + stride
        ).otherwise(index)

    return df.withColumn("range", aggregate(strides, lit(0), advance))


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string rather than element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
