"""Skew-resistant window operations that never sort a hot key in a single task.

`Window.partitionBy(caller)` sends all of a caller's rows to one task, and one controller can make a third
of a fleet's requests. Instead, hot keys are range-partitioned into equal-sized slices, regardless of how their
rows are distributed in time. Partial aggregates are computed per slice and accumulated per key. Each slice is
then scanned independently, seeded with the carry from the preceding slices. Other keys use a single slice. The
results match those of a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    desc_nulls_first,
    explode,
    lit,
    max_by,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from auditweir.functions.times import to_micros
from auditweir.plans.hot_keys import HotKeys
from auditweir.plans.scratch import materialize, materialize_with_stats

# An aggregate function that can merge its own partial results (`F.sum`, `F.min` or `F.max`), and its input column.
Measure = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """A window spec: partition by `keys` (null-safe) and sort by `order`, descending if `backwards`."""

    keys: Sequence[str]
    order: Sequence[str]
    backwards: bool = False


def aggregate_preceding(
    rows: DataFrame, timeline: Timeline, **measures: Measure
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows with the same key, or null if there are none."""
    return _prefix_scan(rows.withColumn("_wanted", lit(True)), timeline, measures)


def aggregate_as_of(
    probes: DataFrame, facts: DataFrame, timeline: Timeline, **measures: Measure
) -> DataFrame:
    """Add each measure to the probe rows, aggregated over same-key facts up to the probe's position, ties included.

    Both sides must have the timeline's columns. There is no pairwise join, so the cost does not depend on how many
    facts match a probe.
    """
    values = [value.alias(name) for name, (_, value) in measures.items()]
    tagged_probes = probes.withColumn("_wanted", lit(True))
    tagged_facts = facts.select(
        *timeline.keys, *timeline.order, *values, lit(False).alias("_wanted")
    )
    rows = tagged_probes.unionByName(tagged_facts, allowMissingColumns=True)
    return _prefix_scan(
        rows,
        timeline,
        {name: (agg_func, col(name)) for name, (agg_func, _) in measures.items()},
    )


def aggregate_as_of_offsets(
    probes: DataFrame,
    facts: DataFrame,
    timeline: Timeline,
    offsets: Mapping[str, timedelta],
    **measures: Measure,
) -> DataFrame:
    """Apply `aggregate_as_of` at several time offsets from each distinct probe, adding one struct per offset.

    The difference between two running totals is the total over the range between them, so this can replace
    a range join.
    """
    (time_col,) = timeline.order
    offset_probes = probes.withColumn(
        "_shift", explode(lit([to_micros(offset) for offset in offsets.values()]))
    )
    aggregated = aggregate_as_of(
        offset_probes.withColumn("_at", unix_micros(time_col) + col("_shift")),
        facts.withColumn("_at", unix_micros(time_col)),
        replace(timeline, order=["_at"]),
        **measures,
    )
    offset_structs = [
        when(col("_shift") == to_micros(offset), struct(*measures))
        for offset in offsets.values()
    ]
    return aggregated.groupBy(*probes.columns).agg(
        *[
            F.max(offset_struct).alias(name)
            for name, offset_struct in zip(offsets, offset_structs, strict=True)
        ]
    )


def number_rows(
    rows: DataFrame, partition_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number distinct rows consecutively from 0 within each partition, ordered by the remaining columns."""
    timeline = Timeline(
        partition_cols,
        [column for column in rows.columns if column not in partition_cols],
    )
    return aggregate_preceding(rows, timeline, **{output_col: (F.sum, lit(1))}).fillna(
        {output_col: 0}
    )


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order_cols`, plus any extra aggregates. Duplicates are combined map-side."""
    non_key_struct = struct(*[name for name in rows.columns if name not in keys])
    latest = rows.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order_cols)).alias("_winner"), *extra_aggregates
    )
    return latest.select("*", "_winner.*").drop("_winner")


def _prefix_scan(
    rows: DataFrame, timeline: Timeline, measures: dict[str, Measure]
) -> DataFrame:
    """Return the `_wanted` rows with measures aggregated over all preceding rows. On ties, `_wanted` rows sort last."""
    direction = desc_nulls_first if timeline.backwards else asc_nulls_first
    keys = list(timeline.keys)
    order_cols = [*map(direction, timeline.order), asc_nulls_first("_wanted")]

    rows, stats = materialize_with_stats(rows)
    hot_keys = HotKeys.find(rows, keys, stats["rows"])
    if hot_keys is None:
        return _add_running_aggregates(rows, keys, order_cols, measures)

    # Break ties by file position so that a slice boundary can fall between otherwise equal rows.
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    hot_rows = hot_keys.with_ways(rows.withColumn("_place", tiebreaker)).filter(
        "_ways > 1"
    )
    range_partitioned = hot_rows.repartitionByRange(
        hot_keys.ways, *keys, *order_cols, "_place"
    )
    # Range boundaries are sampled, so materialize the slices to keep them consistent for both downstream reads.
    sliced = materialize(
        range_partitioned.select(*rows.columns, spark_partition_id().alias("_slice"))
    )

    partial_aggregates = [
        agg_func(value).alias(f"_{name}")
        for name, (agg_func, value) in measures.items()
    ]
    slice_summaries = sliced.groupBy(*keys, "_slice").agg(
        bool_or("_wanted").alias("_wanted"), *partial_aggregates
    )
    carry_measures = {
        f"_{name}": (agg_func, col(f"_{name}"))
        for name, (agg_func, _) in measures.items()
    }
    carry_rows = _add_running_aggregates(
        slice_summaries, keys, ["_slice"], carry_measures
    )

    # A carry row has null order columns, so it sorts first in its slice and seeds the running aggregates.
    seeded_measures = {
        name: (
            agg_func,
            when(col("_wanted").isNull(), col(f"_{name}")).otherwise(value),
        )
        for name, (agg_func, value) in measures.items()
    }
    non_hot_rows = hot_keys.with_ways(rows).filter("_ways = 1").drop("_ways")
    combined = sliced.unionByName(non_hot_rows, allowMissingColumns=True).unionByName(
        carry_rows, allowMissingColumns=True
    )
    return _add_running_aggregates(
        combined, [*keys, "_slice"], order_cols, seeded_measures
    ).drop("_slice", *carry_measures)


def _add_running_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: dict[str, Measure],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggregates = {
        name: agg_func(value).over(preceding_window)
        for name, (agg_func, value) in measures.items()
    }
    return rows.withColumns(running_aggregates).filter("_wanted").drop("_wanted")
