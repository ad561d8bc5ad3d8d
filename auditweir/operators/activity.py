"""Basic analytics over the store: search, dashboard totals and top callers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bit_count,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    first,
    grouping_id,
    inline,
    lag,
    row_number,
    struct,
    when,
)

from auditweir.functions.ecs import failed, is_complete, is_unapproved
from auditweir.functions.times import timestamp_literal, utc_date

MAX_PAGE_SIZE = 10_000


@dataclass(frozen=True)
class SearchFilters:
    """Search filters, combined with AND. Null values fail every filter except `not_starting_with`.

    `since` is inclusive and `until` exclusive. The mappings are keyed by column; `containing` matches a literal
    substring and is case-insensitive for ASCII letters.
    """

    since: datetime | None = None
    until: datetime | None = None
    one_of: Mapping[str, Sequence[object]] = field(default_factory=dict)
    containing: Mapping[str, str] = field(default_factory=dict)
    not_starting_with: Mapping[str, str] = field(default_factory=dict)

    def hits(self, store: DataFrame) -> DataFrame:
        has_event_day = "event_day" in store.columns
        if self.since:
            store = store.filter(col("event_time") >= timestamp_literal(self.since))
            store = (
                store.filter(
                    col("event_day") >= utc_date(timestamp_literal(self.since))
                )
                if has_event_day
                else store
            )
        if self.until:
            store = store.filter(col("event_time") < timestamp_literal(self.until))
            store = (
                store.filter(
                    col("event_day") <= utc_date(timestamp_literal(self.until))
                )
                if has_event_day
                else store
            )
        for column, values in self.one_of.items():
            store = store.filter(col(column).isin(*values))
        for column, prefix in self.not_starting_with.items():
            store = store.filter(col(column).isNull() | ~col(column).startswith(prefix))
        for column, substring in self.containing.items():
            store = store.filter(col(column).rlike(f"(?i){re.escape(substring)}"))
        return store


def get_latest_hits(
    store: DataFrame,
    filters: SearchFilters,
    columns: Sequence[str],
    page_size: int = 500,
) -> DataFrame:
    """Return the first page of hits, newest first: `row_id`, `hit_no`, `total_hits`, `event_time` and `columns`."""
    if not 0 < page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must be from 1 to {MAX_PAGE_SIZE}; use Search.hits for all of them"
        )
    hits = filters.hits(store)
    newest_first = [desc("event_time"), asc("row_id")]
    page = (
        hits.select("row_id", "event_time", *columns)
        .orderBy(*newest_first)
        .limit(page_size)
    )
    return page.select(
        "row_id",
        row_number().over(Window.orderBy(*newest_first)).alias("hit_no"),
        hits.agg(F.count("*")).scalar().alias("total_hits"),
        "event_time",
        *columns,
    )


def rollup(store: DataFrame) -> DataFrame:
    """Compute exact totals overall (depth 0) and by day (1), cluster (2) and namespace (3).

    A plain rollup with two distinct counts would expand every row twelve times. Instead, rows are pre-aggregated
    by group and caller, and request ids are shuffled once for all depths.
    """
    rollup_cols = ["event_day", "cluster_name", "namespace_name"]
    events = store.withColumn("event_day", utc_date(col("event_time")))
    depth = (len(rollup_cols) - bit_count(grouping_id())).alias("depth")
    counts = {
        "events": F.count("*"),
        "failures": count_if(failed()),
        "unapproved_execs": count_if(is_unapproved()),
    }

    user_counts = events.groupBy(*rollup_cols, "user_name").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    user_rollup = user_counts.rollup(*rollup_cols).agg(
        depth,
        count_distinct("user_name").alias("users"),
        *[F.sum(name).alias(name) for name in counts],
    )
    request_count = count_if(col("counts_from") <= depth).alias("requests")
    request_rollup = (
        _request_cells(events, rollup_cols)
        .rollup(*rollup_cols)
        .agg(depth, request_count)
    )
    return (
        user_rollup.unionByName(request_rollup, allowMissingColumns=True)
        .groupBy("depth", *rollup_cols)
        .agg(
            *[
                F.max(name).alias(name)
                for name in (
                    "events",
                    "requests",
                    "users",
                    "failures",
                    "unapproved_execs",
                )
            ]
        )
        .fillna({"requests": 0})
    )


def get_top_callers(store: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` callers by request count per cluster and day, with their share of that total.

    The daily total is ranked along with the callers, as `place` 0. This needs one scan and no join, and Spark
    keeps only each task's top rows before it shuffles for the ranking.
    """
    group_cols = ["event_day", "cluster_name"]
    requests = store.filter(is_complete()).dropna(subset=["event_time", "user_name"])
    request_counts = (
        requests.withColumn("event_day", utc_date(col("event_time")))
        .groupingSets(
            [[*group_cols, "user_name"], group_cols], *group_cols, "user_name"
        )
        .agg(F.count("*").alias("requests"), count_if(failed()).alias("failures"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("requests"), asc_nulls_first("user_name")
    )
    top_rows = request_counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n + 1
    )
    return (
        top_rows.withColumn(
            "request_share", col("requests") / first("requests").over(rank_window)
        )
        .filter("rank > 1")
        .selectExpr(
            *group_cols,
            "user_name",
            "rank - 1 AS place",
            "requests",
            "failures",
            "request_share",
        )
    )


def _request_cells(events: DataFrame, rollup_cols: Sequence[str]) -> DataFrame:
    """Return one row per request and rollup cell, with `counts_from`: the minimum depth at which the row is counted.

    With a request's cells sorted, each starts a new group from the first level at which it differs from the
    previous one. A request has one row per stage, so its collected set is tiny. A skewed id is partially aggregated
    before the shuffle, to at most the number of cells in the rollup.
    """
    by_request = events.filter("event_id IS NOT NULL").groupBy("event_id")
    cells = by_request.agg(collect_set(struct(*rollup_cols)).alias("cells")).select(
        "event_id", inline("cells")
    )
    request_window = Window.partitionBy("event_id").orderBy(*rollup_cols)
    change_flags = [
        ~col(name).eqNullSafe(lag(name).over(request_window))
        for name in ("event_id", *rollup_cols)
    ]
    min_depth = coalesce(
        *[when(has_changed, depth) for depth, has_changed in enumerate(change_flags)]
    )
    return cells.select(*rollup_cols, min_depth.alias("counts_from"))
