"""Alert throttling: after alerting on a caller, suppress further alerts for that caller during a cooldown.

Each alert depends on the previous one, which no window frame can express. Callers with a bounded number
of execs are handled by a single array fold. For high-volume callers, the alert chain is computed by pointer
doubling in a logarithmic number of joins, so no single task holds all of a caller's rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    min_by,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from auditweir.functions.ecs import is_unapproved
from auditweir.functions.times import HOUR, to_micros
from auditweir.plans.joins import Lookup
from auditweir.plans.ordered import Timeline, aggregate_as_of
from auditweir.plans.scratch import materialize

MAX_FOLD_TIMESTAMPS = 100_000


def generate_throttled_alerts(
    store: DataFrame, cooldown: timedelta = HOUR, max_folded: int = MAX_FOLD_TIMESTAMPS
) -> DataFrame:
    """Return one row per unapproved exec alert, with the number of rows suppressed during its cooldown."""
    if cooldown <= timedelta(0):
        raise ValueError("the quiet time must be positive")
    execs = store.filter(is_unapproved() & col("event_time").isNotNull())
    exec_times = materialize(
        execs.groupBy(
            struct("cluster_name", "user_name").alias("caller"),
            unix_micros("event_time").alias("time"),
        ).agg(F.min("row_id").alias("row_id"), count("*").alias("rows"))
    )
    hot_callers = Lookup.of(
        exec_times.groupBy("caller")
        .count()
        .filter(col("count") > max_folded)
        .select("caller")
    )
    if hot_callers.stats["rows"]:
        alerts = _throttle_by_fold(
            hot_callers.join(exec_times, ["caller"], "left_anti"), to_micros(cooldown)
        ).unionByName(
            _throttle_by_pointer_doubling(
                materialize(hot_callers.join(exec_times, ["caller"], "left_semi")),
                to_micros(cooldown),
            )
        )
    else:
        alerts = _throttle_by_fold(exec_times, to_micros(cooldown))
    return alerts.selectExpr(
        "row_id",
        "caller.*",
        "timestamp_micros(time) AS alert_time",
        "rows - 1 AS suppressed",
    )


def _throttle_by_fold(exec_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Fold over each caller's sorted timestamps. Each adds its row count to the current alert or starts a new one."""

    def make_state(closed: Column, current: Column) -> Column:
        return struct(closed.alias("closed"), current.alias("current"))

    def merge(acc: Column, event: Column) -> Column:
        closed, current = acc["closed"], acc["current"]
        suppressed_state = make_state(
            closed, current.withField("rows", current["rows"] + event["rows"])
        )
        return when(
            event["time"] < current["time"] + cooldown_micros, suppressed_state
        ).otherwise(make_state(finish(acc), event))

    def finish(acc: Column) -> Column:
        return concat(acc["closed"], array(acc["current"]))

    # The cast makes the fields nullable to match the sums computed in the fold.
    events = collect_list(struct("time", "row_id", "rows")).cast(
        "array<struct<time:long,row_id:string,rows:long>>"
    )
    callers = exec_times.groupBy("caller").agg(sort_array(events).alias("instants"))
    initial_state = make_state(F.slice("instants", 1, 0), get("instants", 0))
    alerts = aggregate(
        F.slice("instants", 2, size("instants")), initial_state, merge, finish
    )
    return callers.select("caller", inline(alerts))


def _throttle_by_pointer_doubling(
    exec_times: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Link each timestamp to the first one after its cooldown, then follow the pointers from the earliest."""
    timeline = Timeline(["caller"], ["time"])
    reverse_timeline = Timeline(["caller"], ["time"], backwards=True)
    cooldown_ends = exec_times.selectExpr(
        "caller", "time AS source", f"time + {cooldown_micros} AS time"
    )
    successors = aggregate_as_of(
        cooldown_ends, exec_times, reverse_timeline, target=(F.min, col("time"))
    )

    # After n iterations, `alerts` holds each caller's first 2^n alerts and `pointers` skips 2^n alerts ahead.
    pointers = Lookup.of(
        successors.filter("target IS NOT NULL").select("caller", "source", "target")
    )
    alerts = exec_times.groupBy("caller").agg(F.min("time").alias("source"))
    while pointers.stats["rows"]:
        next_alerts = pointers.join(alerts, ["caller", "source"], "inner").selectExpr(
            "caller", "target AS source"
        )
        alerts = materialize(alerts.unionByName(next_alerts))
        # Chains merge, so the set of pointer targets keeps shrinking, and only those can still become alerts.
        candidates = (
            pointers.rows.selectExpr("caller", "target AS source")
            .unionByName(alerts)
            .distinct()
        )
        active_pointers = pointers.rows.join(
            candidates, ["caller", "source"], "left_semi"
        )
        first_hops = active_pointers.selectExpr(
            "caller", "source AS origin", "target AS source"
        )
        doubled = pointers.join(first_hops, ["caller", "source"], "inner")
        pointers = Lookup.of(doubled.selectExpr("caller", "origin AS source", "target"))

    with_alert_time = aggregate_as_of(
        exec_times,
        alerts.withColumnRenamed("source", "time"),
        timeline,
        alert=(F.max, col("time")),
    )
    return with_alert_time.groupBy("caller", col("alert").alias("time")).agg(
        min_by("row_id", "time").alias("row_id"), F.sum("rows").alias("rows")
    )
