"""Table-driven detection rules: saved searches over the store, with optional thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from auditweir.functions.aggregates import first_and_last_seen
from auditweir.functions.ecs import command_line, is_exec
from auditweir.functions.times import MINUTE, floor_time, to_micros
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize_with_stats

# A rule's join keys come from its first equality condition. Each event is exploded into all four kinds of key.
_RULE_JOIN_KEYS = """
    CASE WHEN actions IS NOT NULL THEN transform(array_distinct(actions), action -> 'a' || action)
         WHEN resource_type IS NOT NULL THEN array('r' || resource_type)
         WHEN outcome IS NOT NULL THEN array('o' || outcome)
         ELSE array('') END
"""
_EVENT_JOIN_KEYS = (
    "array('a' || event_action, 'r' || resource_type, 'o' || outcome, '')"
)

_RESIDUAL_CONDITIONS = """
        (rule.resource_type IS NULL OR resource_type = rule.resource_type)
    AND (rule.outcome IS NULL OR outcome = rule.outcome)
    AND (rule.user_prefix IS NULL OR startswith(user_name, rule.user_prefix))
    AND (rule.command_text IS NULL OR contains(command, rule.command_text))
"""


def match_rules(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per enabled rule and event that meets all its conditions, with the rule in the `rule` struct.

    Uses an equi-join rather than a cross join, so the store is scanned once and events are not evaluated against
    rules keyed on other actions or resources.
    """
    keyed_rules = rules.filter("enabled").selectExpr(
        f"explode({_RULE_JOIN_KEYS}) AS anchor", "struct(*) AS rule"
    )
    columns = [
        "row_id",
        "event_id",
        "event_time",
        "user_name",
        "event_action",
        "resource_type",
        "outcome",
    ]
    events = store.select(*columns, command_line().alias("command"))
    keyed_events = events.selectExpr("*", f"explode({_EVENT_JOIN_KEYS}) AS anchor")
    return (
        Lookup.of(keyed_rules)
        .join(keyed_events, ["anchor"], "inner")
        .filter(_RESIDUAL_CONDITIONS)
        .drop("anchor")
    )


def generate_threshold_alerts(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the tumbling windows in which a user's distinct matching requests reach the rule's `min_requests`."""
    hits = match_rules(
        store.dropna(subset=["user_name", "event_time", "event_id"]),
        rules.filter("min_requests IS NOT NULL AND window_minutes > 0"),
    )
    window_start = floor_time(
        col("event_time"), col("rule.window_minutes").cast("bigint") * to_micros(MINUTE)
    )
    windows = hits.groupBy(
        "rule.rule_id",
        "user_name",
        window_start.alias("window_start"),
        "rule.min_requests",
    ).agg(count_distinct("event_id").alias("requests"), *first_and_last_seen())
    return windows.filter("requests >= min_requests").drop("min_requests")


def backtest(store: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Count matching exec requests by `label` and compute precision and recall for every rule, enabled or not.

    `sole_harmful_hits` counts harmful requests that no other enabled rule matches: the detections lost by disabling
    the rule, or gained by enabling it.
    """
    execs = store.filter(is_exec() & col("event_id").isNotNull())
    is_harmful = col("label") == "harmful"
    is_benign = col("label") == "benign"
    labels, stats = materialize_with_stats(
        labels.join(execs.select("event_id").distinct(), "event_id"),
        harmful=count_if(is_harmful),
    )
    hits = match_rules(
        execs, rules.withColumns({"live": col("enabled"), "enabled": lit(True)})
    )
    requests = hits.groupBy("event_id").agg(
        collect_set("rule.rule_id").alias("rules"),
        collect_set(expr("if(rule.live, rule.rule_id, NULL)")).alias("live"),
    )
    labelled_hits = requests.join(labels, "event_id", "left").withColumn(
        "rule_id", explode("rules")
    )
    conditions = {
        "harmful_hits": is_harmful,
        "benign_hits": is_benign,
        "unlabelled_hits": col("label").isNull(),
        "sole_harmful_hits": is_harmful
        & expr("forall(live, other -> other = rule_id)"),
    }
    counts = labelled_hits.groupBy("rule_id").agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    rule_counts = rules.select("rule_id", "rule_name", "enabled").join(
        counts, "rule_id", "left"
    )
    return rule_counts.fillna(0, list(conditions)).withColumns(
        {
            "hit_precision": expr(
                "try_divide(harmful_hits, harmful_hits + benign_hits)"
            ),
            "harmful_recall": try_divide("harmful_hits", lit(stats["harmful"])),
        }
    )
