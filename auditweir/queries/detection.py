"""Detection jobs that generate alerts from stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditweir.models.exec_risk import verdicts
from auditweir.operators import detections, rules, throttle
from auditweir.sources.tables import Tables


def match_detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for the enabled detection rules."""
    tables = Tables(spark, data_dir)
    matches = rules.match_rules(tables.event_store, tables.detection_rules)
    return matches.select(
        "rule.rule_id",
        "row_id",
        "rule.rule_name",
        "rule.severity",
        "event_time",
        "user_name",
    )


def threshold_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on callers who reach a rule's match threshold within that rule's time window."""
    tables = Tables(spark, data_dir)
    return rules.generate_threshold_alerts(tables.event_store, tables.detection_rules)


def backtest_detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each detection rule against analysts' exec verdicts to decide which to enable, tune or retire."""
    tables = Tables(spark, data_dir)
    return rules.backtest(
        tables.event_store, tables.detection_rules, verdicts(tables.exec_reviews)
    )


def throttle_exec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on unapproved execs, with a one-hour cooldown per caller and cluster."""
    return throttle.generate_throttled_alerts(Tables(spark, data_dir).event_store)


def secret_enumeration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who read five distinct secrets within ten minutes."""
    return detections.secret_enumeration(Tables(spark, data_dir).event_store)


def denied_then_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who were allowed an action within an hour of being denied it."""
    return detections.denied_then_allowed(Tables(spark, data_dir).event_store)


def rbac_change_then_exec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who ran a pod exec within an hour of changing roles or bindings."""
    return detections.rbac_change_then_exec(Tables(spark, data_dir).event_store)


def short_lived_exec_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pods that were created, accessed via exec and deleted within an hour."""
    return detections.short_lived_exec_pods(Tables(spark, data_dir).event_store)


def first_seen_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find what known callers accessed for the first time in the last week."""
    return detections.first_seen_access(Tables(spark, data_dir).event_store)


def shared_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials used from multiple IP addresses and clients within an hour."""
    return detections.shared_credentials(Tables(spark, data_dir).raw_topic)


def external_source_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers who access the API servers from outside the private IP ranges."""
    return detections.external_access(Tables(spark, data_dir).event_store)
