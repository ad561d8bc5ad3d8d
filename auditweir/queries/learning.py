"""Machine learning jobs on the event store. Jobs with a `cutoff` train on earlier data and score the rest."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditweir.models import (
    access_affinity,
    baselines,
    command_templates,
    exec_risk,
    forecast,
    peer_groups,
)
from auditweir.plans.scratch import materialize, new_scratch_path
from auditweir.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2026, 3, 16, tzinfo=timezone.utc)


def exec_risk_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train an exec risk classifier on analyst verdicts, save the model, and score every exec."""
    tables = Tables(spark, data_dir)
    features = materialize(exec_risk.extract_exec_features(tables.event_store))
    labels = exec_risk.labels(tables.exec_reviews, cutoff)
    model_path = model_path or new_scratch_path(spark, "exec-risk-model")
    exec_risk.train(features, labels, model_path)
    scored = exec_risk.score(features, model_path).join(labels, "event_id", "left")
    return scored.fillna({"split": "unlabelled"}).select(
        "event_id", "label", "split", "risk"
    )


def user_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster callers by verb distribution and return each caller's distance from their peer group."""
    return peer_groups.peer_groups(Tables(spark, data_dir).event_store)


def request_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a caller's request rate was far above their baseline."""
    return baselines.rate_anomalies(Tables(spark, data_dir).event_store)


def action_sequence_surprise(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute an anomaly score for each caller's daily action sequence."""
    return baselines.sequence_surprise(Tables(spark, data_dir).event_store, cutoff)


def forecast_cluster_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each cluster's hourly volume one week ahead and return it with the actual volume."""
    return forecast.forecast_volume(Tables(spark, data_dir).event_store, cutoff)


def mine_command_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exec commands into learned templates so analysts can review patterns instead of individual commands."""
    store = Tables(spark, data_dir).event_store
    return command_templates.template_usage(
        store, command_templates.learn_templates(store)
    )


def unusual_access_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Score recent accesses by how anomalous they are for callers with similar access patterns."""
    return access_affinity.unusual_accesses(Tables(spark, data_dir).event_store, cutoff)
