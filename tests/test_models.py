"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, max_by, struct

from auditweir.functions.times import timestamp_literal
from auditweir.models import command_templates, exec_risk
from auditweir.models.access_affinity import unusual_accesses
from auditweir.models.forecast import forecast_volume
from auditweir.queries import learning
from auditweir.queries.learning import DEFAULT_CUTOFF
from auditweir.sources.tables import Tables
from tests.builders import at, store
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_expected_sql,
    collect_tuples,
)


def area_under_curve(positives: list[float], negatives: list[float]) -> float:
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def test_exec_risk_meets_holdout_auc_without_label_leakage(spark, data_root, tmp_path):
    tables = Tables(spark, str(data_root / "sf0.1"))
    scored_df = learning.exec_risk_classifier(
        spark, tables.folder, model_path=str(tmp_path / "model")
    )
    rows = collect_rows(scored_df)
    test_rows = [row for row in rows if row["split"] == "test"]
    risks_by_label = {
        label: [row["risk"] for row in test_rows if row["label"] == label]
        for label in ("harmful", "benign")
    }
    assert area_under_curve(risks_by_label["harmful"], risks_by_label["benign"]) >= 0.8
    assert all(0 <= row["risk"] <= 1 for row in rows)

    assert_same_rows(
        scored_df.drop("risk"), run_expected_sql("exec_labels", tables.folder)
    )

    features_df = exec_risk.extract_exec_features(tables.event_store)
    flipped_label = expr(
        "if((label = 'harmful') = (split = 'train'), 'harmful', 'benign')"
    )
    flipped_labels_df = exec_risk.labels(
        tables.exec_reviews, DEFAULT_CUTOFF
    ).withColumn("label", flipped_label)
    exec_risk.train(features_df, flipped_labels_df, str(tmp_path / "flipped"))
    assert_same_rows(
        exec_risk.score(features_df, str(tmp_path / "flipped")),
        scored_df.select("event_id", "risk"),
    )


def test_peer_groups_converge_and_beat_most_frequent_verb_baseline(spark, data_dir):
    actual = collect_rows(learning.user_peer_groups(spark, data_dir))
    expected = collect_rows(run_expected_sql("verb_profiles", data_dir))
    for column in ("user_name", "requests"):
        assert [row[column] for row in actual] == [row[column] for row in expected]
    points = np.array([[*row["shares"], 1 - sum(row["shares"])] for row in expected])

    def compute_centroid_distances(assignments):
        group_ids, group_indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [points[assignments == group_id].mean(axis=0) for group_id in group_ids]
        )
        distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
        return distance_matrix[
            np.arange(len(points)), group_indices
        ], distance_matrix.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        np.array([row["peer_group"] for row in actual])
    )
    assert {row["peer_group"] for row in actual} <= set(range(8))
    assert [row["distance"] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95
    assert np.sum(assigned_distances**2) <= np.sum(
        compute_centroid_distances(points.argmax(axis=1))[0] ** 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    hourly_rows = collect_rows(
        run_expected_sql("hourly_cluster_volume", data_root / scale)
    )
    counts = Counter(
        {(row["cluster_name"], row["hour_start"]): row["events"] for row in hourly_rows}
    )
    clusters = sorted({cluster for cluster, hour in counts if hour < DEFAULT_CUTOFF})
    forecast_keys = [
        (cluster, DEFAULT_CUTOFF + timedelta(hours=offset))
        for cluster in clusters
        for offset in range(168)
    ]

    rows = sorted(
        collect_tuples(learning.forecast_cluster_volume(spark, str(data_root / scale)))
    )
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in forecast_keys]
    actual, predicted = np.array([row[2:] for row in rows]).T
    last_week_counts = [
        counts[cluster, hour - timedelta(days=7)] for cluster, hour in forecast_keys
    ]
    assert predicted.min() >= 0
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - last_week_counts
    )


def test_forecast_does_not_leak_future_data(spark, data_dir):
    events_df = Tables(spark, data_dir).event_store
    history_df = events_df.filter(col("event_time") < timestamp_literal(DEFAULT_CUTOFF))
    assert_same_rows(
        *[
            forecast_volume(df, DEFAULT_CUTOFF).drop("actual_events")
            for df in (events_df, history_df)
        ]
    )


def test_forecast_is_robust_to_old_outlier_timestamp(spark):
    regular_events = [
        {"event_time": DEFAULT_CUTOFF - timedelta(minutes=15 * step)}
        for step in range(1, 4 * 24 * 14 + 1)
    ]
    events_df = store(
        spark,
        [*regular_events, {"event_time": DEFAULT_CUTOFF - timedelta(days=50)}],
        cluster_name="east",
    )
    predicted = [
        value
        for (value,) in collect_tuples(
            forecast_volume(events_df, DEFAULT_CUTOFF), "predicted_events"
        )
    ]
    assert predicted == pytest.approx([4] * 168, rel=0.15)


def test_forecast_uses_all_history_weighted_by_recency(spark):
    def make_hourly_events(cluster: str, days_ago: int) -> list[dict]:
        offsets = [
            timedelta(days=days_ago, hours=hour) for hour in range(1, 24 * 7 + 1)
        ]
        return [
            {"cluster_name": cluster, "event_time": DEFAULT_CUTOFF - offset}
            for offset in offsets
        ]

    events_df = store(
        spark,
        make_hourly_events("recent", 0)
        + make_hourly_events("old", 70)
        + make_hourly_events("older", 140),
    )
    totals = dict(
        collect_tuples(
            forecast_volume(events_df, DEFAULT_CUTOFF)
            .groupBy("cluster_name")
            .sum("predicted_events")
        )
    )
    assert 0 < totals["older"] < totals["old"] < totals["recent"] <= 168


def test_template_learning_iterates_until_convergence(spark):
    # Each token has enough distinct values to become a wildcard slot only after all preceding tokens are slots.
    commands = [
        ["run", *["7"] * slots, token, *"uvwxyz"[slots + 1 :]]
        for slots in range(6)
        for token in "bcd"
    ]
    events_df = store(
        spark,
        [{"exec_command": command} for command in [*commands, ["run", *"uvwxyz"]]],
        subresource="exec",
    )
    assert set(
        collect_tuples(command_templates.learn_templates(events_df), "template")
    ) == {("run" + " <*>" * 6,)}


def test_templates_generalize_arguments_but_not_programs_or_rare_commands(spark):
    services = ["cart", "search", "mail", "läden"]
    commands = [
        f"tail -n {number} /var/log/{name}/out.log"
        for number, name in enumerate(services * 2)
    ]
    commands += [
        f"sync --from={source} --to={target}"
        for source in services
        for target in ["a", "b", "c", "d"]
    ]
    commands += [
        f"wget http://host{n}.invalid/{name} -O /tmp/.{name}"
        for n, name in enumerate(services)
    ]
    commands += [
        "sh",
        "bash",
        "env",
        "top",
        "cat /etc/shadow",
        "cat /etc/hosts",
        "kill 0fa9c3d2",
        "kill 17",
        "",
    ]
    commands += [
        "sh -c" + "".join(f"\nretry {n}" for n in range(num_lines))
        for num_lines in (2, 5000)
    ]
    events_df = store(
        spark,
        [{"exec_command": command.split(" ")} for command in commands] + [{}],
        subresource="exec",
    )
    usage_df = command_templates.template_usage(
        events_df, command_templates.learn_templates(events_df)
    )
    assert {
        template: rest
        for template, *rest in collect_tuples(usage_df, "template", "slots", "requests")
    } == {
        "tail -n <*> /var/log/<*>/out.log": [2, 8],
        "sync --from=<*> --to=<*>": [2, 16],
        "wget http://host<*>.invalid/<*> -O /tmp/.<*>": [3, 4],
        "sh -c\nretry <*>\n<...>": [1, 2],
        "kill <*>": [1, 2],
        **{
            command: [0, 1]
            for command in [
                "sh",
                "bash",
                "env",
                "top",
                "cat /etc/shadow",
                "cat /etc/hosts",
            ]
        },
    }


def test_access_scores_meet_auc_threshold_on_analyst_labels(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    key_columns = ["user_name", "namespace_name", "resource_type"]
    reviews_df = spark.read.parquet(tables.path("access_reviews")).filter(
        "verdict IN ('unusual', 'expected')"
    )
    latest_verdicts_df = reviews_df.groupBy(key_columns).agg(
        max_by("verdict", struct("reviewed_at", "review_id"))
    )
    scored_df = learning.unusual_access_scores(spark, tables.folder)
    scores = {
        row[:3]: row[3] for row in collect_tuples(scored_df, *key_columns, "score")
    }
    labeled_scores = [
        (row[3], scores[row[:3]])
        for row in collect_tuples(latest_verdicts_df)
        if row[:3] in scores
    ]
    assert len(labeled_scores) >= 0.95 * latest_verdicts_df.count()
    unusual, expected = (
        [score for verdict, score in labeled_scores if verdict == label]
        for label in ("unusual", "expected")
    )
    # 40% of the accesses labeled unusual repeat an earlier access by the same user, so no score can rank them.
    assert area_under_curve(unusual, expected) >= 0.72


def test_first_access_scores_lower_within_own_team(spark):
    rng, rows = random.Random(0), []
    for team in range(4):
        for member in range(15):
            user, (unvisited, *visited) = f"user-{team}-{member}", rng.sample(
                range(8), 6
            )
            rows += [
                {
                    "user_name": user,
                    "namespace_name": f"team-{team}-{n}",
                    "event_time": at(-10),
                }
                for n in visited
            ]
            test_namespaces = [
                f"team-{team}-{visited[0]}",
                f"team-{team}-{unvisited}",
                f"team-{(team + 1) % 4}-{unvisited}",
            ]
            rows += [
                {"user_name": user, "namespace_name": name, "event_time": at(n)}
                for n, name in enumerate(test_namespaces)
            ]
    rows.append({"user_name": "newcomer", "namespace_name": None, "event_time": at(3)})
    scores = collect_tuples(
        unusual_accesses(store(spark, rows, resource_type="pods"), at(0)),
        "first_seen",
        "score",
    )
    repeat_access, own_team, other_team, new_user = (
        [s for first_seen, s in scores if first_seen == at(minute)]
        for minute in range(4)
    )
    assert repeat_access == [0] * 60
    assert area_under_curve(other_team, own_team) >= 0.95
    assert new_user[0] >= max(own_team)
