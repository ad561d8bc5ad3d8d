"""Test detection boundary conditions on datasets small enough to verify by hand."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from auditweir.operators import (
    access_graph,
    activity,
    detections,
    execs,
    monitoring,
    roles,
    throttle,
)
from auditweir.sources.store import EventStore
from auditweir.sources.tables import Tables
from tests.builders import TABLE_SCHEMAS, at, make_df, store
from tests.support import assert_matches_sql, executed_plan, collect_tuples


@pytest.mark.parametrize("max_folded", [0, throttle.MAX_FOLD_TIMESTAMPS])
def test_suppressed_rows_do_not_extend_throttle_window(spark, max_folded):
    timestamps = [
        at(0),
        at(0),
        at(59),
        at(60, -1),
        at(60),
        at(119),
        at(125),
        at(184),
        at(900),
    ]
    df = store(
        spark,
        [{"event_time": timestamp} for timestamp in [*timestamps, None]],
        approved_exec=False,
    )
    alerts_df = throttle.generate_throttled_alerts(df, max_folded=max_folded)
    assert collect_tuples(alerts_df, "row_id", "suppressed") == [
        ("r00000", 3),
        ("r00004", 1),
        ("r00006", 1),
        ("r00008", 0),
    ]


def test_pointer_doubling_resolves_long_alert_chain(spark):
    minutes = sorted(random.Random(0).choices(range(2500), k=600))
    expected = []
    for minute in minutes:
        if expected and minute < expected[-1][0] + 60:
            expected[-1][1] += 1
        else:
            expected.append([minute, 0])
    df = store(
        spark, [{"event_time": at(minute)} for minute in minutes], approved_exec=False
    )
    alerts = collect_tuples(
        throttle.generate_throttled_alerts(df, max_folded=100),
        "alert_time",
        "suppressed",
    )
    assert sorted(alerts) == [
        (at(minute), suppressed) for minute, suppressed in expected
    ]


def test_throttling_matches_sql_for_high_and_low_volume_callers(spark, crowded_dir):
    alerts_df = throttle.generate_throttled_alerts(
        Tables(spark, crowded_dir).event_store, max_folded=8
    )
    assert_matches_sql(alerts_df, "throttle_exec_alerts", crowded_dir)


def test_secret_enumeration_counts_distinct_secrets_in_sliding_window(spark):
    reads = [
        ("a", at(0)),
        ("b", at(1)),
        ("b", at(9)),
        ("c", at(10)),
        ("c", at(10, 1)),
        ("d", at(19)),
    ]
    rows = [{"resource_name": name, "event_time": time} for name, time in reads]
    df = store(spark, rows, user_name="kim", verb="get", resource_type="secrets")
    result_df = detections.secret_enumeration(df, min_secrets=3)
    assert collect_tuples(
        result_df, "event_time", "distinct_secrets", "window_reads"
    ) == [(at(10), 3, 4), (at(19), 3, 4)]


def test_consecutive_denials_are_counted_beyond_detection_window(spark):
    decisions = [
        ("forbid", -900),
        ("forbid", 0),
        ("allow", 60),
        ("allow", 61),
        ("forbid", 62),
        ("allow", 123),
    ]
    df = store(
        spark,
        [{"authz_decision": d, "event_time": at(minute)} for d, minute in decisions],
        user_name="kim",
    )
    result_df = detections.denied_then_allowed(df)
    assert collect_tuples(result_df, "row_id", "denied_row_id", "denials") == [
        ("r00002", "r00001", 2)
    ]


def test_exec_at_pod_recreation_time_counts_for_both_pods(spark):
    events = [
        ("create", None, 0),
        ("delete", None, 10),
        ("create", None, 10),
        ("get", "exec", 10),
        ("delete", None, 70),
    ]
    rows = [
        {"verb": verb, "subresource": subresource, "event_start": at(minute)}
        for verb, subresource, minute in events
    ]
    pod = {
        "resource_type": "pods",
        "cluster_name": "east",
        "namespace_name": "shop",
        "resource_name": "debug",
    }
    result_df = detections.short_lived_exec_pods(store(spark, rows, **pod))
    assert collect_tuples(result_df, "row_id", "deleted_at", "exec_requests") == [
        ("r00000", at(10), 1),
        ("r00002", at(70), 1),
    ]


def test_adjacent_sessions_do_not_overlap(spark):
    intervals = [(0, 10), (10, 20), (15, 18), (15, 18), (500, 501), (7, 7)]
    df = store(
        spark,
        [{"event_start": at(start), "event_end": at(end)} for start, end in intervals],
        subresource="exec",
    )
    assert collect_tuples(execs.concurrency(df)) == [
        (None, None, 5, 3, at(15), 21 * 60_000_000)
    ]


def test_event_gap_of_exactly_30_minutes_is_not_reported(spark):
    events = [("east", at(0)), ("east", at(30)), ("east", at(60, 1)), ("west", at(20))]
    df = store(
        spark,
        [{"cluster_name": cluster, "event_time": time} for cluster, time in events],
    )
    assert collect_tuples(
        monitoring.find_event_gaps(df), "cluster_name", "silent_from", "ongoing"
    ) == [
        ("east", at(30), False),
        ("west", at(20), True),
    ]


def test_compromise_spreads_only_forward_in_time(spark):
    edges = [
        ("a", "b", 20),
        ("b", "early", 15),
        ("b", "tied", 20),
        ("a", "c", 90),
        ("b", "c", 30),
        ("c", "a", 40),
    ]
    rows = [{"user_name": "kim", "namespace_name": "a", "event_start": at(10)}] + [
        {
            "user_name": f"system:serviceaccount:{source}:bot",
            "namespace_name": target,
            "event_start": at(minute),
        }
        for source, target, minute in edges
    ]
    reviews_df = make_df(
        spark,
        [{"event_id": "e00000", "verdict": "harmful"}],
        TABLE_SCHEMAS["exec_reviews"],
    )
    spread_df = access_graph.compromise_spread(
        store(spark, rows, subresource="exec", cluster_name="east"), reviews_df
    )
    assert [row[1:] for row in collect_tuples(spread_df)] == [
        ("a", at(10), True),
        ("b", at(20), False),
        ("c", at(30), False),
    ]


def test_similar_users_include_identical_sets_and_pairs_at_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(roles, "FOOTPRINT_PART", 2)
    user_namespaces = {"twin-1": "abc", "twin-2": "abc", "wider": "abcde"}
    user_namespaces |= {"too wide": "abcfghijk", "tiny-1": "ab", "tiny-2": "ab"}
    rows = [
        {"user_name": user, "namespace_name": name}
        for user, names in user_namespaces.items()
        for name in names
    ]
    assert collect_tuples(
        roles.similar_users(
            store(spark, rows, cluster_name="east", resource_type="pods")
        )
    ) == [
        ("twin-1", "twin-2", 3, 1.0),
        ("twin-1", "wider", 3, 0.6),
        ("twin-2", "wider", 3, 0.6),
    ]


def test_search_matches_literal_text_and_prunes_day_partitions(spark, tmp_path):
    uris = {
        "/A.b(ü": at(0),
        "/a.B(Ü": at(1),
        "/axb(ü": at(2),
        "/a.b(ü": at(0) + timedelta(days=3),
    }
    event_store = EventStore(spark, str(tmp_path))
    event_store.import_documents(
        store(
            spark,
            [{"request_uri": uri, "event_time": time} for uri, time in uris.items()],
        )
    )
    filters = activity.SearchFilters(
        since=at(0), until=at(60), containing={"request_uri": "a.B(ü"}
    )
    hits_df = activity.get_latest_hits(event_store.read(), filters, ["request_uri"])
    assert collect_tuples(hits_df, "hit_no", "total_hits", "request_uri") == [
        (1, 1, "/A.b(ü")
    ]
    assert "PartitionFilters: [isnotnull(event_day" in executed_plan(
        filters.hits(event_store.read())
    )
