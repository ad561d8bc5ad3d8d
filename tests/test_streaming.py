"""Tests that streaming jobs produce the same final tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from auditweir import schemas
from auditweir.files import AppendOnlyDirectory
from auditweir.operators.allowlist import changes
from auditweir.operators.approval import Policy
from auditweir.sources.keyed_table import KeyedTable
from auditweir.sources.store import EventStore
from auditweir.sources.tables import Tables
from auditweir.sources.topics import read_topic
from auditweir.streaming import approvals, dashboards, hops, mapping, watchers
from auditweir.streaming.metrics import COUNTER_NAMES
from auditweir.streaming.runner import TriggerConfig
from tests.builders import (
    GRANT_PAYLOAD,
    TABLE_SCHEMAS,
    add_parquet_file,
    at,
    changelog_rows,
    exec_event,
    make_df,
    topic_rows,
)
from tests.support import (
    assert_same_rows,
    side_by_side,
    run_expected_sql,
    collect_tuples,
)

SINGLE_FILE_TRIGGER = TriggerConfig(max_files=1)
NON_STORED_COLUMNS = {"origin", "judged_at", "status", "approved_now"}


def load_store(spark, ecs_topic, stored, target, progress, pace):
    if not EventStore(spark, target).table.exists():
        EventStore(spark, target).import_documents(spark.read.parquet(stored))
    hops.load(spark, ecs_topic, target, progress, pace)
    return EventStore(spark, target).read()


def replay_store(spark, raw_topic, stored, target, progress, pace):
    if not EventStore(spark, target).table.exists():
        EventStore(spark, target).import_documents(spark.read.parquet(stored))
    hops.replay(spark, raw_topic, target, pace)
    return EventStore(spark, target).read()


def switch_store(spark, raw_topic, allowlist, stored, target, progress, pace):
    if not EventStore(spark, target).table.exists():
        EventStore(spark, target).import_documents(spark.read.parquet(stored))
    hops.switch_policy(spark, raw_topic, allowlist, target, progress, pace)
    return (
        EventStore(spark, target)
        .read()
        .filter("subresource = 'exec' OR load_no > 0 AND approved_exec IS NOT NULL")
    )


def all_hops(spark, audit_log, allowlist, target, progress, pace):
    topics = f"{target}-raw", f"{target}-ecs"
    hops.run_all_hops(
        spark, audit_log, *topics, target, progress, pace, hops.Mapping(allowlist)
    )
    return EventStore(spark, target).read()


# Maps the batch query that defines a stream's expected output to (streaming job, streamed tables, static tables).
STREAMS = {
    "audit_log_to_store": (all_hops, ["audit_log"], ["allowlist_topic"]),
    "upsert_event_store": (load_store, ["ecs_topic"], ["event_store"]),
    "replay_backfill": (replay_store, ["raw_topic"], ["event_store"]),
    "switch_approval_policy": (
        switch_store,
        ["raw_topic"],
        ["user_allowlist_topic", "event_store"],
    ),
    "approx_heavy_hitters": (dashboards.track_heavy_hitters, ["raw_topic"], []),
    "incremental_daily_counts": (
        dashboards.count_daily,
        ["ecs_topic"],
        ["event_store"],
    ),
    "stream_enrich_as_arrived": (
        approvals.stamp_as_arrived,
        ["raw_topic", "allowlist_topic"],
        [],
    ),
    "stream_allowlist_state": (approvals.track_allowlist, ["allowlist_topic"], []),
    "stream_unapproved_exec_alerts": (
        approvals.alert_unapproved_execs,
        ["ecs_topic"],
        [],
    ),
    "stream_window_counts": (dashboards.count_hourly, ["ecs_topic"], []),
    "stream_denied_bursts": (watchers.watch_denied_bursts, ["raw_topic"], []),
    "stream_open_requests": (watchers.watch_open_requests, ["raw_topic"], []),
    "stream_user_sessions": (watchers.watch_sessions, ["event_store"], []),
    "stream_new_sources": (watchers.watch_new_sources, ["ecs_topic"], ["event_store"]),
}


@pytest.fixture(scope="class")
def interrupted_results(request, spark, crowded_tables, crowded_dir, tmp_path_factory):
    """Run each job on shuffled input in three chunks, injecting one post-commit crash per sink during the second."""
    crashed_sinks_by_dir: dict[str, set[str]] = {}
    original_publish = AppendOnlyDirectory.publish

    def publish_then_crash(
        directory: AppendOnlyDirectory, staging_path: str, name: str
    ) -> None:
        original_publish(directory, staging_path, name)
        for work_dir, crashed_sinks in list(crashed_sinks_by_dir.items()):
            if (
                directory.path.startswith(f"{work_dir}/")
                and directory.path not in crashed_sinks
            ):
                crashed_sinks.add(directory.path)
                raise RuntimeError("made-up crash")

    def run_stream(name: str):
        job, streamed_tables, static_tables = STREAMS[name]
        work_dir = tmp_path_factory.getbasetemp() / f"interrupted-{name}"
        paths = [
            *[str(work_dir / table) for table in streamed_tables],
            *map(Tables(spark, crowded_dir).path, static_tables),
        ]

        def process_chunk(chunk_index: int):
            for table in streamed_tables:
                add_parquet_file(
                    work_dir / table,
                    crowded_tables[table][chunk_index::3],
                    TABLE_SCHEMAS[table],
                )
            while True:
                try:
                    return job(
                        spark,
                        *paths,
                        str(work_dir / "target"),
                        str(work_dir / "progress"),
                        SINGLE_FILE_TRIGGER,
                    )
                except (StreamingQueryException, RuntimeError) as error:
                    if "made-up crash" not in str(error):
                        raise

        process_chunk(0)
        crashed_sinks_by_dir[str(work_dir)] = set()
        process_chunk(1)
        assert crashed_sinks_by_dir.pop(str(work_dir))
        return process_chunk(2).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendOnlyDirectory, "publish", publish_then_crash)
        with side_by_side(request, run_stream) as results:
            yield results


def read_approval_flags(spark, ecs_topic: Path) -> list[object]:
    records = sorted(
        collect_tuples(read_topic(spark, str(ecs_topic)), "msg_offset", "msg_value")
    )
    return [
        json.loads(value)["k8s"]["audit"].get("approved_exec", "absent")
        for _, value in records
    ]


def test_ship_deduplicates_redelivered_lines(spark, tmp_path):
    def ship_lines(line_numbers):
        lines = [
            {"log_file": "a.log", "line_no": line_no, "line_text": "same"}
            for line_no in line_numbers
        ]
        source_path = add_parquet_file(tmp_path / "log", lines, schemas.AUDIT_LOG)
        return hops.ship(
            spark, source_path, str(tmp_path / "raw"), str(tmp_path / "progress")
        )

    assert ship_lines([1, 63, 63, 200]) == hops.HopReport(
        "ship", 1, 4, malformed=4, records_written=4, rows_stored=3
    )
    assert ship_lines([63, 64, 2, 200]) == hops.HopReport(
        "ship", 1, 4, malformed=4, records_written=4, rows_stored=2
    )
    assert ship_lines([1, 2, 64]).rows_stored == 0
    shipped_df = read_topic(spark, str(tmp_path / "raw"), schemas.TRACED_TOPIC)
    assert sorted(line_no for (line_no,) in collect_tuples(shipped_df, "line_no")) == [
        1,
        2,
        63,
        64,
        200,
    ]
    assert len(set(collect_tuples(shipped_df, *schemas.POSITION_COLUMNS))) == 5


def test_running_job_applies_allowlist_revocation(spark, tmp_path):
    allowlist_path = add_parquet_file(
        tmp_path / "allowlist",
        changelog_rows([("east:everyone", GRANT_PAYLOAD)]),
        schemas.CHANGELOG,
    )
    raw_path = add_parquet_file(
        tmp_path / "raw",
        topic_rows([exec_event(), exec_event(objectRef=...)]),
        schemas.TOPIC,
    )
    paths = raw_path, str(tmp_path / "ecs"), str(tmp_path / "progress")

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            len(list((tmp_path / "progress").glob("position/commits/[0-9]*"))) < count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            hops.transform,
            spark,
            *paths,
            TriggerConfig(timedelta(seconds=0.2)),
            hops.Mapping(allowlist_path),
        )
        try:
            wait_for_batches(1)
            add_parquet_file(
                allowlist_path,
                changelog_rows([("east:everyone", None)], first_offset=1),
                schemas.CHANGELOG,
            )
            add_parquet_file(
                raw_path, topic_rows([exec_event()], first_offset=2), schemas.TOPIC
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().records_written == 3
    assert read_approval_flags(spark, tmp_path / "ecs") == [True, "absent", False]


def test_restart_is_idempotent_but_new_checkpoint_republishes(spark, tmp_path):
    raw_path = add_parquet_file(
        tmp_path / "raw", topic_rows([exec_event(), "not an event"]), schemas.TOPIC
    )
    checkpoints = [str(tmp_path / name) for name in ("old", "old", "new")]
    reports = [
        hops.transform(spark, raw_path, str(tmp_path / "ecs"), checkpoint)
        for checkpoint in checkpoints
    ]
    assert [(report.records_read, report.records_written) for report in reports] == [
        (2, 1),
        (0, 0),
        (2, 1),
    ]
    assert read_approval_flags(spark, tmp_path / "ecs") == ["absent", "absent"]


def test_replay_supersedes_in_flight_documents_but_not_newer_ones(spark, tmp_path):
    expired, *retained = topic_rows(
        exec_event(auditID=audit_id, cluster=...)
        for audit_id in ("old", "new", "new", "new")
    )
    raw_path, ecs_path, store_path = (
        str(tmp_path / name) for name in ("raw", "ecs", "store")
    )

    def publish(records, cluster=None):
        add_parquet_file(raw_path, records, schemas.TOPIC)
        hops.transform(
            spark,
            raw_path,
            ecs_path,
            str(tmp_path / "transform"),
            mapping=hops.Mapping(default_cluster=cluster),
        )

    def load_and_get_clusters():
        hops.load(spark, ecs_path, store_path, str(tmp_path / "load"))
        return dict(
            collect_tuples(
                EventStore(spark, store_path).read(), "event_id", "cluster_name"
            )
        )

    publish([expired, retained[0]])
    assert load_and_get_clusters() == {"old": None, "new": None}
    publish([retained[1]])
    trimmed_path = add_parquet_file(tmp_path / "trimmed", retained[:2], schemas.TOPIC)
    for _ in range(2):
        hops.replay(
            spark, trimmed_path, store_path, mapping=hops.Mapping(default_cluster="lab")
        )
    assert load_and_get_clusters() == {"old": None, "new": "lab"}
    publish([retained[2]], "later")
    assert load_and_get_clusters() == {"old": None, "new": "later"}


def test_ship_fails_when_already_shipped_log_grows(spark, tmp_path):
    (tmp_path / "my logs").mkdir()
    active_log = tmp_path / "my logs" / "audit.log"

    def ship_logs():
        return hops.ship(
            spark,
            *[str(tmp_path / name) for name in ("my logs", "raw", "progress")],
            log_format="text",
        )

    active_log.write_text("one\n")
    assert ship_logs().rows_stored == 1
    active_log.write_text("one\ntwo\n")
    with pytest.raises(RuntimeError, match="audit.log has changed"):
        ship_logs()
    active_log.rename(active_log.with_name("audit-1.log"))
    assert ship_logs().rows_stored == 2


@pytest.mark.parametrize("crash_after", ["append=", "metrics/"])
def test_retried_batch_is_counted_once_in_metrics(
    spark, tmp_path, monkeypatch, crash_after
):
    original_publish = AppendOnlyDirectory.publish

    def publish_then_crash(
        directory: AppendOnlyDirectory, staging_path: str, name: str
    ) -> None:
        original_publish(directory, staging_path, name)
        if name.startswith(crash_after):
            raise RuntimeError("made-up crash")

    for values in ([exec_event(), exec_event(), "{", None, "[]"], ["broken"]):
        raw_path = add_parquet_file(
            tmp_path / "raw", topic_rows(values, len(values)), schemas.TOPIC
        )
    paths = raw_path, str(tmp_path / "ecs"), str(tmp_path / "progress")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(AppendOnlyDirectory, "publish", publish_then_crash)
        hops.transform(spark, *paths, SINGLE_FILE_TRIGGER)
    hops.transform(spark, *paths, SINGLE_FILE_TRIGGER)
    assert collect_tuples(hops.batch_metrics(spark, paths[2]), *COUNTER_NAMES) == [
        (1, 1, 0, 0),
        (5, 2, 1, 2),
    ]


def test_live_allowlist_updates_incrementally_unless_history_changes(
    spark, tmp_path, monkeypatch
):
    allowlist = mapping.LiveAllowlist(spark, str(tmp_path))
    processed_counts = []
    monkeypatch.setattr(
        mapping,
        "changes",
        lambda df: processed_counts.append(df.count()) or changes(df),
    )

    def append_and_get_keys(first_offset, *records):
        add_parquet_file(
            tmp_path, changelog_rows(records, first_offset), schemas.CHANGELOG
        )
        return "".join(key for (key,) in collect_tuples(allowlist.keys().rows))

    assert (
        append_and_get_keys(
            10, ("a", GRANT_PAYLOAD), ("b", GRANT_PAYLOAD), ("c", GRANT_PAYLOAD)
        )
        == append_and_get_keys(13)
        == "abc"
    )
    assert append_and_get_keys(20, ("a", None), ("b", "malformed")) == "bc"
    assert append_and_get_keys(0, ("d", GRANT_PAYLOAD)) == "bcd"
    assert processed_counts == [3, 2, 6]


def test_live_allowlist_is_read_from_single_directory(spark, tmp_path):
    allowlist = mapping.LiveAllowlist(spark, str(tmp_path))
    steps = [
        (("a", GRANT_PAYLOAD), "a"),
        (("a", None), ""),
        (("b", GRANT_PAYLOAD), "b"),
        (("a", GRANT_PAYLOAD), "ab"),
    ]
    for offset, (record, expected) in enumerate(steps):
        add_parquet_file(tmp_path, changelog_rows([record], offset), schemas.CHANGELOG)
        keys_df = allowlist.keys().rows
        assert "".join(key for (key,) in collect_tuples(keys_df)) == expected
        assert len({file.rpartition("/")[0] for file in keys_df.inputFiles()}) == 1


def test_denied_bursts_table_contains_only_alerts(spark, crowded_dir, tmp_path):
    paths = (
        Tables(spark, crowded_dir).path("raw_topic"),
        str(tmp_path / "target"),
        str(tmp_path / "progress"),
    )
    watchers.watch_denied_bursts(spark, *paths)
    alerts_df = KeyedTable(spark, paths[1], ["source_ip", "window_start"]).read()
    assert_same_rows(alerts_df, run_expected_sql("stream_denied_bursts", crowded_dir))


def test_late_event_or_backdated_change_affects_only_matching_user(spark):
    rows = [
        {"user_name": name, "last_event_at": at(end), "msg_time": at(end)}
        for name in "ab"
        for end in (0, 90, 200)
    ]
    sessions_df = make_df(spark, rows, "user_name string, last_event_at timestamp")
    late_df = make_df(
        spark,
        [{"user_name": "a", "session_start": at(120)}],
        "user_name string, session_start timestamp",
    )
    mergeable_df = watchers.find_mergeable_sessions(
        sessions_df, late_df, timedelta(minutes=30)
    )
    assert collect_tuples(mergeable_df) == [("a", at(90)), ("a", at(200))]

    execs_df = make_df(spark, rows, "user_name string, msg_time timestamp").selectExpr(
        "*", "'shop' AS namespace_name"
    )
    backdated_df = make_df(
        spark, changelog_rows([("shop:a", None)], first_offset=100), schemas.CHANGELOG
    )
    assert collect_tuples(
        approvals.find_affected_execs(execs_df, backdated_df, Policy.USER)
    ) == [("a", at(200), "shop")]


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    user_batches = [
        [f"rare-{batch_no}-{n}" for n in range(60)] + ["steady"] * 10 + ["modest"] * 2
        for batch_no in range(3)
    ]
    user_batches[2] += ["sudden"] * 24
    for user_names in user_batches:
        add_parquet_file(
            tmp_path / "raw",
            topic_rows(exec_event(user={"username": name}) for name in user_names),
            schemas.TOPIC,
        )
    paths = [str(tmp_path / name) for name in ("raw", "target", "progress")]
    heavy_hitters_df = dashboards.track_heavy_hitters(
        spark, *paths, SINGLE_FILE_TRIGGER, share=0.1, counters=40
    )
    estimates = dict(collect_tuples(heavy_hitters_df, "user_name", "estimated_events"))
    assert set(collect_tuples(heavy_hitters_df, "total_events")) == {(240,)}
    assert estimates.keys() == {"steady", "sudden"}
    assert (
        30 - 240 / 40 <= estimates["steady"] <= 30
        and 24 - 240 / 40 <= estimates["sudden"] <= 24
    )
    assert all(
        spark.read.parquet(str(version)).count() <= 41
        for version in (tmp_path / "target/settled").iterdir()
    )
