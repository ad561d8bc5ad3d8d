"""Test that exports shuffle keys rather than documents, merge the store once, and support compression."""

from __future__ import annotations

import gzip

import pytest

from auditweir import batch, schemas
from auditweir.cli import main
from auditweir.operators.documents import to_export_rows
from auditweir.plans.joins import BROADCAST_BYTES_CONF
from auditweir.queries import transport
from auditweir.sources.keyed_table import BatchId, KeyedTable
from auditweir.sources.store import EventStore, read_store
from tests.builders import at, exec_event, make_df, store, topic_rows, write_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    executed_plan,
    count_rows_read,
    settings,
    collect_tuples,
)


@pytest.fixture
def pending_store(spark, tmp_path) -> str:
    """Return the path of a store with imported documents `a` to `c` and a pending upsert of `c` to `e`."""
    path = str(tmp_path / "store")
    event_store = EventStore(spark, path)
    event_store.import_documents(
        store(
            spark, [{"row_id": key} for key in "abc"], user_name="old", event_time=at(0)
        )
    )
    updates_df = store(
        spark, [{"row_id": key} for key in "cde"], user_name="new", event_time=at(1)
    )
    event_store.upsert(updates_df, BatchId("load", 0))
    return path


def count_jobs(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def shuffled_bytes(plan) -> int:
    metric = plan.metrics().get("shuffleBytesWritten")
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_bytes, children)
    )


def test_ingest_time_round_trips_through_gzip_export(spark, tmp_path):
    records = [{**topic_rows([exec_event()])[0], "msg_time": at(5, 123_456)}]
    result_df = transport.ingest_time_to_store(
        spark, write_tables(tmp_path, {"raw_topic": records})
    )
    assert collect_tuples(result_df, "row_id", "event_ingested") == [
        ("req-1:ResponseStarted", at(5, 123_456))
    ]
    assert result_df.inputFiles() and all(
        file.endswith(".txt.gz") for file in result_df.inputFiles()
    )


def test_gzip_export_matches_plain_export_and_limits_records_per_file(
    spark, pending_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch, "DOCUMENTS_PER_GZIP_FILE", 1)
    main(["export-store", f"--store={pending_store}", f"--target={tmp_path / 'plain'}"])
    main(
        [
            "export-store",
            f"--store={pending_store}",
            f"--target={tmp_path / 'packed'}",
            "--gzip",
        ]
    )
    plain_lines = [
        line
        for part in (tmp_path / "plain").glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    gzip_parts = [
        gzip.decompress(part.read_bytes()).splitlines()
        for part in (tmp_path / "packed").glob("part-*")
    ]
    assert len(plain_lines) == 5 and sorted(
        line for lines in gzip_parts for line in lines
    ) == sorted(plain_lines)
    assert max(map(len, gzip_parts)) == 1


def test_export_merges_pending_writes_once(spark, pending_store, tmp_path):
    def encode() -> None:
        to_export_rows(read_store(spark, pending_store)).select("document").write.text(
            str(tmp_path / "direct")
        )

    def export() -> None:
        batch.export_store(spark, pending_store, str(tmp_path / "export"))

    assert count_jobs(spark, "export", export) == count_jobs(spark, "encode", encode)


@pytest.mark.parametrize("outranked", [0, 5, 60])
def test_merge_drops_stale_rows_without_shuffling_pending_documents(
    spark, tmp_path, outranked
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(spark.range(100).selectExpr("id", "1 AS version", "'' AS text"))
    # Generate a synthetic 2,048-character payload that compresses poorly.
    text_expr = "concat_ws('', transform(sequence(1, 32), n -> sha2(concat(id, '-', n), 256))) AS text"
    table.upsert(
        spark.range(500).selectExpr(
            "id", f"if(id < {outranked}, 0, 2) AS version", text_expr
        )
    )
    with settings(
        spark,
        {
            **LARGE_SCALE_SETTINGS,
            BROADCAST_BYTES_CONF: "1024",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        merged_df = table.read()
        actual = sorted(
            (key, version, len(body))
            for key, version, body in collect_tuples(merged_df)
        )
        assert actual == [
            (key, 1, 0) if key < outranked else (key, 2, 2048) for key in range(500)
        ]
        assert (
            0
            < shuffled_bytes(merged_df._jdf.queryExecution().executedPlan())
            < 500 * 2048 / 3
        )


def test_merge_compares_versions_per_key_only_if_compacted_row_may_be_newer(
    spark, tmp_path
):
    job_counts = {}
    for min_version, expected_text in {
        "2": "new",
        "1": "new",
        "0": "old",
        "NULL": "old",
    }.items():
        table = KeyedTable(spark, str(tmp_path / min_version), ["id"], ["version"])
        table.upsert(spark.range(2).selectExpr("id", "1 AS version", "'old' AS text"))
        table.upsert(
            spark.range(1, 200).selectExpr(
                "id", f"if(id = 1, {min_version}, 2) AS version", "'new' AS text"
            )
        )
        with settings(spark, {**LARGE_SCALE_SETTINGS, BROADCAST_BYTES_CONF: "1024"}):
            job_counts[min_version] = count_jobs(
                spark, f"read-{min_version}", table.read
            )
            actual = dict(collect_tuples(table.read(), "id", "text"))
        assert actual == {
            0: "old",
            1: expected_text,
            **dict.fromkeys(range(2, 200), "new"),
        }
    assert job_counts["2"] == job_counts["1"] < min(job_counts["0"], job_counts["NULL"])


@pytest.mark.parametrize("late_keys", ["b", "ab"])
def test_small_batch_drops_stale_documents_with_broadcast_anti_join(
    spark, tmp_path, late_keys
):
    event_store = EventStore(spark, str(tmp_path / "store"))
    event_store.upsert(
        store(spark, [{"row_id": "a"}], user_name="first"), BatchId("earlier", 0)
    )
    event_store.upsert(
        store(spark, [{"row_id": "a"}], user_name="second"), BatchId("later", 0)
    )
    event_store.table.settle()
    event_store.upsert(
        store(spark, [{"row_id": key} for key in late_keys], user_name="late"),
        BatchId("earlier", 1),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = event_store.read().select(schemas.STORE_COLUMNS)
        anti_joins = [
            line for line in executed_plan(merged_df).splitlines() if "LeftAnti" in line
        ]
        assert collect_tuples(merged_df, "row_id", "user_name") == [
            ("a", "second"),
            ("b", "late"),
        ]
    assert anti_joins and all("BroadcastHashJoin" in line for line in anti_joins)


@pytest.mark.parametrize(("limit", "passes"), [("1000000", 1), ("256", 2), ("0", 1)])
def test_version_comparison_does_not_scan_earlier_loads(spark, tmp_path, limit, passes):
    store_path = str(tmp_path / "store")
    export_path = str(tmp_path / "export")
    EventStore(spark, store_path).import_documents(
        store(spark, [{}] * 2000, user_name="old")
    )
    EventStore(spark, store_path).upsert(
        store(spark, [{}] * 50, user_name="new"), BatchId("load", 0)
    )
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        assert (
            count_rows_read(
                spark, lambda: batch.export_store(spark, store_path, export_path)
            )
            // 2000
            == passes
        )
    user_counts_df = (
        batch.read_export(spark, export_path, "user_name").groupBy("user_name").count()
    )
    assert collect_tuples(user_counts_df) == [("new", 50), ("old", 1950)]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    ("pending", "winners"),
    [
        ([], []),
        ([("a", 2, 0), (None, 3, 0)], ["a", None]),
        ([("a", 1, 0), ("b", 1, 1), (None, 2, None)], ["b", None]),
        ([("a", None, 2), ("b", 2, 0), ("unranked", None, 0)], ["b"]),
    ],
    ids=["empty", "above", "tied", "null"],
)
def test_tied_and_null_tiers_are_resolved_by_all_ordering_columns(
    spark, tmp_path, limits, pending, winners
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["minor"], tier="major")
    compacted = [("a", 1, 1), ("b", 1, 1), ("unranked", None, 1), (None, 1, 1)]
    for values in (compacted, pending):
        rows = [
            {"id": key, "major": major, "minor": minor, "new": values is pending}
            for key, major, minor in values
        ]
        table.upsert(
            make_df(spark, rows, "id string, major int, minor int, new boolean")
        )
    with settings(spark, limits):
        assert collect_tuples(table.read(), "id", "new") == [
            (key, key in winners) for key, _, _ in compacted
        ]
