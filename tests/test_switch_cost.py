"""Tests that a policy switch avoids redundant input scans and evaluates edge-case rows consistently."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from auditweir import schemas
from auditweir.operators.allowlist import changes
from auditweir.operators.approval import Policy, restamp
from auditweir.queries import transport
from auditweir.sources.keyed_table import BatchId
from auditweir.sources.store import EventStore
from auditweir.sources.topics import read_topic
from auditweir.streaming.mapping import Mapper, Mapping
from tests.builders import (
    GRANT_PAYLOAD,
    add_parquet_file,
    at,
    make_changelog_df,
    changelog_rows,
    exec_event,
    store,
    topic_rows,
    write_tables,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    count_rows_read,
    settings,
    collect_tuples,
)

# The users and the malformed grant are synthetic test data.
ALLOWLIST_HISTORY = [
    ("shop:kim", GRANT_PAYLOAD),
    ("shop:lee", GRANT_PAYLOAD),
    ("shop:lee", None),
    ("shop:max", "{"),
    ("shop:noa", GRANT_PAYLOAD),
]


def test_arrival_time_enrichment_scans_batch_once_for_approval_and_once_for_mapping(
    spark, tmp_path
):
    allowlist_path = add_parquet_file(
        tmp_path / "allowlist", changelog_rows(ALLOWLIST_HISTORY), schemas.CHANGELOG
    )
    events = [
        exec_event(),
        exec_event(user={"username": "max"}),
        *[exec_event(objectRef=...)] * 998,
    ]
    records_df = read_topic(
        spark, add_parquet_file(tmp_path / "raw", topic_rows(events), schemas.TOPIC)
    )
    mapper = Mapper(spark, Mapping(allowlist_path, Policy.USER, as_arrived=True))
    approval_flags = {}
    rows_read = count_rows_read(
        spark,
        lambda: approval_flags.update(
            collect_tuples(mapper.leaves(records_df), "msg_offset", "approved_exec")
        ),
    )
    assert approval_flags == {0: True, 1: False, **dict.fromkeys(range(2, 1000))}
    assert rows_read // len(events) == 2


def test_restamp_evaluates_duplicate_ids_together_and_skips_null_ids(spark):
    callers = [
        ("a", "kim"),
        ("a", "max"),
        ("b", "max"),
        ("b", "max"),
        ("c", None),
        ("d", "lee"),
        (None, "kim"),
    ]
    rows = [{"row_id": row_id, "user_name": name} for row_id, name in callers]
    stored_df = store(
        spark,
        rows,
        subresource="exec",
        namespace_name="shop",
        event_start=at(3),
        approved_exec=True,
    )
    result_df = restamp(
        stored_df,
        changes(make_changelog_df(spark, ALLOWLIST_HISTORY)),
        Policy.USER,
        col("event_start"),
    )
    assert collect_tuples(result_df, "row_id", "approved_exec") == [
        (row_id, row_id == "a") for row_id in "aabbcd"
    ]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_policy_switch_assigns_status_to_every_exec_with_id(spark, tmp_path, limits):
    defaults = {
        "subresource": "exec",
        "namespace_name": "shop",
        "user_name": "kim",
        "event_start": at(3),
    }
    stored_rows = [
        {"row_id": "copied"},
        {"row_id": "copied"},
        {"row_id": "early", "user_name": "noa"},
        {"row_id": "gone:ResponseStarted"},
        {"row_id": "nameless", "user_name": None},
        {"row_id": "req-1:ResponseStarted", "subresource": None},
        {"row_id": "revoked", "user_name": "lee"},
        {"row_id": "timeless", "event_start": None},
        {"row_id": None},
    ]
    events = [
        exec_event(),
        exec_event(auditID="new", user=...),
        exec_event(auditID="gone", objectRef=...),
        None,
        "",
    ]
    tables = {
        "event_store": [{**defaults, **row} for row in stored_rows],
        "raw_topic": topic_rows(events),
        "user_allowlist_topic": changelog_rows(ALLOWLIST_HISTORY),
    }
    with settings(spark, limits):
        result_df = transport.switch_approval_policy(
            spark, write_tables(tmp_path, tables)
        )
        assert collect_tuples(
            result_df, "row_id", "origin", "status", "approved_exec", "approved_now"
        ) == [
            ("copied", "kept", "approved", True, True),
            ("early", "kept", "never_granted", False, True),
            ("nameless", "kept", "never_granted", False, False),
            ("new:ResponseStarted", "inserted", "never_granted", False, False),
            ("req-1:ResponseStarted", "overwritten", "approved", True, True),
            ("revoked", "kept", "revoked", False, False),
            ("timeless", "kept", "never_granted", False, True),
        ]


def test_imported_documents_are_scanned_once_when_merging_approval_updates(
    spark, tmp_path
):
    event_store = EventStore(spark, str(tmp_path))
    approval_flags = []
    event_store.import_documents(
        store(spark, [{"subresource": "exec"}] * 10 + [{}] * 1990)
    )
    event_store.amend(
        lambda df: df.filter("subresource = 'exec'").withColumn(
            "approved_exec", lit(True)
        )
    )
    assert (
        count_rows_read(
            spark,
            lambda: approval_flags.extend(
                collect_tuples(event_store.read(), "approved_exec")
            ),
        )
        // 2000
        == 1
    )
    assert approval_flags == [(None,)] * 1990 + [(True,)] * 10


@pytest.mark.parametrize("settle", [False, True])
def test_amended_documents_preserve_load_precedence(spark, tmp_path, settle):
    event_store = EventStore(spark, str(tmp_path))
    event_store.import_documents(store(spark, [{"row_id": key} for key in "abc"]))
    event_store.upsert(store(spark, []), BatchId("earlier", 0))
    event_store.upsert(store(spark, [{"row_id": "c"}]), BatchId("later", 0))
    for name in ("once", "twice"):
        event_store.amend(lambda df, name=name: df.withColumn("user_name", lit(name)))
        if settle:
            event_store.table.settle()
    event_store.upsert(
        store(spark, [{"row_id": key} for key in "bc"], user_name="late"),
        BatchId("earlier", 1),
    )
    assert collect_tuples(event_store.read(), "row_id", "user_name") == [
        ("a", "twice"),
        ("b", "late"),
        ("c", "twice"),
    ]


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_read_prunes_columns_when_merging_pending_writes(spark, tmp_path, limits):
    event_store = EventStore(spark, str(tmp_path))
    columns = ["user_name", "approved_exec"]
    event_store.upsert(
        store(spark, [{"row_id": "a"}], user_name="first"), BatchId("earlier", 0)
    )
    event_store.upsert(
        store(spark, [{"row_id": "a"}], user_name="second"), BatchId("later", 0)
    )
    event_store.table.settle()
    late_df = store(
        spark, [{"row_id": key} for key in "abc"], user_name="late", approved_exec=True
    )
    event_store.upsert(late_df, BatchId("earlier", 1))
    event_store.upsert(store(spark, [{"row_id": "c"}] * 2), BatchId("later", 1))
    with settings(spark, limits):
        projected_df = event_store.read(*columns)
        assert (
            "request_uri"
            not in projected_df._jdf.queryExecution().optimizedPlan().toString()
        )
        assert collect_tuples(projected_df) == [
            ("late", True),
            ("second", None),
            (None, None),
        ]
        assert_same_rows(projected_df, event_store.read().select(*columns))
