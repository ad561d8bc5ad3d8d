"""Test that the policy, ingest time and field map options propagate to every hop, the store and its export."""

from __future__ import annotations

import copy
import json

from auditweir import batch, schemas
from auditweir.operators.approval import Policy
from auditweir.operators.documents import to_export_rows
from auditweir.queries import transport
from auditweir.sources.store import EventStore
from auditweir.sources.tables import Tables
from auditweir.streaming import approvals, hops
from tests.builders import (
    GRANT_PAYLOAD,
    add_parquet_file,
    at,
    changelog_rows,
    exec_event,
    store,
    topic_rows,
    write_tables,
)
from tests.support import collect_rows, collect_tuples


def read_exported_documents(spark, path) -> dict[str, dict]:
    rows = collect_tuples(
        to_export_rows(EventStore(spark, str(path)).read()), "row_id", "document"
    )
    return {row_id: json.loads(line) for row_id, line in rows}


def field_map_rows(mapping: dict[str, str | None]) -> list[dict]:
    return [
        {"source_path": source, "ecs_path": target}
        for source, target in mapping.items()
    ]


def apply_reference_field_map(
    document: dict, event: dict, mapping: dict[str, str | None]
) -> tuple[dict, str]:
    mapped_paths = set()
    for target, source in sorted(
        (target, source) for source, target in mapping.items() if target is not None
    ):
        value = event
        for key in source.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if value is not None:
            *parent_keys, leaf_key = target.split(".")
            node = document
            for key in parent_keys:
                node[key] = node[key] if isinstance(node.get(key), dict) else {}
                node = node[key]
            node[leaf_key] = copy.deepcopy(value)
            mapped_paths.add(target)
    return document, ",".join(sorted(mapped_paths))


def leaves(value: object) -> int:
    return sum(map(leaves, value.values())) if isinstance(value, dict) else 1


def test_user_policy_applies_to_backfill_hunt_and_streaming(spark, tmp_path):
    allowlist_path = add_parquet_file(
        tmp_path / "allowlist",
        changelog_rows([("shop:kim", GRANT_PAYLOAD)]),
        schemas.CHANGELOG,
    )
    events = [
        exec_event(auditID=name, user={"username": name}) for name in ("kim", "lee")
    ]
    raw_path = add_parquet_file(tmp_path / "raw", topic_rows(events), schemas.TOPIC)
    store_path = str(tmp_path / "store")
    assert collect_tuples(
        batch.hunt(spark, raw_path, allowlist_path, policy=Policy.USER), "user_name"
    ) == [("lee",)]

    callers = [{"user_name": "kim"}, {"user_name": "lee"}]
    unstamped_df = store(
        spark, callers, subresource="exec", namespace_name="shop", event_start=at(1)
    )
    EventStore(spark, store_path).import_documents(unstamped_df)
    batch.backfill_stamps(spark, store_path, allowlist_path, Policy.USER)
    stream_paths = (
        raw_path,
        allowlist_path,
        str(tmp_path / "target"),
        str(tmp_path / "progress"),
    )
    for stamped_df in (
        EventStore(spark, store_path).read(),
        approvals.stamp_as_arrived(spark, *stream_paths, policy=Policy.USER),
    ):
        assert collect_tuples(stamped_df, "user_name", "approved_exec") == [
            ("kim", True),
            ("lee", False),
        ]


def test_replay_adds_ingest_time_column_to_existing_store(spark, tmp_path):
    store_path = str(tmp_path / "store")
    EventStore(spark, store_path).import_documents(
        store(spark, [{"event_time": at(0)}])
    )
    before_replay = read_exported_documents(spark, store_path)
    raw_path = add_parquet_file(
        tmp_path / "raw",
        [{**topic_rows([exec_event()])[0], "msg_time": at(5, 123_456)}],
        schemas.TOPIC,
    )
    hops.replay(spark, raw_path, store_path, mapping=hops.Mapping(ingested=True))
    after_replay = read_exported_documents(spark, store_path)
    batch.settle_store(spark, store_path)
    assert read_exported_documents(spark, store_path) == after_replay
    assert (
        after_replay.pop("req-1:ResponseStarted")["event"]["ingested"]
        == "2026-03-15T22:05:00.123456Z"
    )
    assert after_replay == before_replay


def test_field_map_matches_reference_even_when_row_id_is_overwritten(spark, tmp_path):
    mapping = {
        "body": "labels",
        "verb": "labels.n.deep",
        "body.list": "labels.more",
        "level": "k8s",
        "stage": "k8s.audit.row_id",
        "responseStatus.code": "event.code",
        "userAgent": "event.code",
        "body.flag": "user.name",
        "body.list.0": "never",
        "body.nothing": "event.id",
        "cluster": None,
    }
    body = {
        "n": 1.5,
        "nothing": None,
        "flag": False,
        "empty": {},
        "list": [{"a": ":{"}, [1]],
        'odd":': "]",
    }
    omitted_fields = dict.fromkeys(
        ["verb", "level", "stage", "userAgent", "responseStatus"], ...
    )
    events = [
        exec_event(auditID="a", body=body),
        exec_event(auditID="b", userAgent=None),
        exec_event(**omitted_fields),
    ]
    tables = {
        "raw_topic": topic_rows([exec_event(auditID="a"), *events, "[]"]),
        "field_map": field_map_rows(mapping),
    }
    tables_dir = write_tables(tmp_path, tables)
    base_documents = [
        json.loads(row["msg_value"])
        for row in collect_rows(transport.publish_ecs(spark, tables_dir))
    ]
    rows = collect_rows(transport.rebuild_store_by_field_map(spark, tables_dir))
    assert [row["row_id"] for row in rows] == [
        "a:ResponseStarted",
        "b:ResponseStarted",
        "req-1:None",
    ]
    for row, base_document, event in zip(rows, base_documents[1:], events, strict=True):
        document, paths = apply_reference_field_map(base_document, event, mapping)
        assert json.loads(row["document"]) == document
        assert (row["leaf_count"], row["mapped_paths"]) == (leaves(document), paths)


def test_rebuilt_sample_store_matches_reference(spark, data_dir):
    tables = Tables(spark, data_dir)
    mapping = dict(collect_tuples(tables.field_map))
    raw_payloads = {
        row[:3]: row[3]
        for row in collect_tuples(
            tables.raw_topic, *schemas.WRITE_ORDER_COLUMNS, "msg_value"
        )
    }
    expected = {}
    for row in sorted(
        collect_tuples(
            transport.publish_ecs(spark, data_dir),
            *schemas.WRITE_ORDER_COLUMNS,
            "msg_value",
        )
    ):
        base_document = json.loads(row[3])
        row_id = base_document["k8s"]["audit"]["row_id"]
        document, paths = apply_reference_field_map(
            base_document, json.loads(raw_payloads[row[:3]]), mapping
        )
        expected[row_id] = [document, leaves(document), paths]
    rebuilt = collect_tuples(transport.rebuild_store_by_field_map(spark, data_dir))
    assert {
        row_id: [json.loads(document), *rest] for row_id, document, *rest in rebuilt
    } == expected


def test_replay_with_new_field_map_drops_previously_mapped_fields(spark, tmp_path):
    raw_path = add_parquet_file(
        tmp_path / "raw", topic_rows([exec_event(), "5"]), schemas.TOPIC
    )
    store_path = str(tmp_path / "store")
    for name in ("old", "new"):
        field_map_path = add_parquet_file(
            tmp_path / name,
            field_map_rows({"verb": f"labels.{name}"}),
            schemas.FIELD_MAP,
        )
        hops.replay(
            spark, raw_path, store_path, mapping=hops.Mapping(field_map=field_map_path)
        )
    batch.backfill_stamps(
        spark,
        store_path,
        add_parquet_file(tmp_path / "allowlist", [], schemas.CHANGELOG),
    )
    (document,) = read_exported_documents(spark, store_path).values()
    assert (
        document["labels"] == {"new": "create"}
        and document["k8s"]["audit"]["approved_exec"] is False
    )
