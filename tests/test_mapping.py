from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from auditweir import batch, schemas
from auditweir.operators import documents, field_map
from auditweir.operators.normalize import normalize, get_rejected_records
from auditweir.operators.shipping import add_record_timestamp
from auditweir.queries import mapping, transport
from auditweir.sources.tables import Tables
from tests.builders import at, exec_event, make_df, topic
from tests.support import assert_same_rows, collect_rows, collect_tuples


def map_to_documents(spark, values, **options) -> list[dict]:
    normalized_df = normalize(topic(spark, values), **options)
    rows = normalized_df.select(
        "msg_offset", documents.to_json_line(normalized_df)
    ).collect()
    return [json.loads(line) for _, line in sorted(rows)]


def test_exec_event_maps_to_complete_ecs_document(spark):
    assert map_to_documents(spark, [exec_event()]) == [
        {
            "@timestamp": "2026-03-15T22:00:00.987Z",
            "event": {
                "id": "req-1",
                "start": "2026-03-15T22:00:00.123456Z",
                "end": "2026-03-15T22:00:00.987654Z",
                "type": ["start"],
                "kind": "event",
                "action": "exec",
                "outcome": "success",
                "dataset": "k8s.audit",
            },
            "user": {"name": "kim", "id": "u-7", "roles": ["team:cart", "everyone"]},
            "source": {"ip": "10.1.2.3"},
            "k8s": {
                "audit": {
                    "stage": "ResponseStarted",
                    "level": "Metadata",
                    "verb": "create",
                    "subresource": "exec",
                    "request_uri": exec_event()["requestURI"],
                    "stage_timestamp_raw": "2026-03-15T22:00:00.987654Z",
                    "row_id": "req-1:ResponseStarted",
                    "exec_command": ["ls", "-l", "/srv"],
                    "authz_decision": "allow",
                }
            },
            "orchestrator": {
                "type": "kubernetes",
                "cluster": {"name": "east"},
                "namespace": "shop",
                "resource": {"type": "pods", "name": "cart-0"},
            },
            "http": {"request": {"method": "create"}, "response": {"status_code": 101}},
            "user_agent": {"original": "kubectl/v1.30.0"},
        }
    ]


def test_missing_null_and_mistyped_sections_map_to_same_document(spark):
    sections = [
        "user",
        "objectRef",
        "responseStatus",
        "annotations",
        "sourceIPs",
        "auditID",
        "stage",
    ]
    events = [
        {"kind": "Event"},
        *[
            {"kind": "Event", **dict.fromkeys(sections, bad_value)}
            for bad_value in (None, 7)
        ],
    ]
    minimal_doc, *invalid_docs = map_to_documents(spark, events)
    assert invalid_docs == [minimal_doc, minimal_doc]
    assert minimal_doc["k8s"]["audit"]["row_id"] == "None:None"
    assert minimal_doc["k8s"]["audit"]["exec_command"] == []
    assert minimal_doc["user"] == {"name": None, "id": None, "roles": []}
    assert (minimal_doc["event"]["outcome"], minimal_doc["event"]["type"]) == (
        "unknown",
        ["end"],
    )


def test_stages_share_event_id_but_have_distinct_row_ids(spark):
    started, complete = map_to_documents(
        spark, [exec_event(), exec_event(stage="ResponseComplete")]
    )
    assert started["event"]["id"] == complete["event"]["id"]
    assert started["k8s"]["audit"]["row_id"] != complete["k8s"]["audit"]["row_id"]


def test_outcome_and_action(spark):
    events = [
        exec_event(responseStatus={"code": code}, objectRef={"subresource": ""})
        for code in (399, 400, "200")
    ]
    actual = [
        (document["event"]["outcome"], document["event"]["action"])
        for document in map_to_documents(spark, events)
    ]
    assert actual == [
        ("success", "create"),
        ("failure", "create"),
        ("unknown", "create"),
    ]


def test_options_change_only_their_target_fields(spark):
    events = [exec_event(cluster=...), exec_event()]
    expected = map_to_documents(spark, events)
    actual = map_to_documents(spark, events, default_cluster="lab", ingested=True)
    expected[0]["orchestrator"]["cluster"]["name"] = "lab"
    expected[0]["event"]["ingested"] = "2026-03-15T22:00:00.000000Z"
    expected[1]["event"]["ingested"] = "2026-03-15T22:01:00.000000Z"
    assert actual == expected


def test_nested_documents_have_eight_sections(spark):
    nested_df = documents.nest_documents(
        normalize(topic(spark, [exec_event()])), "msg_offset"
    )
    sections = [
        "@timestamp",
        "event",
        "user",
        "source",
        "k8s",
        "orchestrator",
        "http",
        "user_agent",
    ]
    assert nested_df.columns == ["msg_offset", *sections]
    assert collect_tuples(
        nested_df, "k8s.audit.row_id", "http.response.status_code"
    ) == [("req-1:ResponseStarted", 101)]


def test_every_record_is_either_mapped_or_rejected(spark):
    # Synthetic records, some intentionally corrupted.
    reasons = {
        None: "empty",
        " \t\r\n": "empty",
        '{"kind":"Event"': "malformed",
        '{"kind":"Event"} x': "malformed",
        "{'kind':'Event'}": "malformed",
        "null": "not_object",
        '[{"kind":"Event"}]': "not_object",
        '{"kind":"event"}': "wrong_kind",
        '{"kind":["Event"]}': "wrong_kind",
        '{"kind":"EventList","items":[{"kind":"Event"}]}': "wrong_kind",
    }
    raw_df = topic(spark, [*reasons, ' {"kind":"Pod","kind":"Event"} '])
    assert (
        dict(collect_tuples(get_rejected_records(raw_df), "msg_value", "reason"))
        == reasons
    )
    assert collect_tuples(normalize(raw_df), "msg_offset") == [(len(reasons),)]


def test_add_record_timestamp_preserves_other_content(spark):
    json_prefix = '{"stageTimestamp":"2026-03-15T22:00:00.0000019Z", "n":1.50,"é":null'
    expected = {
        f" {json_prefix} }}\r": f' {json_prefix} ,"@timestamp":1773612000.000001}}',
        '{"stageTimestamp":"unset"}': '{"stageTimestamp":"unset"}',
        json_prefix: json_prefix,
        "": "",
    }
    timestamped_line = f'{json_prefix},"@timestamp":5}}'
    lines_df = make_df(
        spark,
        [{"line_text": text} for text in [*expected, timestamped_line]],
        schemas.AUDIT_LOG,
    )
    published = dict(
        collect_tuples(add_record_timestamp(lines_df), "line_text", "msg_value")
    )
    assert published[timestamped_line].count("@timestamp") == 1
    assert json.loads(published.pop(timestamped_line)) == {
        **json.loads(timestamped_line),
        "@timestamp": at(0, 1).timestamp(),
    }
    assert published == expected


def test_published_lines_keep_every_original_field(spark, crowded_dir, crowded_tables):
    originals = {
        (line["log_file"], line["line_no"]): line["line_text"]
        for line in crowded_tables["audit_log"]
    }
    published = collect_tuples(transport.publish_raw(spark, crowded_dir))
    assert sorted(row[:2] for row in published) == sorted(originals)
    for log_file, line_no, value in published:
        if value != (original := originals[log_file, line_no]):
            event = json.loads(original)
            epoch_seconds = datetime.fromisoformat(event["stageTimestamp"]).timestamp()
            assert json.loads(value) == {**event, "@timestamp": epoch_seconds}


def test_published_documents_round_trip(spark, crowded_dir):
    published_df = transport.publish_ecs(spark, crowded_dir)
    columns = [*schemas.POSITION_COLUMNS, *schemas.DOCUMENT_FIELDS]
    assert published_df.filter("msg_key IS NOT NULL").isEmpty()
    assert_same_rows(
        documents.topic_documents(published_df, *schemas.DOCUMENT_FIELDS).select(
            columns
        ),
        normalize(Tables(spark, crowded_dir).raw_topic).select(columns),
    )


def test_store_export_round_trips(spark, crowded_dir, tmp_path):
    tables = Tables(spark, crowded_dir)
    batch.export_store(spark, tables.path("event_store"), str(tmp_path / "export"))
    lines = [
        line
        for part in Path(tmp_path / "export").glob("part-*")
        for line in part.read_text().split("\n")[:-1]
    ]
    parsed_df = documents.topic_documents(
        topic(spark, lines), *schemas.DOCUMENT_FIELDS, "approved_exec"
    )
    truncate_expr = "timestamp_millis(unix_millis(event_time)) AS event_time"
    expected_df = tables.event_store.selectExpr(
        *[truncate_expr if c == "event_time" else c for c in schemas.STORE_COLUMNS]
    )
    assert_same_rows(
        documents.to_store_rows(parsed_df).select(schemas.STORE_COLUMNS), expected_df
    )


def test_exported_documents_distinguish_null_from_missing_fields(spark, crowded_dir):
    def count_leaves(value: object) -> int:
        return sum(map(count_leaves, value.values())) if isinstance(value, dict) else 1

    exported = collect_rows(mapping.serialize_ecs(spark, crowded_dir))
    assert {row["leaf_count"] for row in exported} == {30, 31}
    for row in exported:
        document = json.loads(row["document"])
        assert count_leaves(document) == row["leaf_count"]
        assert document["k8s"]["audit"].get("approved_exec", "absent") is not None


def test_field_map_builds_nested_documents(spark):
    path_mapping = {
        "impersonated": "user.name",
        "user.username": "user.name",
        "responseStatus.code": "http.response.code",
    }
    raw_df = topic(
        spark,
        [
            exec_event(impersonated=None),
            exec_event(impersonated="root", responseStatus=...),
            "{}",
        ],
    )
    mapped_df = field_map.build_mapped_documents(raw_df, path_mapping).selectExpr(
        "msg_offset", "to_json(document) AS text"
    )
    assert [json.loads(text) for _, text in collect_tuples(mapped_df)] == [
        {"user": {"name": "kim"}, "http": {"response": {"code": 101}}},
        {"user": {"name": "root"}, "http": {"response": {}}},
    ]


def test_empty_field_map_extracts_no_values(spark):
    assert field_map.extract_mapped_values(topic(spark, [exec_event()]), {}).isEmpty()


def test_field_map_rejects_path_used_as_both_value_and_object(spark):
    with pytest.raises(ValueError, match="both as a value and as an object"):
        field_map.build_mapped_documents(
            topic(spark, []), {"verb": "event", "stage": "event.stage"}
        )
