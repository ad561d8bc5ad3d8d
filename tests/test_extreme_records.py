"""Test that records at the limits of JSON and RFC 3339 never fail a job. All records are synthetic."""

from __future__ import annotations

import json

from auditweir import batch, schemas
from auditweir.operators import documents, field_map, quality
from auditweir.operators.shipping import add_record_timestamp
from auditweir.sources.store import EventStore
from auditweir.streaming import hops
from tests.builders import add_parquet_file, exec_event, make_df, topic, topic_rows
from tests.support import settings, collect_tuples

EXTREME_TIMESTAMPS = [
    "0000-01-01T00:00:00Z",
    "0001-01-01T00:00:00.0Z",
    "1582-10-10T12:00:00.5Z",
    "9999-12-31T23:59:59.999999Z",
]


def event_json_with_member(audit_id: str, member: str) -> str:
    return json.dumps(exec_event(auditID=audit_id))[:-1] + f", {member}}}"


def test_extreme_events_are_stored_and_can_be_overwritten(spark, tmp_path):
    members = {
        "deep": '"user": ' + '{"username":' * 990 + "1" + "}" * 990,
        "deep list": '"@timestamp": 1, "sourceIPs": ' + "[" * 990 + "]" * 990,
        "huge number": '"responseStatus": {"code": 1e999999999}, "verb": ' + "9" * 500,
        "lone surrogate": '"verb": "\\ud800", "@timestamp": 1',
        "many parameters": '"requestURI": "/x?' + "command=%25&" * 50_000 + '"',
        "control characters": '"cluster": "\\u0000\\n/../"',
    }
    events = [
        json.dumps(exec_event(auditID=time, stageTimestamp=time))
        for time in EXTREME_TIMESTAMPS
    ]
    events += [event_json_with_member(name, member) for name, member in members.items()]
    paths = [
        str(tmp_path / name) for name in ("log", "raw", "ecs", "store", "progress")
    ]
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        for log_file in ("first.log", "second.log"):
            numbered_lines = enumerate([*events, "[" * 100_000], start=1)
            rows = [
                {"log_file": log_file, "line_no": line_no, "line_text": text}
                for line_no, text in numbered_lines
            ]
            add_parquet_file(tmp_path / "log", rows, schemas.AUDIT_LOG)
            hops.run_all_hops(spark, *paths)
    stored_df = EventStore(spark, str(tmp_path / "store")).read()
    event_days = dict(
        collect_tuples(stored_df.selectExpr("event_id", "string(event_day)"))
    )
    assert stored_df.count() == len(events)
    assert event_days == {
        time: time[:10] for time in EXTREME_TIMESTAMPS
    } | dict.fromkeys(members, "2026-03-15")
    assert collect_tuples(stored_df.selectExpr("max(size(exec_command))")) == [
        (50_000,)
    ]


def test_hunt_detects_exec_events_exceeding_parser_limits(spark, tmp_path):
    bodies = {
        "deep": "[" * 200_000 + "]" * 200_000,
        "digits": "7" * 1100,
        "key": f'{{"{"k" * 60_000}": 1}}',
    }
    records = topic_rows(
        event_json_with_member(name, f'"requestObject": {body}')
        for name, body in bodies.items()
    )
    raw_path = add_parquet_file(tmp_path / "raw", records, schemas.TOPIC)
    allowlist_path = add_parquet_file(tmp_path / "allowlist", [], schemas.CHANGELOG)
    actual = collect_tuples(
        batch.hunt(spark, raw_path, allowlist_path), "row_id", "command"
    )
    assert actual == [(f"{name}:ResponseStarted", "ls -l /srv") for name in bodies]


def test_add_record_timestamp_writes_one_timestamp_and_preserves_numbers_at_any_line_size(
    spark,
):
    stage_timestamp = '"stageTimestamp":"2026-03-15T22:00:00.5Z"'
    preserved_members = [
        f'"n":{"1234567890" * 5}, "m":1e400',
        '"a":{"@timestamp":1,"b":",\\"@timestamp\\":"}',
    ]
    preserved_members += [
        '"@TIMESTAMP":[1,{}]',
        f'"wide":[{",".join(["{}"] * 500)}]',
        f'"deep":{"[" * 2000}{"]" * 2000}',
    ]
    expected = {}
    for members in preserved_members:
        for line in (
            f'{{"@timestamp":5,{stage_timestamp},{members}}}',
            f'{{{stage_timestamp}, "@timestamp" : {{"a":[1,2]}},{members},"\\u0040ti\\u006Destamp":"x"}} ',
        ):
            expected[line] = (
                f'{{{stage_timestamp},{members},"@timestamp":1773612000.500000}}'
            )
    lines_df = make_df(
        spark, [{"line_text": line} for line in expected], schemas.AUDIT_LOG
    )
    assert (
        dict(collect_tuples(add_record_timestamp(lines_df), "line_text", "msg_value"))
        == expected
    )


def test_deeply_nested_value_types_are_inferred_without_traversal(spark):
    records_df = topic(
        spark, ['{"kind":"Event","deep":[' + '{"n":' * 990 + "1" + "}" * 990 + "]}"]
    )
    profile_df = quality.profile_fields(records_df)
    assert collect_tuples(profile_df, "field_path", "json_type") == [
        ("deep", "array"),
        ("kind", "string"),
    ]
    assert collect_tuples(
        field_map.extract_mapped_values(records_df, {"deep": "out"}),
        "value_type",
        "element_count",
    ) == [("array", 1)]


def test_events_exceeding_parser_limits_are_fully_profiled(spark):
    key = "k" * 60_000
    nested_json = (
        '{"kind":"Event",' + '"n": {' * 1100 + '"end":["s",{"unseen":1}]' + "}" * 1101
    )
    long_key_json = f'{{"kind":"Event","{key}a":-1,"{key}b":"{{","r":{{"old":1}},"\\u0072":{{"":null}}}}'
    profile_df = quality.profile_fields(
        topic(spark, [nested_json, nested_json, long_key_json, {"kind": "Event"}])
    )
    assert set(collect_tuples(profile_df, "field_path", "json_type", "events")) == {
        ("kind", "string", 4),
        *[(".".join("n" * depth), "object", 2) for depth in range(1, 1101)],
        ("n." * 1100 + "end", "array", 2),
        *[
            (f"{key}a", "number", 1),
            (f"{key}b", "string", 1),
            ("r", "object", 1),
            ("r.", "null", 1),
        ],
    }


def test_values_exceeding_parser_limits_are_fully_mapped(spark):
    key = "k" * 60_000
    event_json = f'{{"kind":"Event","n":1,"n":5{"0" * 1100}e-1100,"o":{{"{key}": "a b"}},"l":[{"[" * 1100}{"]" * 1100},","]}}'
    values_df = field_map.extract_mapped_values(
        topic(spark, [event_json]), {"n": "a", f"o.{key}": "b", "l": "c", "l.none": "d"}
    )
    actual = collect_tuples(
        values_df, "ecs_path", "text_value", "number_value", "element_count"
    )
    assert actual == [
        ("a", None, 5, None),
        ("b", "a b", None, None),
        ("c", None, None, 2),
    ]


def test_values_exceeding_parser_limits_are_stored_and_exported_intact(spark, tmp_path):
    members = f'"deep":{"[" * 1100}1{"]" * 1100},"{"k" * 60_000}":{"7" * 1100}'
    raw_path = add_parquet_file(
        tmp_path / "raw",
        topic_rows([event_json_with_member("a", f'"body": {{{members}}}')]),
        schemas.TOPIC,
    )
    mappings = [
        {"source_path": "body", "ecs_path": "x.body"},
        {"source_path": "auditID", "ecs_path": "x.body.id"},
    ]
    field_map_path = add_parquet_file(tmp_path / "fields", mappings, schemas.FIELD_MAP)
    store_path = str(tmp_path / "store")
    hops.replay(
        spark, raw_path, store_path, mapping=hops.Mapping(field_map=field_map_path)
    )
    approved_df = (
        EventStore(spark, store_path)
        .read()
        .drop("approved_exec")
        .selectExpr("*", "true AS approved_exec")
    )
    ((row_id, document),) = collect_tuples(
        documents.to_export_rows(approved_df), "row_id", "document"
    )
    assert row_id == "a:ResponseStarted" and '"approved_exec":true' in document
    assert f'"x":{{"body":{{{members},"id":"a"}}}}' in document


def test_field_profile_handles_deep_nesting_and_ambiguous_keys(spark):
    nested_json = '{"kind":"Event",' + '"n":{' * 20 + '"end":[{"unseen":1}]' + "}" * 21
    ambiguous_events = [
        {"kind": "Event", "a: STRING, b": "x"},
        {"kind": "Event", "a": "x", "b": "x"},
    ]
    profile_df = quality.profile_fields(
        topic(
            spark,
            [nested_json, *ambiguous_events, {"kind": "Event", "A": 1, "a": None}],
        )
    )
    assert set(collect_tuples(profile_df, "field_path", "json_type", "events")) == {
        ("kind", "string", 4),
        *[(".".join("n" * depth), "object", 1) for depth in range(1, 21)],
        ("n." * 20 + "end", "array", 1),
        *[(path, "string", 1) for path in ("a: STRING, b", "a", "b")],
        ("A", "number", 1),
        ("a", "null", 1),
    }
