from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, timestamp_seconds

from auditweir import batch, schemas
from auditweir.sources.appends import append_idempotent, write_atomic
from auditweir.sources.audit_log import read_audit_log
from auditweir.sources.keyed_table import COMPACT_AFTER_CONF, BatchId, KeyedTable
from auditweir.sources.topics import from_kafka, read_topic, to_kafka
from tests.builders import add_parquet_file, at, make_df, topic_rows
from tests.support import assert_same_rows, settings, collect_tuples

ROWS = "key string, version long, day date, note long"


def rows(spark, *values):
    return make_df(
        spark,
        [
            dict(zip(("key", "version", "day", "note"), row, strict=True))
            for row in values
        ],
        ROWS,
    )


@pytest.mark.parametrize(
    ("order", "day"),
    [((), None), (("version",), None), ((), "day"), (("version",), "day")],
)
def test_keyed_table_upserts_match_dict_model(spark, tmp_path, order, day):
    rng, expected = random.Random(0), {}
    for step in range(6):
        updates = [
            {
                "key": key,
                "version": rng.randrange(3),
                "day": rng.choice([None, date(2026, 3, 1), date(2026, 3, 2)]),
                "note": step,
                "_deleted": not order and rng.random() < 0.25,
            }
            for key in rng.sample([None, *"abcdefgh"], 5)
        ]
        with settings(spark, {COMPACT_AFTER_CONF: "3"}):
            table = KeyedTable(spark, str(tmp_path), ["key"], order, day)
        table.upsert(make_df(spark, updates, f"{ROWS}, _deleted boolean"))
        for row in updates:
            if not order or row["version"] >= expected.get(row["key"], row)["version"]:
                expected[row["key"]] = row
        assert_same_rows(
            table.read(),
            make_df(
                spark, [row for row in expected.values() if not row["_deleted"]], ROWS
            ),
        )


def test_compaction_rewrites_only_affected_partitions_and_keeps_old_files(
    spark, tmp_path
):
    day1, day2, day3 = (date(2026, 3, day) for day in (1, 2, 3))
    table = KeyedTable(spark, str(tmp_path), ["key"], day="day")
    table.upsert(rows(spark, ("stays", 0, day1, 0), ("moves", 0, day2, 0)))
    snapshot_df = table.read()
    table.upsert(rows(spark, ("moves", 0, day3, 1)))
    table.settle()
    assert collect_tuples(table.read(), "key", "day") == [
        ("moves", day3),
        ("stays", day1),
    ]
    assert collect_tuples(snapshot_df, "key", "day") == [
        ("moves", day2),
        ("stays", day1),
    ]
    reused_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in reused_files] == [f"day={day1}"]
    assert {Path(path).parent.name[:6] for path in table.unused_folders()} == {
        "write=",
        "pendin",
    }


def test_inserts_rewrite_partition_only_when_directory_count_exceeds_threshold(
    spark, tmp_path
):
    with settings(spark, {COMPACT_AFTER_CONF: "3"}):
        table = KeyedTable(spark, str(tmp_path), ["key"], day="day")
    dir_counts = []
    for key in "abcd":
        table.upsert(rows(spark, (key, 0, date(2026, 3, 1), 0)))
        table.settle()
        dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 3, 1]
    assert table.read().count() == 4


def test_small_upserts_are_compacted_without_reading_base_files(
    spark, tmp_path, monkeypatch
):
    with settings(spark, {COMPACT_AFTER_CONF: "3"}):
        table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(200_000).withColumn("note", lit(0)))
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "_settled", lambda *_: pytest.fail("the settled rows were read")
        )
        for note in range(1, 8):
            table.upsert(
                spark.range(note % 2, 2, numPartitions=1).withColumn("note", lit(note))
            )
    assert collect_tuples(table.read().filter("note > 0")) == [(0, 6), (1, 7)]
    assert (
        len(
            {
                Path(file).parent
                for file in table.read().inputFiles()
                if "/pending/" in file
            }
        )
        <= 3
    )


def test_single_row_update_rewrites_one_file_not_whole_partition(spark, tmp_path):
    initial_df = spark.range(400, numPartitions=4).selectExpr(
        "id", "date'2026-03-01' + int(id % 2) AS day", "0 AS note"
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], day="day")
    table.upsert(initial_df)
    for updated_id in (0, 200):
        files_before = set(table.read().inputFiles())
        table.upsert(
            initial_df.filter(col("id") == updated_id).withColumn("note", lit(1))
        )
        table.settle()
        (replaced_file,) = files_before - set(table.read().inputFiles())
        assert replaced_file.removeprefix("file://") in table.unused_folders()
    assert_same_rows(
        table.read(), initial_df.withColumn("note", expr("int(id IN (0, 200))"))
    )
    assert not any(
        unused_path in file
        for unused_path in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_failed_write_leaves_every_sink_unchanged(spark, tmp_path):
    valid_df = rows(spark, ("a", 0, None, 0))
    materialized_df = write_atomic(valid_df, str(tmp_path / "whole"))
    failing_df = materialized_df.withColumn(
        "note", raise_error("made-up failure").cast("long")
    )
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["key"])
    table.upsert(valid_df, BatchId("stream", 0))
    append_idempotent(valid_df, str(tmp_path / "appended"), "first")
    for write in (
        lambda: table.upsert(failing_df, BatchId("stream", 1)),
        lambda: append_idempotent(failing_df, str(tmp_path / "appended"), "second"),
        lambda: write_atomic(failing_df, str(tmp_path / "never")),
    ):
        with pytest.raises(PySparkException, match="made-up failure"):
            write()
    assert_same_rows(table.read(), valid_df)
    assert table.has_applied(BatchId("stream", 0)) and not table.has_applied(
        BatchId("stream", 1)
    )
    assert_same_rows(read_topic(spark, str(tmp_path / "appended"), ROWS), valid_df)
    assert not (tmp_path / "never").exists()


def test_append_is_idempotent_per_label(spark, tmp_path):
    df = rows(spark, ("a", 0, None, 0))
    assert [
        append_idempotent(df, str(tmp_path), label) for label in ("x", "x", "y")
    ] == [1, 0, 1]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_rotated_text_logs_are_read_with_line_numbers(spark, tmp_path):
    (tmp_path / "host-a").mkdir()
    (tmp_path / "host-a" / "audit-1.log").write_bytes(b"one\r\n\nthree\n")
    (tmp_path / "audit-2.log").write_bytes(b"no line break")
    (tmp_path / "audit-3.log").write_bytes(b"")
    log_rows = collect_tuples(read_audit_log(spark, str(tmp_path), "text"))
    lines = [(Path(file).name, line_no, text) for file, line_no, text in log_rows]
    assert sorted(lines) == [
        ("audit-1.log", 1, "one"),
        ("audit-1.log", 2, ""),
        ("audit-1.log", 3, "three"),
        ("audit-2.log", 1, "no line break"),
    ]


def test_text_log_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [
        f"line {line_no} " + "é" * (5000 if line_no == 77 else line_no % 40)
        for line_no in range(1, 601)
    ]
    (tmp_path / "audit-1.log").write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        log_df = read_audit_log(spark, str(tmp_path), "text")
    assert sorted(collect_tuples(log_df, "line_no", "line_text")) == list(
        enumerate(lines, 1)
    )
    assert len(log_df.inputFiles()) > 10


def test_records_round_trip_through_kafka_schema(spark):
    traced_record, tombstone = topic_rows(['{"é": 1}', None])
    records = [
        {**traced_record, "log_file": "a.log", "line_no": 7},
        {**tombstone, "msg_key": "k"},
    ]
    records_df = make_df(spark, records, schemas.TRACED_TOPIC)
    offset = col("value").isNull().cast("long")
    kafka_df = to_kafka(records_df).select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        "headers",
        lit("test").alias("topic"),
        lit(0).alias("partition"),
        offset.alias("offset"),
        timestamp_seconds(offset * 60 + int(at(0).timestamp())).alias("timestamp"),
    )
    assert_same_rows(from_kafka(kafka_df, schemas.TRACED_TOPIC), records_df)


def test_kafka_uri_requires_topic(spark):
    with pytest.raises(ValueError, match="host:port/topic"):
        read_topic(spark, "kafka://broker.invalid:9092")


def test_expire_retains_record_at_cutoff_and_is_idempotent(spark, tmp_path):
    source_path = add_parquet_file(
        tmp_path / "raw", topic_rows(["old", "é", None]), schemas.TOPIC
    )
    now = at(7 * 24 * 60 + 1)
    assert collect_tuples(
        batch.expire(spark, source_path, str(tmp_path / "once"), now)
    ) == [(0, 1, 2, 2, 1, at(1))]
    assert_same_rows(
        read_topic(spark, str(tmp_path / "once")),
        read_topic(spark, source_path).filter("msg_offset > 0"),
    )
    rerun_df = batch.expire(spark, str(tmp_path / "once"), str(tmp_path / "twice"), now)
    assert collect_tuples(rerun_df, "expired_records") == [(0,)]


def test_file_expires_only_when_all_its_records_expire(spark, tmp_path):
    for first_offset in (0, 2, 4):
        add_parquet_file(
            tmp_path, topic_rows(["one", "two"], first_offset), schemas.TOPIC
        )
    expired_df = batch.expired_files(spark, str(tmp_path), now=at(7 * 24 * 60 + 3))
    oldest_file = min(tmp_path.iterdir())
    assert [(Path(file).name, count) for file, count in collect_tuples(expired_df)] == [
        (oldest_file.name, 2)
    ]
