"""Builders for test input. All names, addresses, credentials and malformed lines here are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditweir import schemas

START_TIME = datetime(2026, 3, 15, 22, tzinfo=timezone.utc)
GRANT_PAYLOAD = '{"approved_by": "robin", "reason": "on call"}'

TABLE_SCHEMAS = {
    "audit_log": schemas.AUDIT_LOG,
    "raw_topic": schemas.TOPIC,
    "ecs_topic": schemas.TOPIC,
    "event_store": schemas.EVENT_STORE,
    "allowlist_topic": schemas.CHANGELOG,
    "user_allowlist_topic": schemas.CHANGELOG,
    "hop_samples": schemas.HOP_SAMPLES,
    "exec_reviews": schemas.EXEC_REVIEWS,
    "field_map": schemas.FIELD_MAP,
    "detection_rules": schemas.DETECTION_RULES,
}


def at(minutes: float, microseconds: int = 0) -> datetime:
    return START_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def exec_event(**changes: object) -> dict:
    """Build the audit event for the start of a pod exec. `changes` overrides fields; a value of `...` removes the field."""
    event = {
        "kind": "Event",
        "level": "Metadata",
        "auditID": "req-1",
        "stage": "ResponseStarted",
        "requestURI": "/api/v1/namespaces/shop/pods/cart-0/exec?command=ls&command=-l&command=%2Fsrv&tty=true",
        "verb": "create",
        "user": {"username": "kim", "uid": "u-7", "groups": ["team:cart", "everyone"]},
        "sourceIPs": ["10.1.2.3", "10.9.9.9"],
        "userAgent": "kubectl/v1.30.0",
        "objectRef": {
            "resource": "pods",
            "namespace": "shop",
            "name": "cart-0",
            "subresource": "exec",
        },
        "responseStatus": {"code": 101},
        "requestReceivedTimestamp": "2026-03-15T22:00:00.123456Z",
        "stageTimestamp": "2026-03-15T22:00:00.987654Z",
        "annotations": {"authorization.k8s.io/decision": "allow"},
        "cluster": "east",
    }
    return {
        key: value for key, value in {**event, **changes}.items() if value is not ...
    }


def topic_rows(values: Iterable[object], first_offset: int = 0) -> list[dict]:
    """Build topic records one minute apart. Dicts are serialized as JSON; strings and None are used as is."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_time": at(offset),
            "topic": "test",
            "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]


def changelog_rows(
    changes: Iterable[tuple[str, str | None]], first_offset: int = 0
) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "msg_time": at(offset),
            "msg_key": key,
            "msg_value": value,
        }
        for offset, (key, value) in enumerate(changes, first_offset)
    ]


def make_arrow_table(rows: Sequence[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def topic(spark: SparkSession, values: Iterable[object]) -> DataFrame:
    return make_df(spark, topic_rows(values), schemas.TOPIC)


def make_changelog_df(
    spark: SparkSession, changes: Iterable[tuple[str, str | None]]
) -> DataFrame:
    return make_df(spark, changelog_rows(changes), schemas.CHANGELOG)


def store(
    spark: SparkSession, rows: Iterable[dict], **common_fields: object
) -> DataFrame:
    """Create an event store DataFrame. By default, each row is a distinct request that completed successfully."""
    defaults = {"stage": "ResponseComplete", "outcome": "success", **common_fields}
    rows_with_ids = [
        {"row_id": f"r{i:05d}", "event_id": f"e{i:05d}", **defaults, **row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, rows_with_ids, schemas.EVENT_STORE)


def add_parquet_file(directory: str | Path, rows: Sequence[dict], schema: str) -> str:
    """Atomically add one Parquet file to a directory, as a producer would. Return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), directory / ".arriving")
    (directory / ".arriving").rename(
        directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )
    return str(directory)


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to `directory` and return its path. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        add_parquet_file(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)
