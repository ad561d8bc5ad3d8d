"""Helpers for comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from auditweir.plans.hot_keys import HOT_KEY_ROWS_CONF
from auditweir.plans.joins import BROADCAST_BYTES_CONF
from auditweir.queries.expected_sql import expected_sql

# Force the large-scale code paths on small input by disabling broadcasts and lowering the hot-key threshold.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run `work` concurrently for the `name` parameter of each selected test that uses the requesting fixture.

    On small input, planning and waiting dominate a job's runtime, so concurrency saves most of that time.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(work, name) for name in names}
        pool.shutdown(cancel_futures=True)


def run_expected_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(expected_sql(query_name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, sorted by their non-float values, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value in row.values() if not isinstance(value, float)
        ],
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert list(row) == list(expected_row)
        assert all(
            _is_close(row[name], expected_row[name]) for name in row
        ), f"got {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    expected = run_expected_sql(query_name, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_records(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_records, children)
    )


def count_rows_read(spark: SparkSession, work: Callable[[], object]) -> int:
    """Count the rows read from storage by all Spark jobs that `work` starts in this thread."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=0, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected
