"""Tests that the rollup gives exact distinct request counts at every depth and shuffles request IDs only once."""

from __future__ import annotations

import random
from itertools import product

from auditweir.operators.activity import rollup
from auditweir.queries.investigation import activity_rollup
from tests.builders import at, store, write_tables
from tests.support import assert_matches_sql, settings, shuffled_records, collect_tuples


def count_rollup_shuffle_records(spark, rows) -> int:
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rollup_df = rollup(
            store(
                spark,
                rows,
                event_time=at(0),
                cluster_name="east",
                namespace_name="shop",
            ).coalesce(2)
        )
        assert rollup_df.toArrow().num_rows == 4
        return shuffled_records(rollup_df._jdf.queryExecution().executedPlan())


def test_request_ids_are_shuffled_once_for_all_depths(spark):
    assert count_rollup_shuffle_records(spark, [{}] * 2000) // 2000 == 1


def test_request_ids_are_deduplicated_before_shuffle(spark):
    assert (
        0
        < count_rollup_shuffle_records(
            spark, [{"event_id": "reused"}, {"event_id": None}] * 1000
        )
        < 100
    )


def test_requests_spanning_groups_and_null_keys_count_once_per_group(spark, tmp_path):
    rng = random.Random(0)
    group_columns = ["event_time", "cluster_name", "namespace_name"]
    group_keys = list(
        product(
            [None, at(119), at(120)], [None, "", "east", "East"], [None, "", "shop"]
        )
    )
    event_ids = [
        *[None, "", "reused"] * 100,
        *[f"req-{rng.randrange(100)}" for _ in range(300)],
    ]
    rows = [
        {
            "row_id": str(index),
            "event_id": event_id,
            **dict(zip(group_columns, rng.choice(group_keys), strict=True)),
        }
        for index, event_id in enumerate(event_ids)
    ]
    data_dir = write_tables(tmp_path, {"event_store": [*rows, *rows[::7]]})
    assert_matches_sql(activity_rollup(spark, data_dir), "activity_rollup", data_dir)


def test_group_with_only_null_request_ids_has_zero_requests(spark):
    rollup_df = rollup(store(spark, [{"event_id": None}]))
    assert collect_tuples(rollup_df, "depth", "events", "requests", "users") == [
        (depth, 1, 0, 0) for depth in range(4)
    ]
