"""Compare each job that can be expressed in SQL with its reference query, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from auditweir.queries import catalog
from auditweir.queries.expected_sql import has_expected_sql
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    settings,
    side_by_side,
    run_expected_sql,
)

JOBS = catalog()
JOBS_WITH_SQL = [name for name in JOBS if has_expected_sql(name)]
SIZE_AWARE_JOBS = """
    stamp_approval stream_enrich grant_intervals approval_at_event_time grant_usage unstamped_pod_access
    ingest_lag_report topic_order_report hop_throughput hop_outages audit_noise_report concurrent_exec_peak exec_context
    match_detection_rules secret_enumeration denied_then_allowed rbac_change_then_exec short_lived_exec_pods
    first_seen_access identity_components lateral_movement_reach compromise_spread mine_role_candidates similar_users
    action_sequence_surprise lint_allowlist backfill_missing_stamps upsert_event_store incremental_daily_counts
    ship_audit_log diff_raw_ecs trace_event_delivery switch_approval_policy backtest_detection_rules
""".split()


@pytest.fixture(scope="class")
def sample_results(request, spark, data_dir):
    with side_by_side(
        request, lambda name: JOBS[name](spark, data_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="class")
def crowded_results(request, spark, crowded_dir):
    with side_by_side(
        request, lambda name: JOBS[name](spark, crowded_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    with side_by_side(
        request, lambda name: JOBS[name](spark, empty_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="class")
def shuffled_results(request, spark, crowded_dir):
    with (
        settings(spark, LARGE_SCALE_SETTINGS),
        side_by_side(
            request, lambda name: JOBS[name](spark, crowded_dir).toArrow()
        ) as results,
    ):
        yield results


class TestCrowdedTables:

    @pytest.mark.parametrize("name", JOBS)
    def test_returns_rows(self, crowded_results, name):
        assert crowded_results[name].result().num_rows


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_returns_no_rows_except_zero_counts(self, empty_results, empty_dir, name):
        result = empty_results[name].result()
        if name in ("hop_metrics", "monitor_running_hops"):
            assert_same_rows(result, run_expected_sql(name, empty_dir))
        else:
            assert result.num_rows == 0
