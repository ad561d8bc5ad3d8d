"""Test physical plan properties that determine how jobs scale but are not visible in results on small datasets."""

from __future__ import annotations

import re

from auditweir.operators import activity, documents, execs, quality
from auditweir.operators.allowlist import get_active_keys
from auditweir.operators.approval import stamp
from auditweir.operators.normalize import audit_events, normalize
from auditweir.operators.shipping import deduplicate_lines
from auditweir.plans.scratch import materialize
from auditweir.plans.spread import ensure_parallelism
from auditweir.queries import mapping
from auditweir.sources.audit_log import read_audit_log
from auditweir.sources.tables import Tables
from auditweir.sources.topics import read_topic
from auditweir.streaming.mapping import Mapper, Mapping
from tests.support import executed_plan, settings, shuffled_records


def test_mapping_is_single_narrow_stage_and_parses_json_once(spark, data_dir):
    normalized_df = normalize(
        read_topic(spark, Tables(spark, data_dir).path("raw_topic"))
    )
    plan = executed_plan(
        normalized_df.filter("outcome = 'failure'").select(
            documents.to_json_line(normalized_df).alias("line")
        )
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_only_requested_fields_are_decoded(spark, data_dir):
    plan = executed_plan(audit_events(Tables(spark, data_dir).raw_topic, "row_id"))
    assert "auditID" in plan and "objectRef" not in plan


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in executed_plan(
        ensure_parallelism(spark.range(1000, numPartitions=cores), ["id"])
    )


def test_stamping_does_not_shuffle_documents(spark, data_dir):
    tables = Tables(spark, data_dir)
    plan = executed_plan(
        stamp(tables.event_store, get_active_keys(tables.allowlist_topic))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_allowlist_join_shuffles_only_exec_events(spark, data_dir, at_scale):
    tables = Tables(spark, data_dir)
    plan = executed_plan(
        stamp(tables.event_store, get_active_keys(tables.allowlist_topic))
    )
    exec_branch, other_branch = plan.split("\n   +- ")
    assert "SortMergeJoin" in exec_branch and "EqualTo(subresource,exec)" in exec_branch
    assert "Exchange" not in other_branch


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = executed_plan(execs.sessions(Tables(spark, data_dir).event_store))
    assert "EqualTo(subresource,exec)" in plan and "request_uri" not in plan


def test_top_callers_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = executed_plan(activity.get_top_callers(Tables(spark, data_dir).event_store))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_stream_stamping_fully_parses_each_record_once(spark, data_dir, at_scale):
    tables = Tables(spark, data_dir)
    stamped_df = Mapper(spark, Mapping(tables.path("allowlist_topic"))).leaves(
        tables.raw_topic
    )
    assert (
        "from_json" not in executed_plan(stamped_df)
        and stamped_df.count() == tables.raw_topic.count()
    )


def test_deduplicate_lines_shuffles_only_duplicates(spark, data_dir):
    lines_df = read_audit_log(spark, Tables(spark, data_dir).path("audit_log"))
    duplicate_counts_df = (
        lines_df.groupBy("log_file", "line_no").count().filter("count > 1")
    )
    duplicates_df = materialize(
        duplicate_counts_df.selectExpr(
            "log_file", "line_no", "count AS copies", "true AS is_new"
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduplicated_df = deduplicate_lines(lines_df, duplicates_df)
        assert deduplicated_df.toArrow().num_rows == lines_df.distinct().count()
        assert (
            0
            < shuffled_records(deduplicated_df._jdf.queryExecution().executedPlan())
            <= duplicates_df.count()
        )


def test_serialize_ecs_reads_exported_files_instead_of_reserializing(spark, data_dir):
    exported_df = mapping.serialize_ecs(spark, data_dir)
    assert exported_df.inputFiles() and all(
        file.endswith(".txt.gz") for file in exported_df.inputFiles()
    )


def test_compare_digests_does_not_shuffle_document_fields(spark, data_dir):
    tables = Tables(spark, data_dir)
    plan = executed_plan(quality.compare_digests(tables.raw_topic, tables.ecs_topic))
    assert re.search(r"partial_max\(expected#\d+\), partial_max\(published#\d+\)", plan)
    assert "request_uri" not in plan.partition("Union")[0]


def test_trace_delivery_uses_broadcast_semi_join_on_store(spark, data_dir):
    tables = Tables(spark, data_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            quality.trace_delivery(
                tables.raw_topic, tables.ecs_topic, tables.event_store
            )
        )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n(.*Filter.*\n)?.*FileScan .*event_store",
        plan,
    )
