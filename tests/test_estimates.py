"""Test that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql.functions import count_if

from auditweir.operators import quality, sketches
from auditweir.operators.normalize import audit_events
from auditweir.queries import health, investigation, live
from auditweir.sources.tables import Tables
from tests.builders import exec_event, topic
from tests.support import collect_rows, run_expected_sql, collect_tuples


def check_distinct_actors(spark, tables_dir: str) -> None:
    estimates = collect_rows(investigation.approx_distinct_actors(spark, tables_dir))
    for approx, exact in zip(
        estimates,
        collect_rows(run_expected_sql("exact_distinct_actors", tables_dir)),
        strict=True,
    ):
        assert all(
            approx[name] == exact[name]
            for name in ("cluster_name", "event_day", "events")
        )
        for name in ("users", "addresses", "users_7d", "addresses_7d"):
            assert abs(approx[name] - exact[name]) <= (
                max(2, 0.05 * exact[name]) if exact[name] else 0
            )


def test_distinct_actors(spark, data_dir, crowded_dir):
    for tables_dir in (data_dir, crowded_dir):
        check_distinct_actors(spark, tables_dir)


def test_distinct_actors_at_high_cardinality(spark, tmp_path):
    spark.range(400_000).selectExpr(
        "'east' AS cluster_name",
        "timestamp_seconds(id * 2) AS event_time",
        "concat('user-', id div 3) AS user_name",
        "string(NULL) AS source_ip",
    ).write.parquet(str(tmp_path / "event_store.parquet"))
    check_distinct_actors(spark, str(tmp_path))


def test_latency_quantiles(spark, data_dir, crowded_dir):
    for tables_dir in (data_dir, crowded_dir):
        estimates = collect_rows(
            investigation.approx_latency_quantiles(spark, tables_dir)
        )
        for approx, exact in zip(
            estimates,
            collect_rows(run_expected_sql("sorted_latencies", tables_dir)),
            strict=True,
        ):
            values = exact["sorted"]
            count = len(exact["sorted"])
            assert (approx["requests"], approx["max_micros"]) == (count, values[-1])
            for percentile in (50, 95, 99):
                low = math.floor((percentile - 0.5) * count / 100)
                high = math.ceil((percentile + 0.5) * count / 100)
                assert (
                    values[max(low, 1) - 1]
                    <= approx[f"p{percentile}_micros"]
                    <= values[min(high, count) - 1]
                )


def test_row_id_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000).selectExpr(
        "md5(string(id)) || ':ResponseComplete' AS row_id", "id < 100000 AS stored"
    )
    bloom_filter = sketches.row_id_filter(ids_df.filter("stored"))
    counts_df = (
        sketches.maybe_stored(ids_df, bloom_filter)
        .groupBy("stored")
        .agg(count_if("maybe_stored"))
    )
    positives = dict(collect_tuples(counts_df))
    assert positives[True] == 100_000 and positives[False] < 100
    assert bloom_filter.toArrow().nbytes < 5 * 100_000


def test_already_stored_documents(spark, data_dir):
    estimates = collect_rows(investigation.approx_already_stored(spark, data_dir))
    pairs = list(
        zip(
            estimates,
            collect_rows(run_expected_sql("exact_already_stored", data_dir)),
            strict=True,
        )
    )
    assert all(
        approx["copies"] == exact["copies"]
        and approx["maybe_stored"] >= exact["stored"]
        for approx, exact in pairs
    )
    assert sum(approx["maybe_stored"] > exact["stored"] for approx, exact in pairs) <= 3


def test_heavy_hitters(spark, data_dir):
    events_df = audit_events(Tables(spark, data_dir).raw_topic, "user_name", "verb")
    exact = Counter(collect_tuples(events_df.select("user_name", "verb").dropna()))
    reported = {
        (user, verb): stats
        for user, verb, *stats in collect_tuples(
            live.approx_heavy_hitters(spark, data_dir)
        )
    }
    assert {
        pair for pair, count in exact.items() if count >= 0.001 * exact.total()
    } <= reported.keys()
    for pair, (estimate, total) in reported.items():
        assert (
            total == exact.total()
            and exact[pair] >= 0.0008 * total
            and abs(estimate - exact[pair]) <= 0.0002 * total
        )


def test_stratified_sample_has_exact_size_per_stratum(spark, crowded_dir):
    strata_cols = ["stage", "verb", "resource_type", "subresource"]
    events_df = audit_events(Tables(spark, crowded_dir).raw_topic, *strata_cols)
    sample_df = health.sample_parser_cases(spark, crowded_dir)
    sizes = Counter(collect_tuples(events_df, *strata_cols))
    expected = {(*key, size): min(size, 5) for key, size in sizes.items()}
    assert Counter(collect_tuples(sample_df, *strata_cols, "stratum_size")) == expected
    columns = ["msg_partition", "msg_offset", "msg_value", *strata_cols]
    assert (
        len(
            set(collect_tuples(sample_df, *columns))
            & set(collect_tuples(events_df, *columns))
        )
        == sample_df.count()
    )


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    records_df = topic(
        spark, [exec_event(verb=f"verb-{index // 10}") for index in range(3000)]
    )

    def sample_offsets(df, seed):
        return {
            offset
            for (offset,) in collect_tuples(
                quality.sample_by_shape(df, seed=seed), "msg_offset"
            )
        }

    offsets = sample_offsets(records_df, seed=1)
    assert (
        sample_offsets(records_df.repartition(5), seed=1)
        == offsets
        != sample_offsets(records_df, seed=2)
    )
    assert all(
        115 <= count <= 185
        for count in Counter(offset % 10 for offset in offsets).values()
    )
