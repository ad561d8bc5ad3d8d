"""Tests that skew-safe plans return the same results as their standard Spark equivalents."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from auditweir.plans import graphs
from auditweir.plans.hot_keys import HOT_KEY_ROWS_CONF
from auditweir.plans.joins import BROADCAST_BYTES_CONF, Lookup, salted_join
from auditweir.plans.ordered import (
    Timeline,
    aggregate_as_of,
    number_rows,
    aggregate_preceding,
)
from auditweir.plans.scratch import materialize, new_scratch_path, temporary_steps
from tests.builders import make_df
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    settings,
    collect_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    rows = [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"]),
            "position": rng.randrange(-150, 150),
            "value": rng.choice([None, *range(-3, 9)]),
        }
        for row_id in range(1200)
    ]
    return make_df(spark, rows, "id long, key string, position long, value long")


def make_edges_df(spark, pairs):
    return make_df(
        spark,
        [{"source": a, "target": b} for a, b in pairs],
        "source long, target long",
    )


@pytest.mark.parametrize(
    ("hot_from", "backwards"), [(3, False), (50, True), (5000, False)]
)
def test_aggregate_preceding_matches_standard_window(
    spark, skewed, hot_from, backwards
):
    timeline = Timeline(["key"], ["position", "id"], backwards)
    sort_columns = [desc(name) if backwards else asc(name) for name in timeline.order]
    window = (
        Window.partitionBy("key")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, {HOT_KEY_ROWS_CONF: str(hot_from)}):
        assert_same_rows(
            aggregate_preceding(
                skewed, timeline, total=(F.sum, col("value")), least=(F.min, col("id"))
            ),
            skewed.withColumns(
                {
                    "total": F.sum("value").over(window),
                    "least": F.min("id").over(window),
                }
            ),
        )


def test_aggregate_as_of_balances_partitions_for_identical_key_and_position(
    spark, at_scale
):
    duplicates_df = spark.range(2000).selectExpr("'hot' AS key", "0 AS position")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = aggregate_as_of(
            duplicates_df,
            duplicates_df,
            Timeline(["key"], ["position"]),
            seen=(F.sum, lit(1)),
        )
        partition_sizes = Counter(
            collect_tuples(result_df.select("seen", spark_partition_id()))
        )
    assert {seen for seen, _ in partition_sizes} == {
        2000
    } and partition_sizes.total() == 2000
    assert max(partition_sizes.values()) < 0.4 * 2000


@pytest.mark.parametrize("sign", [1, -1])
def test_aggregate_as_of_matches_brute_force(skewed, at_scale, sign):
    probes_df = skewed.filter("id < 200")
    facts_df = skewed.filter("id >= 200")
    timeline = Timeline(["key"], ["position"], backwards=sign < 0)
    results = collect_rows(
        aggregate_as_of(probes_df, facts_df, timeline, seen=(F.sum, lit(1)))
    )
    facts = collect_rows(facts_df)
    assert len(results) == 200
    for probe in results:
        matches = [
            f
            for f in facts
            if f["key"] == probe["key"]
            and sign * f["position"] <= sign * probe["position"]
        ]
        assert probe["seen"] == (len(matches) or None)


def test_rows_are_numbered_without_gaps(skewed):
    numbered_rows = collect_tuples(
        number_rows(skewed, ["key"], "number"), "key", "number"
    )
    group_sizes = Counter(key for key, _ in numbered_rows)
    assert set(numbered_rows) == {
        (key, number) for key, size in group_sizes.items() for number in range(size)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, at_scale, how):
    lookup_rows = [
        {"key": key, "note": note}
        for note, key in enumerate(["hot", "hot", "cold-1", "unused", None])
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, note long")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(spark, skewed, at_scale):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed, skewed.select("key").distinct(), ["key"], "left"
        )
        partition_sizes = Counter(
            partition
            for (partition,) in collect_tuples(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 0.4 * 1200


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, at_scale):
    size_bytes = Lookup.of(skewed).stats["bytes"]
    with settings(spark, {BROADCAST_BYTES_CONF: str(size_bytes)}):
        assert "SortMergeJoin" not in executed_plan(
            Lookup.of(skewed).join(skewed.select("id"), ["id"])
        )
    with settings(spark, {BROADCAST_BYTES_CONF: str(size_bytes - 1)}):
        assert "SortMergeJoin" in executed_plan(
            Lookup.of(skewed).join(skewed.select("id"), ["id"])
        )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(39)] + [(40, n) for n in range(40, 70)]
    labels_df = graphs.connected_components(
        spark.range(71).toDF("node"), make_edges_df(spark, edges)
    )
    labels = collect_tuples(labels_df, "node", "label")
    components = {
        label: {node for node, node_label in labels if node_label == label}
        for _, label in labels
    }
    assert sorted(components.values(), key=min) == [
        set(range(40)),
        set(range(40, 70)),
        {70},
    ]


def test_reach_matches_bfs_when_sources_exceed_one_bitset_word(spark):
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(150), 2)) for _ in range(700)}
    expected = set()
    for origin in {source for source, _ in edges}:
        levels = [{origin}]
        while frontier := {b for a, b in edges if a in levels[-1]} - set().union(
            *levels
        ):
            levels.append(frontier)
        expected.add(
            (origin, sum(map(len, levels)) - 1, len(levels[1]), len(levels) - 1)
        )
    assert (
        set(collect_tuples(graphs.reach(make_edges_df(spark, edges), []))) == expected
    )


def test_splitting_high_degree_node_preserves_page_rank(spark, monkeypatch):
    edges_df = make_edges_df(spark, [(0, n) for n in range(1, 40)] + [(1, 2)])
    unsplit_ranks = graphs.page_rank(edges_df, 3, 0.85).toArrow()
    monkeypatch.setattr(graphs, "NEIGHBOURS_PER_ROW", 4)
    assert_same_rows(graphs.page_rank(edges_df, 3, 0.85), unsplit_ranks)
    assert sum(unsplit_ranks["score"].to_pylist()) == pytest.approx(1)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (output_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in output_file


def test_temporary_steps_removes_only_its_own_scratch_dirs(spark):
    def get_scratch_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    outer_dir = get_scratch_dir(materialize(spark.range(1)))
    with temporary_steps(spark):
        inner_dir = get_scratch_dir(materialize(spark.range(1)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
