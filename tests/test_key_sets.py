"""Test that a batch's keys are matched exactly under the broadcast, Bloom filter and shuffle join strategies."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from auditweir.plans import bloom
from auditweir.plans.joins import BROADCAST_BYTES_CONF
from auditweir.plans.key_sets import KeySet
from auditweir.sources.keyed_table import KeyedTable
from tests.builders import make_df
from tests.support import assert_same_rows, settings, shuffled_records

# Broadcast thresholds that force each join strategy for a few hundred keys ("sifted" uses the Bloom filter).
BROADCAST_LIMIT_BY_STRATEGY = {
    "broadcast": "1000000",
    "sifted": "1024",
    "shuffled": "0",
}


def force_join_strategy(spark, strategy):
    return settings(
        spark,
        {
            BROADCAST_BYTES_CONF: BROADCAST_LIMIT_BY_STRATEGY[strategy],
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@pytest.mark.parametrize("way", BROADCAST_LIMIT_BY_STRATEGY)
def test_key_set_splits_matched_and_unmatched_rows(spark, way):
    key_values = [None, "", "é", *map(str, range(37))]
    rows = [{"a": a, "b": b} for a in key_values for b in key_values]
    schema = "a string, b string"
    lookup_keys = [*rows[::7], rows[0], {"a": "absent", "b": None}]
    with force_join_strategy(spark, way):
        key_set = KeySet.of(make_df(spark, lookup_keys, schema), ["a", "b"])
        df = make_df(spark, rows, schema)
        assert (key_set.small, key_set.blocks > 0) == (
            way == "broadcast",
            way != "shuffled",
        )
        assert_same_rows(key_set.among(df), make_df(spark, rows[::7], schema))
        assert_same_rows(
            key_set.outside(df),
            make_df(spark, [row for row in rows if row not in lookup_keys], schema),
        )


def test_saturated_bloom_filter_has_fixed_size_and_no_false_negatives(spark):
    keys_df = spark.range(5000)
    bloom_filter = bloom.build(keys_df, ["id"], 10)
    assert bloom_filter.count() == 10
    assert (
        bloom.probe(keys_df, bloom_filter, ["id"], 10, "found").filter("found").count()
        == 5000
    )


@pytest.mark.parametrize("way", BROADCAST_LIMIT_BY_STRATEGY)
def test_keyed_table_upsert_is_consistent_across_join_strategies(spark, tmp_path, way):
    existing_df = spark.range(2000).selectExpr("id", "1 AS version", "'old' AS note")
    changes_df = spark.range(1000, 2500, 5).selectExpr(
        "id", "int(id % 3) AS version", "'new' AS note"
    )
    applied_df = changes_df.filter("version >= 1 OR id >= 2000")
    expected = (
        existing_df.join(applied_df, "id", "left_anti")
        .unionByName(applied_df)
        .toArrow()
    )
    with force_join_strategy(spark, way):
        table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
        table.upsert(existing_df)
        table.upsert(changes_df)
        assert_same_rows(table.read(), expected)
        assert_same_rows(
            table.read(only=spark.range(1900, 2100)),
            table.read().filter("id BETWEEN 1900 AND 2099"),
        )
        table.settle()
        assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("way", ["broadcast", "sifted"])
def test_merge_on_read_avoids_full_table_shuffle(spark, tmp_path, way):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.upsert(spark.range(100_000).withColumn("version", lit(0)))
    table.upsert(spark.range(200).withColumn("version", lit(1)))
    with force_join_strategy(spark, way), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        merged_df = table.read()
        assert merged_df.toArrow().num_rows == 100_000
        assert (
            0 < shuffled_records(merged_df._jdf.queryExecution().executedPlan()) < 5000
        )
