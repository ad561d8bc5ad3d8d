from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest

from auditweir.llm import queries
from auditweir.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import assert_same_rows, executed_plan, settings


def generate_varied_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [f"{i} " + "é" * rng.randrange(40) for i in range(count)]


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    mean_shard_size = sum(row["size"] for row in rows) / num_shards
    max_doc_size = max(row["size"] for row in rows)
    assert {row["shard"] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_shard_size) <= max(
            0.002 * mean_shard_size, max_doc_size
        )


def shards_by_text(rows: list[dict]) -> dict[str, set[int]]:
    text_to_shards = defaultdict(set)
    for row in rows:
        text_to_shards[row["text"]].add(row["shard"])
    return text_to_shards


def test_sample_documents_are_balanced_across_sixteen_shards(
    spark, data_dir, sample_documents
):
    rows = collect_sorted_by_id(queries.shard_documents(spark, data_dir))
    assert_balanced_and_contiguous(rows, 16)
    expected = [
        (len(data) + 1, zlib.crc32(data))
        for data in (doc["text"].encode() for doc in sample_documents)
    ]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}


@pytest.mark.parametrize(
    ("shards", "partitions"), [(1, 5), (7, 8), (16, 150), (900, 8)]
)
def test_only_oversized_duplicate_groups_are_split_across_shards(
    spark, shards, partitions
):
    texts = [
        *generate_varied_texts(3000) * 2,
        *["a hot text " * 4] * 3000,
        "long " * 40,
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        rows = collect_sorted_by_id(assign_shards(documents(spark, texts), shards))
    assert [row["text"] for row in rows] == texts
    assert_balanced_and_contiguous(rows, shards)
    assert {
        text for text, shard_ids in shards_by_text(rows).items() if len(shard_ids) > 1
    } <= {"a hot text " * 4}


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = documents(spark, generate_varied_texts(4000))
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        repartitioned_result = assign_shards(docs.repartition(5), 4).toArrow()
    assert_same_rows(assign_shards(docs.coalesce(1), 4), repartitioned_result)


@pytest.mark.parametrize(
    "texts", [["only"], [{"doc_id": 1, "text": "same"}] * 3, EDGE_CASE_TEXTS]
)
def test_handles_fewer_documents_than_shards(spark, texts):
    rows = collect_sorted_by_id(assign_shards(documents(spark, texts)))
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(texts)
    assert all(
        0 <= row["shard"] < 16 and row["size"] == len((row["text"] or "").encode()) + 1
        for row in rows
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = executed_plan(queries.shard_documents(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, generate_varied_texts(300))
    write_shards(docs, str(tmp_path / "shards"), shards=3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select(docs.columns), docs)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    offsets = written_df.selectExpr(
        "_metadata.file_path", "slot - _metadata.row_index"
    ).distinct()
    assert offsets.count() == len(written_df.inputFiles())
