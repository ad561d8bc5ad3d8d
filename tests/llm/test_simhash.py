from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from auditweir.llm import queries, simhash
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_texts,
    generate_prose,
)
from tests.support import LARGE_SCALE_SETTINGS, settings, collect_tuples


def brute_force_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def flipped(
    rng: random.Random, value: int, num_bits: int, bit_positions: range = range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))


def compute_component_ids(spark, fingerprints: list[int], **options: int) -> list[int]:
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = [
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in enumerate(signed_values)
    ]
    grouped_df = simhash.group_fingerprints(
        make_df(spark, rows, "doc_id long, fingerprint long"), **options
    )
    return [row["component_id"] for row in collect_sorted_by_id(grouped_df)]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(
            random.Random(0), 300, ["a ", "A ", "É ", "é", "\n"], 20
        ),
    ]
    rows = collect_sorted_by_id(simhash.fingerprints(documents(spark, texts), width))
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        brute_force_fingerprint(text, width) for text in texts
    ]


def test_sample_document_groups_match_brute_force(spark, data_dir, sample_documents):
    fingerprints = [brute_force_fingerprint(doc["text"]) for doc in sample_documents]
    expected_component_ids = [
        sample_documents[index]["doc_id"]
        for index in brute_force_components(fingerprints)
    ]
    rows = collect_sorted_by_id(queries.group_near_duplicates(spark, data_dir))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == expected_component_ids


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_finds_all_near_duplicates_regardless_of_which_segments_differ(
    spark, max_distance
):
    rng = random.Random(max_distance)
    bases = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(700))]
    fingerprints = (
        bases
        + [flipped(rng, base, rng.randint(0, max_distance + 1)) for base in bases]
        + [1 << 63, 1 << 31]
    )
    assert compute_component_ids(
        spark, fingerprints, max_distance=max_distance
    ) == brute_force_components(fingerprints, max_distance)


def test_skewed_segments_and_long_chains_match_brute_force_without_broadcast(spark):
    rng, base = random.Random(0), 0x9E3779B97F4A7C15
    fingerprints = [
        flipped(rng, base, rng.randint(4, 7), range(20)) for _ in range(300)
    ]
    fingerprints += (
        [flipped(rng, value, 1, range(32, 64)) for value in fingerprints[:60]]
        + [base] * 200
        + [2**40]
    )
    for _ in range(40):
        fingerprints.append(flipped(rng, fingerprints[-1], 3))
    rng.shuffle(fingerprints)
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert compute_component_ids(
            spark, fingerprints, block_size=16
        ) == brute_force_components(fingerprints)


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    long_text = generate_prose(rng, 20_000)
    short_text = generate_prose(rng, 50)
    rows = [
        (5, long_text),
        (7, f"{long_text} more"),
        (2, long_text.upper()),
        (None, long_text),
        (3, short_text),
        (3, short_text),
        (3, "another text under the same id"),
        (None, "a text without any id"),
        (9, None),
        (8, " "),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated = collect_tuples(
        simhash.drop_near_duplicates(docs_df), "doc_id", "text"
    )
    assert len(deduplicated) == 5 and set(deduplicated) == {
        rows[index] for index in (2, 4, 6, 7, 9)
    }
    grouped = collect_tuples(
        simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert grouped == [
        (2, 2),
        (3, 3),
        (3, 3),
        (3, 3),
        (5, 2),
        (7, 2),
        (8, 8),
        (9, 8),
        (None, 2),
        (None, None),
    ]
