"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures to find candidates.

When two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one segment differs
by at most one bit. That segment matches either exactly or once the bit is replaced by a wildcard. An equi-join on
these variants therefore has no false negatives, and each candidate is then verified by its exact Hamming distance.

Duplicates do not cause a join explosion: identical fingerprints are deduplicated, those that share a segment value
are joined in blocks of bounded size, and verification tasks emit only a spanning forest of the matches between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    getbit,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from auditweir.llm import ragged
from auditweir.llm.frames import (
    with_computed_columns,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from auditweir.llm.texts import hash_strings, split_words
from auditweir.plans.graphs import connected_components
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

FINGERPRINT_BITS = 64
BLOCK_SIZE = 512
PAIRS_PER_BATCH = 1 << 20
BLOCK_KEY = ["segment", "value", "part"]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a long whose bits are those set in more than half of the text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive words joined by
    spaces, weighted by its frequency. A shorter text forms a single shingle; a text with no words has fingerprint zero.
    """
    return with_computed_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Rows with duplicate ids are each grouped by their own text. Null
    ids sort last, so `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints_df = materialize(
        fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    return group_fingerprints(fingerprints_df, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute `near_duplicate_groups` from `doc_id` and `fingerprint` columns. The input is read more than once."""
    representatives = _find_group_representatives(
        df.select("fingerprint", col("doc_id").alias("member")),
        max_distance,
        block_size,
    )
    grouped_df = representatives.join(
        df.select("doc_id", "fingerprint"), ["fingerprint"]
    )
    return grouped_df.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to the row with the smallest id, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    member = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    members_df = fingerprints(
        docs.select(member.alias("member"), "text"), shingle_words
    )
    members_df = materialize(members_df.drop("text"))
    grouped_df = _find_group_representatives(members_df, max_distance, BLOCK_SIZE).join(
        members_df, ["fingerprint"], "inner"
    )
    counts_df = grouped_df.groupBy("member", expr("member = leader AS leads")).count()
    duplicates = Lookup.of(
        counts_df.filter("count > 1 OR NOT leads").drop("count"),
        repeated_leaders=count_if("leads"),
    )
    flagged_df = duplicates.join(
        alias_passthrough_columns(docs, member=member), ["member"]
    )
    deduplicated_df = flagged_df.filter(isnull("leads"))
    if duplicates.stats["repeated_leaders"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("leads").dropDuplicates(["member"])
        )
    return restore_passthrough_columns(deduplicated_df, docs, [])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    windows = words.take(
        ragged.concat_ranges(ragged.concat_ranges(offsets[:-1], shingle_counts), widths)
    )
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(ragged.lengths_to_offsets(widths), windows), " "
    )
    # Building a histogram for each of the eight hash bytes takes an eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = ragged.segment_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_strings(shingles).astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    ]


def _find_group_representatives(
    members_df: DataFrame, max_distance: int, block_size: int
) -> Lookup:
    """Map each `fingerprint` in a group with multiple rows to `leader`, the group's smallest `member`."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct_df = members_df.groupBy("fingerprint").agg(
        F.min("member").alias("least"), count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df)
    edges_df = materialize(
        _spanning_edges(distinct_df.select("fingerprint"), max_distance, block_size)
    )
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    labels = Lookup.of(
        connected_components(nodes_df, edges_df).select(
            col("node").alias("fingerprint"), "label"
        )
    )
    duplicates_df = labels.join(distinct_df, ["fingerprint"]).filter(
        "rows > 1 OR label IS NOT NULL"
    )
    duplicates_df = duplicates_df.withColumn("label", coalesce("label", "fingerprint"))
    representatives = Lookup.of(
        duplicates_df.groupBy("label").agg(F.min("least").alias("leader"))
    )
    return Lookup.of(
        representatives.join(duplicates_df, ["label"], "inner").select(
            "fingerprint", "leader"
        )
    )


def _spanning_edges(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as the full near-duplicate graph."""
    num_segments = max_distance // 2 + 1
    segment_bounds = [
        FINGERPRINT_BITS * segment // num_segments
        for segment in range(num_segments + 1)
    ]
    blocks_df = materialize(_build_blocks(distinct_df, segment_bounds, block_size))
    pairs_df = _candidate_blocks(blocks_df, segment_bounds)
    for side in ("left", "right"):
        join_keys = ["segment", f"{side}_value", f"{side}_part"]
        pairs_df = pairs_df.join(
            blocks_df.select(*BLOCK_KEY, "fingerprints").toDF(*join_keys, side),
            join_keys,
        )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return (
        pairs_df.select("left", "right")
        .mapInArrow(verify, "source long, target long")
        .distinct()
    )


def _build_blocks(
    distinct_df: DataFrame, segment_bounds: list[int], block_size: int
) -> DataFrame:
    """Group fingerprints by `segment` and `value`, splitting each group into `parts` blocks of about `block_size`."""
    masks = np.array(
        [
            (1 << end) - (1 << start)
            for start, end in zip(segment_bounds, segment_bounds[1:])
        ],
        np.uint64,
    ).view(np.int64)
    values = array(
        *(
            col("fingerprint").bitwiseAND(lit(mask).cast("long"))
            for mask in masks.tolist()
        )
    )
    segments_df = distinct_df.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )
    part_counts_df = segments_df.groupBy("segment", "value").agg(
        ceil(count("*") / block_size).alias("parts")
    )
    segments_df = (
        Lookup.of(part_counts_df.filter("parts > 1"))
        .join(segments_df, ["segment", "value"])
        .fillna({"parts": 1})
    )
    salt = pmod(xxhash64("fingerprint"), col("parts")).cast("int").alias("part")
    return segments_df.groupBy("segment", "value", salt, "parts").agg(
        collect_list("fingerprint").alias("fingerprints")
    )


def _candidate_blocks(blocks_df: DataFrame, segment_bounds: list[int]) -> DataFrame:
    """Return the distinct pairs of blocks whose segment values differ by at most one bit.

    A variant is a segment value with its `wildcard` bit cleared, or the unchanged value if `wildcard` is -1. At most
    two values share a variant, so values with the bit clear form one side of the join and those with it set the other.
    """
    bounds = lit(segment_bounds)
    wildcards = sequence(get(bounds, "segment"), get(bounds, col("segment") + 1) - 1)
    masked_df = blocks_df.select(*BLOCK_KEY, explode(wildcards).alias("wildcard"))
    unmasked_df = blocks_df.filter("parts > 1 OR size(fingerprints) > 1").select(
        *BLOCK_KEY, lit(-1).alias("wildcard")
    )

    def build_join_side(name: str, bit: int) -> DataFrame:
        variants_df = masked_df.filter(getbit("value", "wildcard") == bit)
        variants_df = variants_df.withColumn(
            "value", expr("value & ~shiftleft(1L, wildcard)")
        )
        return variants_df.union(unmasked_df).toDF(
            "segment", "variant", f"{name}_part", "wildcard"
        )

    matched_df = build_join_side("left", 0).join(
        build_join_side("right", 1), ["segment", "variant", "wildcard"]
    )
    return matched_df.filter("wildcard >= 0 OR left_part <= right_part").selectExpr(
        "segment",
        "variant AS left_value",
        "left_part",
        "if(wildcard < 0, variant, variant | shiftleft(1L, wildcard)) AS right_value",
        "right_part",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes, right_sizes = (
            pc.list_value_length(side).to_numpy().astype(np.int64)
            for side in batch.columns
        )
        for chunk in ragged.chunk_slices(
            ragged.lengths_to_offsets(left_sizes * right_sizes), PAIRS_PER_BATCH
        ):
            left, right = (
                side[chunk].flatten().to_numpy().view(np.uint64)
                for side in batch.columns
            )
            pair_ids = ragged.segment_ids(left_sizes[chunk])
            candidate_counts = right_sizes[chunk][pair_ids]
            left_values = np.repeat(left, candidate_counts)
            right_values = right[
                ragged.concat_ranges(
                    ragged.lengths_to_offsets(right_sizes[chunk])[pair_ids],
                    candidate_counts,
                )
            ]
            is_match = np.bitwise_count(left_values ^ right_values) <= max_distance
            source, target = _spanning_forest(
                left_values[is_match], right_values[is_match]
            )
            yield pa.record_batch(
                {"source": source.view(np.int64), "target": target.view(np.int64)}
            )


def _spanning_forest(
    source: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, edges = np.unique(np.stack((source, target)), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]
