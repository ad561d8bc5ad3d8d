"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Input rows have `vec_id` and `embedding`. A row is dropped if its id is null, or if its embedding is null, empty, all
zeros, or has a null or non-finite component. Rows are deduplicated on id and embedding. Only vectors of the same
dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from auditweir.llm import ragged
from auditweir.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from auditweir.plans.joins import Lookup

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096

# One row per shard. Each node is a distinct vector, and `copies` holds the number of `vec_ids` per node.
INDEX_SCHEMA = """dims int, shard long, shards long, vec_ids array<long>, copies array<int>, vectors array<double>,
    layer_sizes array<int>, neighbours array<int>"""
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Maps a shard's graph and a batch of queries to the candidate nodes to score for each query.
CandidateGenerator = Callable[[HnswGraph, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, links: int = 16, beam: int = 64
) -> DataFrame:
    """Build an HNSW graph per shard of about `shard_rows` vectors, as flat arrays that can be persisted and reused.

    Rows are hash-partitioned on id and vector, so neither dense regions nor duplicate ids can skew a shard. Identical
    vectors in a shard share a node, so duplicates cannot displace other candidates from the search beam.
    """
    if links < 2:
        raise ValueError("a node needs at least two links")

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _embedding_matrix(rows), axis=0, return_inverse=True
        )
        order = np.random.default_rng(len(unique_vectors)).permutation(
            len(unique_vectors)
        )
        unique_vectors = unique_vectors[order]
        node_ids = np.argsort(order)[node_ids]
        graph = HnswGraph.build(_rescale_to_float32(unique_vectors), links, beam)
        arrays = {
            "vec_ids": rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
            "copies": np.bincount(node_ids).astype(np.int32),
            "vectors": unique_vectors.ravel(),
            "layer_sizes": graph.layer_sizes.astype(np.int32),
            "neighbours": graph.neighbours,
        }
        list_cols = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {name: rows[name][:1] for name in ("dims", "shard", "shards")} | list_cols
        )

    return (
        _partition_vectors(vectors, "shard", shard_rows)[0]
        .groupBy("dims", "shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, and ties go to the smaller id. Self-matches
    by id are excluded, and queries with the same id are ranked together. An empty index or query set returns no rows.
    The index is scanned twice, so it should be read from storage.
    """
    return _search_shards(
        index, queries, k, lambda graph, batch: graph.search(batch, max(beam, 2 * k))
    )


def exact_search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact neighbours that `search` approximates, by brute-force scoring of every node."""
    return _search_shards(
        index,
        queries,
        k,
        lambda graph, batch: np.tile(np.arange(len(graph.vectors)), (len(batch), 1)),
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `found`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact.select(join_keys).join(
        found.select(*join_keys, lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return joined_df.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, Lookup]:
    """Return the valid vectors with `dims` and `partition_col` added, and a lookup of partition counts per `dims`."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    valid_df = valid_df.withColumn("dims", size("embedding"))
    partition_counts = Lookup.of(
        valid_df.groupBy("dims").agg(
            ceil(count("*") / partition_rows).alias(f"{partition_col}s")
        )
    )
    partition_id = pmod(xxhash64("vec_id", "embedding"), col(f"{partition_col}s"))
    return (
        partition_counts.join(valid_df.distinct(), ["dims"], "inner").withColumn(
            partition_col, partition_id
        ),
        partition_counts,
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, get_candidates: CandidateGenerator
) -> DataFrame:
    """Cogroup every query block with every shard, search each pair, and keep the top `k` hits per query."""
    queries, block_counts = _partition_vectors(queries, "block", BLOCK_QUERIES)
    shard_counts = Lookup.of(index.select("dims", "shards").distinct())
    index = block_counts.join(index, ["dims"], "inner").withColumn(
        "block", explode(expr("sequence(0, blocks - 1)"))
    )
    queries = shard_counts.join(queries, ["dims"], "inner").withColumn(
        "shard", explode(expr("sequence(0, shards - 1)"))
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        starts = range(0, len(block) * len(shard), SEARCH_BATCH_SIZE)
        hits = [
            _top_k_hits(shard, block.slice(start, SEARCH_BATCH_SIZE), k, get_candidates)
            for start in starts
        ]
        return pa.Table.from_batches(hits, HITS_SCHEMA)

    group_keys = ["dims", "shard", "block"]
    # Each side is joined to the other's counts, so re-alias the columns to avoid ambiguous references.
    shard_groups, block_groups = (
        df.toDF(*df.columns).groupBy(group_keys) for df in (index, queries)
    )
    hits_df = shard_groups.cogroup(block_groups).applyInArrow(
        search_shard, from_arrow_schema(HITS_SCHEMA)
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most `k` rows per query.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _top_k_hits(
    shard: pa.Table, block: pa.Table, k: int, get_candidates: CandidateGenerator
) -> pa.RecordBatch:
    """Rerank each query's candidate nodes by exact score and return its top `k` hits."""
    vec_ids, copies, vectors, layer_sizes, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("vec_ids", "copies", "vectors", "layer_sizes", "neighbours")
    )
    vectors = vectors.reshape(len(copies), -1)
    queries = _embedding_matrix(block)
    query_ids = block["vec_id"].to_numpy()
    candidates = get_candidates(
        HnswGraph(_rescale_to_float32(vectors), layer_sizes, neighbours),
        _rescale_to_float32(queries, axis=1),
    )
    # Accumulate one component at a time so that identical vectors get identical scores in every shard.
    scores = np.zeros(candidates.shape)
    for query_component, vector_component in zip(
        queries.T, vectors.T.copy(), strict=True
    ):
        scores += query_component[:, None] * vector_component[candidates]
    scores[candidates == NO_NODE] = -np.inf
    # Keep `k` + 1 candidates, since one may be the query itself.
    cutoff = np.sort(scores, axis=1)[:, -k - 1 :][:, :1]
    query_idx, candidate_idx = np.nonzero((scores >= cutoff) & (candidates != NO_NODE))
    node_ids = candidates[query_idx, candidate_idx]
    hit_counts = np.minimum(copies[node_ids], k + 1)
    hit_ids = vec_ids[
        ragged.concat_ranges(ragged.lengths_to_offsets(copies)[node_ids], hit_counts)
    ]
    query_idx, hit_scores = np.repeat(query_idx, hit_counts), np.repeat(
        scores[query_idx, candidate_idx], hit_counts
    )
    order = np.lexsort((hit_ids, -hit_scores, query_idx))
    order = order[hit_ids[order] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], hit_ids[top_k], hit_scores[top_k]],
        schema=HITS_SCHEMA,
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _rescale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale by the maximum absolute value before casting to float32, to avoid overflow and underflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
