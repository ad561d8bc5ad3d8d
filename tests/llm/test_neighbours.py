from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from auditweir.llm import neighbours, queries
from auditweir.llm.hnsw import NO_NODE, HnswGraph
from auditweir.plans.scratch import materialize
from tests.builders import make_df
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_df(spark, rows):
    return make_df(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        VECTOR_SCHEMA,
    )


def brute_force_neighbours(matrix: np.ndarray, k: int = 20) -> list[tuple]:
    """Return the exact top-k neighbours by inner product for every 20th row, using row indices as IDs."""
    hits = []
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(
            matrix.astype(float) * matrix[query_id].astype(float), axis=1
        )[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return hits


def assert_high_recall(actual: list[tuple], exact: list[tuple]) -> None:
    assert [hit[:2] for hit in sorted(actual)] == [hit[:2] for hit in exact]
    assert sorted(actual) == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    matches = {(query_id, vec_id, score) for query_id, _, vec_id, score in actual} & {
        (q, v, s) for q, _, v, s in exact
    }
    assert len(matches) >= 0.95 * len(exact)


def test_sample_search_has_high_recall_and_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    actual = collect_tuples(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert_high_recall(
        actual, brute_force_neighbours(np.array(table["embedding"].to_pylist()))
    )


@pytest.mark.parametrize(
    "kind", ["uneven norms", "a third are copies", "a third are near copies"]
)
def test_sharded_search_has_high_recall_with_skewed_norms_or_duplicates(
    spark, kind, monkeypatch
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 32))
    if kind == "uneven norms":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    else:
        matrix[::3] = matrix[0] + (0.02 * matrix[::3] if "near" in kind else 0)
    matrix = matrix.astype(np.float32)
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    index = materialize(neighbours.build_index(vectors, shard_rows=1500))
    query_df = vectors.filter("vec_id % 20 = 0")
    assert index.count() == 3 and index.select(
        explode("vec_ids")
    ).distinct().count() == len(matrix)
    actual, exact = (
        materialize(search(index, query_df))
        for search in (neighbours.search, neighbours.exact_search)
    )
    assert sorted(collect_tuples(exact)) == brute_force_neighbours(matrix)
    assert_high_recall(collect_tuples(actual), brute_force_neighbours(matrix))
    assert (
        0.95 <= neighbours.recall(actual, exact)
        and neighbours.recall(exact.filter("rank <= 5"), exact) == 0.25
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (3, [2, 5]),
        (1, [2, -5]),
        (2, [-1, 0]),
        (4, [1, 0]),
        (None, [9, 9]),
    ]
    rows += [
        (5, [1, 1, 1]),
        (6, [1, 1, 2]),
        (7, [3e38]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_vectors_df(spark, rows).withColumns(
        dict.fromkeys(["dims", "shard", "score", "rank"], lit("clash"))
    )
    index = materialize(neighbours.build_index(vectors))
    actual = neighbours.search(
        index, vectors.filter("vec_id IS NULL OR vec_id NOT BETWEEN 1 AND 5")
    )
    assert collect_tuples(actual) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 1.0),
        (0, 4, 2, -1.0),
        (6, 1, 5, 4.0),
    ]
    assert neighbours.search(index, vectors.limit(0)).count() == 0
    assert (
        neighbours.search(neighbours.build_index(vectors.limit(0)), vectors).count()
        == 0
    )


def test_hnsw_graph_has_valid_layers_and_high_recall_with_narrow_beam():
    vectors = np.random.default_rng(0).normal(size=(3000, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HnswGraph.build(vectors, links=8, beam=32)
    assert graph.layer_sizes.tolist() == [3000, 375, 46, 5]
    layers = np.split(
        graph.neighbours.reshape(-1, 16), np.cumsum(graph.layer_sizes)[:-1]
    )
    for layer in layers:
        for node, row in enumerate(layer):
            links = row[row != NO_NODE].tolist()
            assert (
                links
                and node not in links
                and len(set(links)) == len(links)
                and max(links) < len(layer)
            )
    assert np.mean(graph.search(vectors, beam=4)[:, 0] == np.arange(3000)) >= 0.99
