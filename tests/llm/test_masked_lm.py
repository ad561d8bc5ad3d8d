from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from auditweir.llm import queries
from auditweir.llm.masked_lm import fit_masked_model, score_batch, score_documents
from auditweir.llm.window_network import Architecture, Weights, WindowNetwork
from auditweir.plans.joins import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import LARGE_SCALE_SETTINGS, settings

TINY_ARCHITECTURE = Architecture(reach=2, embedding=3, hidden=5, groups=3, group_size=4)


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(
        TINY_ARCHITECTURE,
        np.random.default_rng(0).normal(0, 0.5, len(Weights(TINY_ARCHITECTURE).flat)),
    )


@pytest.fixture(scope="module")
def sample_model(spark, data_dir):
    return fit_masked_model(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .filter("doc_id % 5 != 0")
        .repartition(4)
    )


def test_context_window_is_bidirectional_and_excludes_target_and_other_documents():
    windows = TINY_ARCHITECTURE.windows(
        np.array([1, 2, 3, 4, 5]), np.array([0, 4, 4, 5])
    )
    assert windows.tolist() == [
        [0, 0, 2, 3],
        [0, 1, 3, 4],
        [1, 2, 4, 0],
        [2, 3, 0, 0],
        [0, 0, 0, 0],
    ]


def test_symbol_probabilities_sum_to_one(network):
    windows = np.tile([3, 0, 11, 7], (TINY_ARCHITECTURE.symbols, 1))
    assert np.exp(
        network.log_probabilities(windows, np.arange(TINY_ARCHITECTURE.symbols)[::-1])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, TINY_ARCHITECTURE.symbols, (9, 4))
    targets = rng.integers(0, TINY_ARCHITECTURE.symbols, 9)

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_ARCHITECTURE, network.weights.flat + delta)
            .log_probabilities(windows, targets)
            .sum()
        )

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-3
        for delta in 1e-3 * np.eye(len(network.weights.flat))
    ]
    assert network.gradient(windows, targets) == pytest.approx(numerical_grad, abs=5e-3)


def test_token_prediction_uses_right_context(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"open{n} shut{n}" for n in rng.choices(range(8), k=200))
        for _ in range(300)
    ]
    model = fit_masked_model(documents(spark, texts).repartition(2))
    (row,) = collect_sorted_by_id(score_documents(documents(spark, [texts[0]]), model))
    # With left context only, every second token has eight equally likely values, giving a perplexity of at least 2.8.
    assert row["n_tokens"] == 400 and row["pseudo_perplexity"] < 1.5


def test_held_out_texts_score_higher_than_shuffled_texts(
    sample_model, sample_documents
):
    rng = random.Random(0)
    texts = [
        doc["text"]
        for doc in sample_documents
        if doc["doc_id"] % 5 == 0 and len(doc["text"].split()) >= 100
    ]
    shuffled = [
        " ".join(rng.sample(words, len(words))) for words in map(str.split, texts)
    ]
    (_, original_scores), (_, shuffled_scores) = (
        score_batch(pa.array(batch), sample_model) for batch in (texts, shuffled)
    )
    assert np.mean(original_scores > shuffled_scores) >= 0.9


def test_score_uses_full_text_and_is_independent_of_other_rows(
    spark, sample_model, sample_documents
):
    text = sample_documents[1]["text"]
    texts = [
        text,
        "other",
        text,
        f"{text} " * 300,
        f"{text} " * 300 + "zzz",
        None,
        " ",
        "z" * 100_000,
    ]
    rows = collect_sorted_by_id(
        score_documents(documents(spark, texts).coalesce(1), sample_model)
    )
    scores = [row["log_likelihood"] for row in rows]
    assert (
        scores[0]
        == pytest.approx(scores[2])
        == pytest.approx(score_batch(pa.array([text]), sample_model)[1][0])
    )
    assert (
        scores[3] == pytest.approx(300 * scores[0], rel=0.02)
        and scores[4] < scores[3] - 5
    )
    assert [list(row.values())[-3:] for row in rows[5:7]] == [[0, 0, None]] * 2
    assert np.isfinite(rows[7]["pseudo_perplexity"])


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "joined"]
)
def test_token_probability_within_class_is_proportional_to_frequency(spark, limits):
    # These synthetic words share a suffix and the same byte bigrams, so only their counts distinguish them.
    frequent = "abacadazz"
    rare = "acabadazz"
    unseen = "adacabazz"
    filler = " ".join(f"filler{i}" for i in range(TINY_ARCHITECTURE.symbols))
    with settings(spark, limits):
        model = fit_masked_model(
            documents(spark, [filler] * 500 + [frequent] * 400 + [rare]),
            TINY_ARCHITECTURE,
        )
        rows = collect_sorted_by_id(
            score_documents(documents(spark, [frequent, rare, unseen]), model)
        )
    scores = [row["log_likelihood"] for row in rows]
    assert scores[0] - scores[1] == pytest.approx(np.log(400), abs=1e-4)
    assert -np.inf < scores[2] < scores[1]


def test_scores_match_for_full_and_partial_vocabulary_broadcast(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, 200) for _ in range(60)]
    corpus = documents(spark, texts).coalesce(1)
    duplicates = [{"doc_id": 1000, "text": f"unseen unseen {texts[0]}"}] * 30
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, *duplicates]).selectExpr(
        "*", "1 AS row", "2 AS `a.b`", "3 AS N_TOKENS"
    )
    broadcast_model = fit_masked_model(corpus)
    expected = collect_sorted_by_id(score_documents(docs, broadcast_model))
    with settings(spark, LARGE_SCALE_SETTINGS | {BROADCAST_BYTES_CONF: "200000"}):
        split_model = fit_masked_model(corpus)
        assert (
            broadcast_model.vocabulary.rare is None
            and len(split_model.vocabulary.common)
            and split_model.vocabulary.rare.count()
        )
        assert collect_sorted_by_id(score_documents(docs, split_model)) == [
            pytest.approx(row) for row in expected
        ]
        without_text = [
            {name: value for name, value in row.items() if name != "text"}
            for row in expected
        ]
        assert collect_sorted_by_id(score_documents(docs, split_model, False)) == [
            pytest.approx(row) for row in without_text
        ]
        assert (
            collect_sorted_by_id(
                score_documents(documents(spark, [None]), split_model)
            )[0]["log_likelihood"]
            == 0
        )
        assert score_documents(docs.limit(0), split_model).isEmpty()
    with pytest.raises(ValueError, match="in a table"):
        score_batch(pa.array(texts), split_model)


def test_query_scores_all_sample_tokens(spark, data_dir, sample_documents):
    rows = collect_sorted_by_id(queries.score_pseudo_likelihood(spark, data_dir))
    assert [row["n_tokens"] for row in rows] == [
        len(doc["text"].split()) for doc in sample_documents
    ]
    assert all(-np.inf < row["log_likelihood"] < 0 for row in rows)
