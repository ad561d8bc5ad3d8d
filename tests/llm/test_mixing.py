from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from auditweir.llm import mixing, queries
from tests.llm.corpus import collect_sorted_by_id, documents, generate_prose
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for _ in range(1500):
        source = rng.choices(["web", "books", "code", None], [6, 2, 1, 1])[0]
        lang = rng.choices(
            ["aa", "bb", "cc"], [8, 1, 1] if source == "web" else [1, 1, 1]
        )[0]
        label = lang if rng.random() < 0.3 else None
        rows.append(
            {
                "text": generate_prose(rng, rng.randint(20, 60), lang),
                "lang": label,
                "source": source,
            }
        )
    return documents(spark, rows)


@pytest.fixture(scope="module")
def classifier(docs):
    return mixing.fit_domain_classifier(docs, "lang")


def shares(rows: list[dict], group_col: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row["n_tokens"] * row[weight_col]
    return {
        name: count / sum(row["n_tokens"] for row in rows)
        for name, count in token_counts.items()
    }


def test_mixture_meets_source_and_domain_targets(docs, classifier):
    sources = {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1}
    domains = {"aa": 0.5, "bb": 0.3, "cc": 0.2}
    mixture = mixing.fit_mixture(docs, classifier, sources, domains)
    rows = collect_sorted_by_id(mixing.with_sampling_rates(docs, mixture))
    assert shares(rows, "source", "rate") == pytest.approx(sources, abs=0.002)
    assert shares(rows, "domain", "rate") == pytest.approx(domains, abs=0.002)
    assert shares(rows, "source", "copies") == pytest.approx(sources, abs=0.03)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1 for row in rows
    )

    sampled_df = mixing.sample_mixture(docs.repartition(3), mixture)
    assert sampled_df.columns == docs.columns
    assert Counter(
        row["doc_id"] for row in collect_sorted_by_id(sampled_df)
    ) == Counter({row["doc_id"]: row["copies"] for row in rows})


def test_ambiguous_text_is_weighted_by_domain_posteriors(spark):
    classifier = mixing.fit_domain_classifier(
        documents(spark, ["x", {"text": "y", "lang": "bb"}]), "lang"
    )
    docs = documents(spark, ["x " * 10, "x y " * 5, "y " * 10])
    mixture = mixing.fit_mixture(
        docs, classifier, domain_weights={"aa": 2, "bb": 1}, tolerance=1e-3
    )
    assert mixture.domain_supply == pytest.approx([15, 15])
    assert [
        row["rate"]
        for row in collect_sorted_by_id(mixing.with_sampling_rates(docs, mixture))
    ] == pytest.approx([1.5, 1, 0.5], abs=0.01)


def test_infeasible_targets_use_bounded_least_squares_solution(spark):
    docs = documents(
        spark,
        [
            {"text": "x " * 90, "source": "large"},
            {"text": "x " * 10, "source": "small"},
        ],
    )
    empty_classifier = mixing.fit_domain_classifier(docs.limit(0), "lang")
    mixture = mixing.fit_mixture(
        docs, empty_classifier, {"large": 1, "small": 2, "absent": 1}, max_rate=2
    )
    rows = collect_sorted_by_id(mixing.with_sampling_rates(docs, mixture))
    assert [row["rate"] for row in rows] == pytest.approx([25 / 90, 2], abs=0.01)
    report = mixture.sources.rows.collect()
    targets, expected = (
        {row["source"]["name"]: row[column] for row in report}
        for column in ("target", "expected")
    )
    assert targets == {"absent": 25, "large": 25, "small": 50, None: 0}
    assert expected == pytest.approx(
        {"absent": 0, "large": 25, "small": 20, None: 0}, abs=1
    )
    assert [row["domain"] for row in rows] == [None, None]


def test_excludes_sources_without_weights(docs, classifier):
    mixture = mixing.fit_mixture(docs, classifier, {"web": 1, "books": 1}, budget=0.5)
    assert {
        row["source"]
        for row in collect_sorted_by_id(mixing.with_sampling_rates(docs, mixture))
        if row["rate"]
    } == {"web", "books"}


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "salted"]
)
def test_meets_per_source_targets_with_many_sources(spark, limits):
    source_counts = {f"site{i}": 1 + i % 9 for i in range(700)} | {"hot": 400, None: 30}
    docs = documents(
        spark,
        [
            {"text": "x", "source": name}
            for name, count in source_counts.items()
            for _ in range(count)
        ],
    )
    empty_classifier = mixing.fit_domain_classifier(docs.limit(0), "lang")
    with settings(spark, limits):
        mixture = mixing.fit_mixture(
            docs, empty_classifier, exponent=0.5, tolerance=0.01
        )
        rows = collect_sorted_by_id(
            mixing.with_sampling_rates(
                docs.union(documents(spark, [{"text": "x", "source": "unseen"}])),
                mixture,
            )
        )
    scale = sum(source_counts.values()) / sum(
        count**0.5 for count in source_counts.values()
    )
    expected_rates = {
        name: scale / count**0.5 for name, count in source_counts.items()
    } | {"unseen": 0}
    assert (
        mixture.sources.small != bool(limits)
        and len(rows) == sum(source_counts.values()) + 1
    )
    assert {row["source"]: row["rate"] for row in rows} == pytest.approx(
        expected_rates, rel=0.01, abs=0.01
    )


@pytest.mark.parametrize(
    "sources, domains, facet, scarcest",
    [
        (
            {"web": 0.4, "books": 0.2, "code": 0.3, None: 0.1},
            {"aa": 0.5, "bb": 0.25, "cc": 0.25},
            "source",
            "code",
        ),
        (
            {"web": 0.5, "books": 0.24, "code": 0.13, None: 0.13},
            {"aa": 0.3, "bb": 0.2, "cc": 0.5},
            "domain",
            "cc",
        ),
    ],
)
def test_mixture_without_budget_exhausts_limiting_source_or_domain(
    docs, classifier, sources, domains, facet, scarcest
):
    mixture = mixing.fit_mixture(
        docs, classifier, sources, domains, budget=None, max_rate=1
    )
    rows = [
        {**row, "once": 1}
        for row in collect_sorted_by_id(mixing.with_sampling_rates(docs, mixture))
    ]
    assert shares(rows, facet, "rate")[scarcest] == pytest.approx(
        shares(rows, facet, "once")[scarcest], rel=0.005
    )
    for group_col, weights in (("source", sources), ("domain", domains)):
        targets = {
            name: weight * mixture.first_rate for name, weight in weights.items()
        }
        assert shares(rows, group_col, "rate") == pytest.approx(targets, abs=0.002)
    assert max(row["rate"] for row in rows) <= 1


def test_rejects_invalid_weights(docs, classifier):
    for weights in ({"zz": 1}, {"aa": -1}):
        with pytest.raises(ValueError):
            mixing.fit_mixture(docs, classifier, domain_weights=weights)
    with pytest.raises(ValueError, match="would be empty"):
        mixing.fit_mixture(docs, classifier, source_weights={"mistyped": 1})


def test_query_applies_temperature_sampling_to_sources_and_languages(spark, data_dir):
    rows = [
        {**row, "once": 1}
        for row in collect_sorted_by_id(queries.mix_sources(spark, data_dir))
    ]
    for facet in ("source", "domain"):
        original_shares = shares(rows, facet, "once")
        smoothed = np.array(list(original_shares.values())) ** 0.7
        expected = dict(zip(original_shares, smoothed / smoothed.sum(), strict=True))
        assert shares(rows, facet, "rate") == pytest.approx(expected, rel=0.01)
