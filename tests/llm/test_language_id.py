from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from auditweir.llm import queries
from auditweir.llm.language_id import fit_languages, identify_language
from tests.builders import add_parquet_file
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_prose,
)


def fit_and_predict(
    spark, labelled: list[tuple], texts: list[str | None]
) -> list[tuple[str, float]]:
    model = fit_languages(
        documents(spark, [{"text": text, "lang": lang} for text, lang in labelled])
    )
    rows = collect_sorted_by_id(
        identify_language(documents(spark, texts).coalesce(1), model)
    )
    return [(row["lang_pred"], row["score"]) for row in rows]


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_dir, sample_documents, tmp_path
):
    held_out = [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in sample_documents
    ]
    rows = collect_sorted_by_id(queries.identify_languages(spark, data_dir))
    assert [row["held_out"] for row in rows] == held_out
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, sample_documents, strict=True)
    ]
    assert np.mean(is_correct, where=held_out) >= 0.98

    relabelled = [
        {**doc, "lang": "zz"} if is_held_out else doc
        for doc, is_held_out in zip(sample_documents, held_out, strict=True)
    ]
    add_parquet_file(tmp_path / "documents.parquet", relabelled, DOCUMENT_SCHEMA)
    assert (
        collect_sorted_by_id(queries.identify_languages(spark, str(tmp_path))) == rows
    )


def test_posteriors_match_unhashed_naive_bayes(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f"  {text.lower()}"[end - n : end]
            for n in (1, 2, 3)
            for end in range(3, len(text) + 3)
        ]

    labelled = [("Abba ba", "aa"), ("ab", "aa"), ("cab é", "bb")]
    counts = {lang: Counter() for _, lang in labelled}
    for text, lang in labelled:
        counts[lang].update(extract_ngrams(text))
    vocab = set().union(*counts.values())
    expected = []
    for text in (texts := ["ab", "C", "é b", "b x"]):
        odds = {"aa": 2.0, "bb": 1.0}
        for lang, lang_counts in counts.items():
            total = lang_counts.total() + 0.1 * len(vocab)
            odds[lang] *= math.prod(
                (lang_counts[ngram] + 0.1) / total
                for ngram in extract_ngrams(text)
                if ngram in vocab
            )
        expected.append(
            (
                max(odds, key=odds.get),
                pytest.approx(max(odds.values()) / sum(odds.values()), abs=1e-5),
            )
        )
    assert fit_and_predict(spark, labelled, texts) == expected


def test_prediction_uses_full_text_not_prefix(spark):
    rng = random.Random(0)
    labelled = [(generate_prose(rng, 200, lang), lang) for lang in SYLLABLES]
    assert fit_and_predict(
        spark,
        labelled,
        [f"{generate_prose(rng, 5000, 'aa')} {generate_prose(rng, 30_000, 'dd')}"],
    ) == [("dd", 1)]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    labelled = [("same", "bb"), ("same", "aa"), ("ignored", None)]
    assert (
        fit_and_predict(spark, labelled, [None, "", "12 ?! 😀", "same", "語"])
        == [("und", 0)] * 3 + [("aa", 0.5)] * 2
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    assert fit_and_predict(spark, [("text", None)], ["text"]) == [("und", 0)]
