from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from auditweir.llm import queries
from auditweir.llm.quality_rules import NGRAM_LIMITS, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_texts,
)
from tests.support import assert_same_rows


def brute_force_quality_metrics(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def find_duplicate_positions(n: int) -> set[int]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    word_chars = sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_duplicate_positions(3)),
        "dup_line_coverage": sum(len(line) for line in lines if lines.count(line) > 1)
        / (sum(map(len, lines)) or 1),
    } | {
        f"dup_{n}gram_coverage": sum(len(words[i]) for i in find_duplicate_positions(n))
        / (word_chars or 1)
        for n in NGRAM_LIMITS
    }


def fresh(count: int, prefix: str = "w") -> list[str]:
    return [f"{prefix}{i:03d}" for i in range(count)]


def test_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(
            random.Random(0), 1500, ["a ", "a ", "bé ", "#| ", "\n", "\t", "a\n"], 90
        ),
    ]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        expected = brute_force_quality_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected), text


def test_sample_repetition_counts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPETITION_COUNTS_SQL).to_arrow_table()
    assert_same_rows(
        queries.measure_repetition(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_quality_thresholds_are_inclusive(spark):
    trigram_template = [
        word
        for start in range(0, 30, 3)
        for word in [*fresh(30, "r")[start : start + 3], None]
    ]
    repeated_trigrams = [
        word or f"s{i:03d}" for i, word in enumerate(trigram_template * 2)
    ]
    cases = [
        (fresh(50), False, True),
        (fresh(49), True, False),
        (repeated_trigrams + fresh(40), False, True),
        (repeated_trigrams + fresh(39), True, False),
        (fresh(10, "r") + fresh(80) + fresh(10, "r"), False, True),
        (fresh(10, "r") + fresh(79) + fresh(10, "r"), False, False),
        ([f"{word}\nback-to-the-top\n" for word in fresh(30)], False, False),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(
            documents(spark, [" ".join(words) for words, _, _ in cases])
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        case[1:] for case in cases
    ]


def test_repetition_is_not_counted_across_documents(spark):
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, [" ".join(fresh(60))] * 3).coalesce(1))
    )
    assert [
        (row["n_repeat_words"], row["n_dup_lines"], row["kept"]) for row in rows
    ] == [(0, 0, True)] * 3
