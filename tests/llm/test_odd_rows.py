"""Contract tests for all operators: nulls, empty and long texts, duplicates, column name collisions and empty input."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from auditweir.llm import (
    byte_bpe,
    language_id,
    masked_lm,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows, executed_plan, side_by_side

# Intermediate column names that the operators use but never add to their output.
INTERNAL_COLUMN_NAMES = "key range site label member draw count evidence0 posteriors leads _given0 _salt _ways a.b".split()
JUNK_LABEL_EXPR = "doc_id % 2 AS junk"
FITTERS = {
    "classifier": lambda docs: quality_classifier.fit_text_classifier(
        docs, docs.selectExpr("doc_id", JUNK_LABEL_EXPR)
    ),
    "mixture": lambda docs: mixing.fit_mixture(
        docs, mixing.fit_domain_classifier(docs, "lang")
    ),
    "languages": language_id.fit_languages,
    "masked": masked_lm.fit_masked_model,
}
# Maps each operator name to a function of (docs, vocabularies) and one of its output columns.
OPERATORS = {
    "encode": (lambda docs, vocabs: byte_bpe.encode(docs, vocabs.bytes), "token_ids"),
    "round_trip": (
        lambda docs, vocabs: byte_bpe.round_trip(docs, vocabs.bytes),
        "decoded",
    ),
    "count": (
        lambda docs, vocabs: token_counts.count_tokens(docs, vocabs.pieces),
        "n_tokens",
    ),
    "rules": (lambda docs, _: quality_rules.apply_quality_rules(docs), "kept"),
    "classify": (
        lambda docs, _: quality_classifier.classify(
            docs, FITTERS["classifier"](docs), col("source"), col("lang")
        ),
        "p_junk",
    ),
    "shard": (lambda docs, _: sharding.assign_shards(docs), "shard"),
    "fingerprint": (lambda docs, _: simhash.fingerprints(docs), "fingerprint"),
    "rate": (
        lambda docs, _: mixing.with_sampling_rates(docs, FITTERS["mixture"](docs)),
        "copies",
    ),
    "identify": (
        lambda docs, _: language_id.identify_language(docs, FITTERS["languages"](docs)),
        "lang_pred",
    ),
    "score": (
        lambda docs, _: masked_lm.score_documents(docs, FITTERS["masked"](docs)),
        "log_likelihood",
    ),
}


@pytest.fixture(scope="module")
def vocabularies(byte_vocabulary, piece_vocabulary):
    return SimpleNamespace(bytes=byte_vocabulary, pieces=piece_vocabulary)


@pytest.fixture(scope="module")
def odd_docs(spark):
    duplicate = {
        "doc_id": 100,
        "text": generate_prose(random.Random(1), 80),
        "lang": "bb",
    }
    null_row = dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"])
    rows = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(0), 250_000),
        duplicate,
        duplicate,
        null_row,
        {**null_row, "text": "no id"},
    ]
    return documents(spark, rows).select(
        "*", *(lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


@pytest.fixture(scope="class")
def odd_results(request, odd_docs, vocabularies):
    def run_operator(name: str):
        operator, output_col = OPERATORS[name]
        docs = odd_docs.withColumn(output_col.upper(), lit("stale"))
        return [
            operator(df, vocabularies).toArrow()
            for df in (docs, docs.filter("doc_id < 0"))
        ]

    with side_by_side(request, run_operator) as results:
        yield results


@pytest.mark.parametrize("name", OPERATORS)
class TestOddRows:
    def test_preserves_input_rows_and_columns(self, odd_results, odd_docs, name):
        assert_same_rows(
            odd_results[name].result()[0].select(odd_docs.columns), odd_docs
        )

    def test_output_overwrites_existing_column_and_has_no_nulls(
        self, odd_results, name
    ):
        result = odd_results[name].result()[0]
        output_col = OPERATORS[name][1]
        assert (
            output_col.upper() not in result.column_names
            and result[output_col].null_count == 0
        )

    def test_duplicate_rows_get_same_result(self, odd_results, name):
        rows = odd_results[name].result()[0].to_pylist()
        first, second = (
            row[OPERATORS[name][1]] for row in rows if row["doc_id"] == 100
        )
        assert first == (pytest.approx(second) if isinstance(first, float) else second)

    def test_empty_input_returns_no_rows_with_same_column_types(
        self, odd_results, name
    ):
        result, empty = odd_results[name].result()
        assert empty.num_rows == 0 and empty.schema.types == result.schema.types


def test_invalid_utf8_decodes_to_replacement_characters(spark, byte_vocabulary):
    # The text deliberately contains invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(unhex('61FF62')) AS text")
    assert (
        collect_sorted_by_id(byte_bpe.round_trip(docs, byte_vocabulary).drop("text"))[
            0
        ]["decoded"]
        == "a�b".encode()
    )


def test_filter_on_output_evaluates_udf_once_without_shuffle(spark, data_dir):
    quality_df = quality_rules.apply_quality_rules(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    plan = executed_plan(
        quality_df.filter("kept AND source = 'src1'").select("doc_id", "n_words")
    )
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(source,src1)" in plan
    assert not re.search("Exchange|n_chars", plan)


def test_models_unpickle_without_library_installed(spark, vocabularies, tmp_path):
    docs = documents(spark, ["one text", "another"])
    models = {name: fit(docs) for name, fit in FITTERS.items()}
    # Only a mixture's classifier is serialized for tasks; its sources are supplied as a DataFrame.
    pickled = cloudpickle.dumps(
        [vocabularies, models | {"mixture": models["mixture"].classifier}]
    )
    unpickle_script = "import pickle, sys; sys.modules['auditweir'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
