"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory. All but the last return a subset of
`docs` with the `documents` schema, preserving nulls; any other column is dropped, whatever its name.
The first stage filters out null and empty texts, and later stages treat them as empty. The third stage removes duplicate
rows. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditweir.llm import mixing, quality_rules, queries, simhash
from auditweir.plans.scratch import materialize
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.tables import Tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive. A metric exactly at its threshold passes."""
    return (
        quality_rules.apply_quality_rules(docs).filter("kept").select(DOCUMENT_COLUMNS)
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose junk or toxicity probability, predicted from text and source, is at least 0.5."""
    return (
        queries.with_quality_predictions(docs, sf_dir)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and languages just enough to match their mixture weights.

    Sampling rates are capped at 1, so no document is repeated.
    """
    mixture = mixing.fit_mixture(
        docs, mixing.fit_domain_classifier(docs, "lang"), budget=None, max_rate=1.0
    )
    return mixing.sample_mixture(docs, mixture).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and of the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written under `spark.checkpoint.dir` and read back."""
    docs = ensure_parallelism(
        spark.read.parquet(Tables(spark, sf_dir).path("documents")), ["doc_id"]
    )
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
