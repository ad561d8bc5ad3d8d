"""Ready-made jobs for the corpus operators. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`, and `TOKENIZER_DIR` points to the
vocabulary directory. Where a result can be expressed in SQL, a DuckDB reference query is defined next to the job,
and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from auditweir.llm import (
    byte_bpe,
    language_id,
    masked_lm,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
)
from auditweir.llm.merges import resolve_tokenizer_path
from auditweir.plans.scratch import materialize
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.tables import Tables

BYTE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
# Documents have no URL, so use the source as the host and the language as the path.
HOST, PATH = "source", "lang"


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return tokenize_documents(_read_documents(spark, data_dir)).drop("packed_ids")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and return the `encode_documents` columns followed by `packed_ids`."""
    vocabulary = byte_bpe.ByteVocabulary.load(
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE)
    )
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether it passes the filter."""
    model = _fit_quality_model(spark, data_dir)
    return quality_classifier.classify_ids(
        _read_documents(spark, data_dir), model, col(HOST), col(PATH)
    )


def with_quality_predictions(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify `docs` with a model trained on the labels in `data_dir`, preserving the input columns."""
    return quality_classifier.classify(
        docs, _fit_quality_model(docs.sparkSession, data_dir), col(HOST), col(PATH)
    )


def measure_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and repetition coverage, and whether it passes the quality rules."""
    metrics_df = quality_rules.apply_quality_rules(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    coverage_cols = [name for name in metrics_df.columns if name.endswith("_coverage")]
    return metrics_df.select(
        *(name for name in metrics_df.columns if name not in ("text", *coverage_cols)),
        *coverage_cols,
    )


REPETITION_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER by_place || ' ' || lead(word, 2) OVER by_place AS three
    FROM placed WINDOW by_place AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS repeats
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by size in bytes."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded_df = sharding.assign_shards(
        _read(spark, data_dir, "documents").withColumn("text_crc32", checksum),
        NUM_SHARDS,
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a mixture the same size as the corpus.

    The mixture upsamples underrepresented sources and languages.
    """
    docs = _read_documents(spark, data_dir)
    mixture = mixing.fit_mixture(docs, mixing.fit_domain_classifier(docs, "lang"))
    return mixing.with_sampling_rates(docs, mixture).select(
        "doc_id", "source", "domain", "n_tokens", "rate", "copies"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are marked `held_out` and excluded from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language_id.fit_languages(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def score_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return masked_lm.score_documents(
        docs, masked_lm.fit_masked_model(docs), keep_text=False
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary = token_counts.PieceVocabulary.load(
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE)
    )
    counts_df = token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    embeddings_df = _read(spark, data_dir, "embeddings")
    index_df = materialize(neighbours.build_index(embeddings_df))
    return neighbours.search(
        index_df,
        embeddings_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )


def _fit_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.TextClassifier:
    labels_df = _read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic = 1 AS toxic"
    )
    return quality_classifier.fit_text_classifier(
        _read_documents(spark, data_dir), labels_df
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, data_dir).path(table))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(_read(spark, data_dir, "documents"), ["doc_id"])
