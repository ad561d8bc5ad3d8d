"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from auditweir.llm.frames import with_computed_columns, share
from auditweir.llm.naive_bayes import BUCKET_BITS, NaiveBayes, fit_naive_bayes
from auditweir.llm.texts import code_points

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# Knuth's multiplier for hashing 32-bit words.
HASH_MULTIPLIER = np.uint32(2654435761)


def fit_languages(docs: DataFrame, label: str = "lang") -> NaiveBayes:
    """Fit a language classifier on n-gram counts from the full text of every document with a non-null `label`."""
    return fit_naive_bayes(docs, label, character_ngrams)


def identify_language(docs: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior probability.

    Reads only `text` and requires no shuffle. Ties are broken by language sort order. Text that is null or contains no
    letters is labelled `und` with score 0, as is all text if the model had no training data. Duplicate rows are
    preserved, and other columns pass through unless an output column has the same name.
    """
    get_model = share(docs.sparkSession, model)

    def predict_chunk(texts: pa.Array) -> list:
        posteriors = get_model().posteriors(character_ngrams(texts), len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack(
            (np.zeros(len(texts)), posteriors * has_letter[:, None])
        )
        return [
            pa.array([UNDETERMINED, *get_model().classes]).take(scores.argmax(axis=1)),
            scores.max(axis=1),
        ]

    return with_computed_columns(docs, predict_chunk, "lang_pred string, score double")


def character_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for each n-gram length.

    Texts are lowercased and left-padded with spaces, so one n-gram ends at every character.
    """
    chars, offsets = code_points(pc.utf8_lower(texts))
    text_starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    hashes = np.zeros(len(chars), np.uint32)
    padding_hash = np.zeros(1, np.uint32)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = padding_hash
        hashes = (hashes + chars) * HASH_MULTIPLIER
        padding_hash = (padding_hash + ord(" ")) * HASH_MULTIPLIER
        yield (hashes >> (32 - BUCKET_BITS)).astype(np.intp), offsets
