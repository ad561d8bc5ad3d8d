"""Repetition-based quality filters that measure the fraction of a text covered by duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditweir.llm import ragged
from auditweir.llm.frames import with_computed_columns
from auditweir.llm.texts import (
    TokenizedTexts,
    byte_view,
    tokenize_lines,
    tokenize_words,
)

SYMBOLS = b"#*$%&|<>"
BASE_NGRAM_LENGTH = 3
ROLLING_HASH_BASE = np.uint64(0x100000001B3)

# Maximum fraction of a text that duplicate n-grams (by length) and duplicate lines may cover. The thresholds are
# twice those of Rae et al. (2021) because the first occurrence is counted as well.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
LINE_LIMIT = 0.40


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Add repetition metrics and quality flags for each text, in a single pass without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence;
    - `dup_line_coverage` and `dup_<n>gram_coverage`: the fraction of characters in repeated lines and n-grams;
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated;
    - `kept`: not `base_failed`, and no coverage above its limit. A value exactly at a limit passes.

    Null, empty and blank texts score zero on every metric, so they fail the minimum word count. Each row, including
    duplicates, is evaluated independently on its full text. Other columns pass through unless an output column has
    the same name.
    """
    if min(ngram_limits, default=1) < 1:
        raise ValueError("n-gram lengths must be positive")
    lengths = sorted(ngram_limits)
    limits = {"dup_line_coverage": line_limit} | {
        f"dup_{n}gram_coverage": ngram_limits[n] for n in lengths
    }
    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([counts_schema, *(f"{name} double" for name in limits)])
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_rules = reduce(
        and_, (col(name) <= limit for name, limit in limits.items()), ~base_failed
    )
    metrics_df = with_computed_columns(
        docs.drop("base_failed", "kept"),
        partial(_compute_quality_metrics, lengths=lengths),
        schema,
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_quality_metrics(
    texts: pa.Array, lengths: Sequence[int]
) -> list[np.ndarray]:
    words = tokenize_words(texts)
    char_offsets = ragged.lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.ids]
    )
    word_chars = np.diff(char_offsets[words.offsets])
    covered_words, covered_chars = {}, {}
    for n, starts in _repeated_ngrams(words, sorted({BASE_NGRAM_LENGTH, *lengths})):
        # Clip each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.ids)))
        text_offsets = np.searchsorted(starts, words.offsets)
        covered_words[n] = ragged.segment_sum(ends - starts, text_offsets)
        covered_chars[n] = ragged.segment_sum(
            char_offsets[ends] - char_offsets[starts], text_offsets
        )
    word_bytes, offsets = byte_view(words.distinct)
    symbol_counts = words.totals(
        ragged.segment_sum(np.isin(np.arange(256), list(SYMBOLS))[word_bytes], offsets)
    )
    dup_lines, line_coverage = _repeated_lines(tokenize_lines(texts))
    coverages = [covered_chars[n] / np.maximum(word_chars, 1) for n in lengths]
    return [
        words.counts,
        word_chars,
        symbol_counts,
        dup_lines,
        covered_words[BASE_NGRAM_LENGTH],
        line_coverage,
        *coverages,
    ]


def _repeated_ngrams(
    words: TokenizedTexts, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n in `lengths` (ascending) with the start positions of the n-grams that repeat within their text.

    The rolling hash at each position is extended from one length to the next. An n-gram can only repeat if its
    prefix does, so few positions are left to hash after the shortest length.
    """
    text_ids = ragged.segment_ids(words.counts)
    starts = np.arange(len(words.ids))
    remaining_words = words.offsets[1:][text_ids] - starts
    word_hashes = ragged.splitmix64(np.arange(len(words.distinct)))[words.ids]
    rolling_hashes = ragged.splitmix64(~np.arange(len(words.counts)))[text_ids]
    prefix_length = 0
    for n in lengths:
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = rolling_hashes[in_bounds]
        for offset in range(prefix_length, n):
            rolling_hashes = (
                rolling_hashes * ROLLING_HASH_BASE + word_hashes[starts + offset]
            )
        sorted_hashes = np.sort(rolling_hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        is_repeated = pc.is_in(rolling_hashes, duplicate_hashes).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        prefix_length = n
        yield n, starts


def _repeated_lines(lines: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate line count and the fraction of its line characters in repeated lines.

    The count excludes first occurrences; the fraction includes them.
    """
    num_distinct = max(len(lines.distinct), 1)
    keys, counts = np.unique(
        ragged.segment_ids(lines.counts) * num_distinct + lines.ids, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(lines.offsets)) * num_distinct)
    chars = counts * pc.utf8_length(lines.distinct).to_numpy()[keys % num_distinct]
    coverage = ragged.segment_sum(chars * (counts > 1), offsets) / np.maximum(
        ragged.segment_sum(chars, offsets), 1
    )
    return ragged.segment_sum(counts - 1, offsets), coverage
