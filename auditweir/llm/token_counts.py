"""Token counting for SentencePiece BPE models, with merges vectorised across all pre-tokens in a batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from auditweir.llm import ragged
from auditweir.llm.frames import with_computed_columns, share
from auditweir.llm.merges import MergeTable, merge_sequence, pair_keys
from auditweir.llm.texts import TokenizedTexts, binary_array, byte_view, code_points

SPACE_MARK = "▁"
# A single character's symbol id is its code point. Ids for longer pieces start after the last code point.
FIRST_MERGED_SYMBOL = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
COUNT_CHUNK_BYTES = 2 << 20
# Each merge takes one iteration, so rare longer sequences (e.g. a run of one character) use a heap-based merge.
MAX_VECTORISED_LENGTH = 512
NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model's pieces and their merge ranks, with space markers replaced by plain spaces.

    `letters` holds the single-character pieces, and `joinable` the adjacent character pairs that occur in any piece.
    """

    ranks: dict[str, int]
    merges: MergeTable
    letters: np.ndarray
    joinable: pd.Index

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Load a BPE model. It must have byte fallback and apply no normalisation other than adding a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = list(range(model.vocab_size()))
        is_reserved = np.any(
            [
                check(piece_ids)
                for check in (model.is_control, model.is_unknown, model.is_byte)
            ],
            axis=0,
        )
        regular_ids = np.flatnonzero(~is_reserved).tolist()
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(regular_ids)
        ]
        probe = "Ａ  B\t"
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK) or not any(
            model.is_byte(piece_ids)
        ):
            raise ValueError(f"{path} normalises text or has no byte fallback")
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        _, score_ranks = np.unique(
            -np.array(model.get_score(regular_ids)), return_inverse=True
        )
        ranks = dict(zip(pieces, score_ranks.tolist(), strict=True))
        symbols = {piece: FIRST_MERGED_SYMBOL + i for i, piece in enumerate(pieces)}
        symbols |= {char: ord(char) for char in set("".join(pieces))}
        points, offsets = code_points(pa.array(pieces))
        joinable_pairs = np.delete(
            pair_keys(points[:-1], points[1:]), offsets[1:-1] - 1
        )
        single_chars = np.array([ord(piece) for piece in pieces if len(piece) == 1])
        return cls(
            ranks,
            MergeTable.of(ranks, symbols),
            single_chars,
            pd.Index(np.unique(joinable_pairs)),
        )


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` without shuffling or materializing a document's token ids.

    Text is not truncated, no BOS or EOS token is added, and a literal `<s>` is treated as plain text. Among pairs of
    equal rank, the leftmost merges first. Null and empty texts have zero bytes and tokens. Duplicate rows are
    preserved, and other columns pass through unless an output column has the same name.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)

    def compute_counts(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            count_batch(texts, get_vocabulary()),
        ]

    return with_computed_columns(
        docs, compute_counts, "n_bytes long, n_tokens long", COUNT_CHUNK_BYTES
    )


def count_batch(texts: pa.Array, vocabulary: PieceVocabulary) -> np.ndarray:
    words = _words_with_spaces(texts)
    points, word_offsets = code_points(words.distinct)
    # Characters that are never adjacent in any piece cannot be merged, so also split pre-tokens between them.
    is_boundary = np.ones(len(points) + 1, bool)
    is_boundary[1:-1] = (
        vocabulary.joinable.get_indexer(pair_keys(points[:-1], points[1:])) < 0
    )
    is_boundary[word_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(offsets)
    is_short = lengths <= MAX_VECTORISED_LENGTH
    counts = np.zeros(len(lengths), np.int64)
    counts[is_short] = _merge_vectorised(
        points[np.repeat(is_short, lengths)].astype(np.int32),
        lengths[is_short],
        vocabulary,
    )
    for i in np.flatnonzero(~is_short):
        sequence = points[offsets[i] : offsets[i + 1]].tobytes().decode("utf-32-le")
        parts = merge_sequence(sequence, vocabulary.ranks)
        counts[i] = sum(
            1 if part in vocabulary.ranks else len(part.encode()) for part in parts
        )
    return words.totals(
        ragged.segment_sum(counts, np.searchsorted(offsets, word_offsets))
    )


def _words_with_spaces(texts: pa.Array) -> TokenizedTexts:
    """Prepend a space to each non-empty text and split before every run of spaces."""
    data, offsets = byte_view(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = offsets[1:] > offsets[:-1]
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + ragged.lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        binary_array(data, word_offsets).view(pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def _merge_vectorised(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    """Return the token count of each sequence.

    Each iteration merges the lowest-ranked pair in every active sequence and drops sequences with no merges left.
    """
    merges = vocabulary.merges
    shifted_ranks = np.append(merges.rank, NO_RANK).astype(np.int64) << 32
    counts = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    # The candidate merge of each symbol with its right neighbour. The last symbol in a sequence has none.
    merge_ids = merges.find(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = ragged.lengths_to_offsets(lengths)
        merge_ids[offsets[1:] - 1] = -1
        best_merges = np.minimum.reduceat(
            shifted_ranks[merge_ids] | np.arange(len(symbols)), offsets[:-1]
        )
        finished = best_merges >> 32 == NO_RANK
        drop_mask = np.repeat(finished, lengths)
        symbol_token_counts = _tokens_per_symbol(symbols[drop_mask], vocabulary)
        counts[active[finished]] = ragged.segment_sum(
            symbol_token_counts, ragged.lengths_to_offsets(lengths[finished])
        )

        merge_positions = best_merges[~finished] & 0xFFFFFFFF
        symbols[merge_positions], drop_mask[merge_positions + 1] = (
            merges.product[merge_ids[merge_positions]],
            True,
        )
        keep_positions = np.flatnonzero(~drop_mask)
        symbols = symbols[keep_positions]
        merge_ids = merge_ids[keep_positions]
        active = active[~finished]
        lengths = lengths[~finished] - 1
        merge_positions += (
            ragged.lengths_to_offsets(lengths)[:-1] - offsets[:-1][~finished]
        )
        stale_positions = np.concatenate((merge_positions - 1, merge_positions))
        merge_ids[stale_positions] = merges.find(
            symbols[stale_positions], symbols.take(stale_positions + 1, mode="wrap")
        )
    return counts


def _tokens_per_symbol(symbols: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Return each symbol's token count: 1 for a vocabulary piece, otherwise its UTF-8 length (byte fallback)."""
    is_piece = (symbols >= FIRST_MERGED_SYMBOL) | np.isin(
        symbols, vocabulary.letters, kind="table"
    )
    return np.where(
        is_piece, 1, 1 + np.searchsorted(UTF8_LENGTH_THRESHOLDS, symbols, "right")
    )
