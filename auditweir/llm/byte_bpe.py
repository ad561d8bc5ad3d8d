"""Byte-level BPE that applies each merge once, in rank order, to the words of many documents at a time.

Each task deduplicates words within chunks of `ENCODE_CHUNK_BYTES` of text. Deduplicating across the whole table would
save some merge work, but would require shuffling every word of every document to restore the token order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditweir.llm import ragged
from auditweir.llm.frames import with_computed_columns, compute_columns, share
from auditweir.llm.merges import MergeTable
from auditweir.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter
from auditweir.llm.texts import binary_array, byte_view

ENCODE_CHUNK_BYTES = 4 << 20
PACKED_ID_DTYPE = np.dtype("<u4")
NO_POSITION = -1


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: token bytes by id, single-byte token ids, the merge table and the pre-tokenizer."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    split: Splitter

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Build a vocabulary with ranks as token ids. Raise `ValueError` if BPE training could not produce them."""
        single_bytes = [bytes([byte]) for byte in range(256)]
        merges = MergeTable.of(ranks, ranks)
        if not all(token in ranks for token in single_bytes) or len(merges.rank) != len(
            ranks
        ) - len(single_bytes):
            raise ValueError(
                "the vocabulary must hold every byte, and otherwise only tokens that merging reaches"
            )
        byte_ids = np.array([ranks[token] for token in single_bytes], np.int32)
        if any(
            np.any((part > merges.product) & ~np.isin(part, byte_ids))
            for part in (merges.left, merges.right)
        ):
            raise ValueError("a token is ranked before one of its parts")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        return cls(tokens, byte_ids, merges, make_splitter(pattern))


def encode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add the `token_ids` array and `n_tokens` columns without a shuffle.

    Each match of the vocabulary's pattern is encoded independently, regardless of length. When identical pairs overlap,
    the leftmost is merged. Special tokens are neither added nor recognised, and null or empty text produces no ids.
    Duplicate rows are preserved, and other columns pass through unless an output column has the same name.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)

    def encode_chunk(texts: pa.Array) -> list:
        ids, offsets = encode_batch(texts, get_vocabulary())
        return [pa.ListArray.from_arrays(offsets, ids), np.diff(offsets)]

    return with_computed_columns(
        docs, encode_chunk, "token_ids array<int>, n_tokens long", ENCODE_CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode the `token_ids` array into a binary `decoded` column, which may end with a partial character.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    get_vocabulary = share(df.sparkSession, vocabulary)

    def decode_chunk(id_lists: pa.Array) -> list:
        id_lists = id_lists.fill_null([NO_POSITION])
        offsets = ragged.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return [
            decode_batch(
                id_lists.flatten().fill_null(NO_POSITION).to_numpy(),
                offsets,
                get_vocabulary(),
            )
        ]

    return df.drop("decoded").select(
        "*",
        compute_columns(
            decode_chunk, "decoded binary", col("token_ids").cast("array<long>")
        ),
    )


def round_trip(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode and decode in one pass, adding `packed_ids`, `n_tokens` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)

    def round_trip_chunk(texts: pa.Array) -> list:
        ids, offsets = encode_batch(texts, get_vocabulary())
        return [
            binary_array(ids.astype(PACKED_ID_DTYPE), offsets),
            np.diff(offsets),
            decode_batch(ids, offsets, get_vocabulary()),
        ]

    return with_computed_columns(
        docs,
        round_trip_chunk,
        "packed_ids binary, n_tokens long, decoded binary",
        ENCODE_CHUNK_BYTES,
    )


def encode_batch(
    texts: pa.Array, vocabulary: ByteVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all texts and the per-text offsets."""
    words = vocabulary.split(texts)
    word_bytes, offsets = byte_view(words.distinct)
    ids, offsets = _apply_merges(
        vocabulary.byte_ids[word_bytes], offsets, vocabulary.merges
    )
    encoded_words = pa.LargeListArray.from_arrays(offsets, ids)
    return encoded_words.take(
        words.ids
    ).flatten().to_numpy(), ragged.lengths_to_offsets(words.totals(np.diff(offsets)))


def decode_batch(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: ByteVocabulary
) -> pa.Array:
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(b"", tokens.type)
    )
    return joined.cast(pa.binary())


class _PairIndex:
    """An inverted index from each mergeable pair to the positions where it has been seen."""

    def __init__(self, merges: MergeTable):
        self._merges = merges
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        merge_ids = self._merges.find(left, right)
        entries = np.sort((merge_ids << 32 | positions)[merge_ids >= 0])
        if not len(entries):
            return
        merge_ids = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *(np.flatnonzero(merge_ids[1:] != merge_ids[:-1]) + 1).tolist()]
        for merge_id, start, end in zip(
            merge_ids[starts].tolist(), starts, [*starts[1:], len(entries)], strict=True
        ):
            if merge_id not in self._postings:
                heapq.heappush(self._due, merge_id)
            self._postings.setdefault(merge_id, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (merge id, positions) in rank order, including merges added mid-iteration. Positions may be stale."""
        while self._due:
            merge_id = heapq.heappop(self._due)
            yield merge_id, np.concatenate(self._postings.pop(merge_id))


def _apply_merges(
    ids: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to words given as byte ids. Each word is a doubly linked list to avoid shifting elements."""
    next_pos = np.arange(1, len(ids) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    non_empty = offsets[1:] > offsets[:-1]
    next_pos[offsets[1:][non_empty] - 1] = prev_pos[offsets[:-1][non_empty]] = (
        NO_POSITION
    )
    index = _PairIndex(merges)
    to_index = np.flatnonzero(next_pos != NO_POSITION)
    index.add(to_index, ids[to_index], ids[to_index + 1])
    for merge_id, positions in index.drain():
        left = merges.left[merge_id]
        right = merges.right[merge_id]
        product = merges.product[merge_id]
        positions = positions[
            (ids[positions] == left) & (ids[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        predecessors = prev_pos[positions]
        ids[positions], ids[right_positions], next_pos[positions] = (
            product,
            NO_POSITION,
            successors,
        )
        with_successor = positions[successors != NO_POSITION]
        prev_pos[next_pos[with_successor]] = with_successor
        # Skip predecessors that were just merged themselves, as they are already in `with_successor`.
        to_index = np.concatenate(
            (
                with_successor,
                predecessors[
                    (predecessors != NO_POSITION) & (ids[predecessors] != product)
                ],
            )
        )
        index.add(to_index, ids[to_index], ids[next_pos[to_index]])
    has_token = ids != NO_POSITION
    return ids[has_token], ragged.lengths_to_offsets(
        ragged.segment_sum(has_token, offsets)
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping identical pairs such as `aaaa`."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
