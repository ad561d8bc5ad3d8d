"""Convert non-null Arrow string arrays to ragged arrays of bytes, code points, words or lines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from auditweir.llm import ragged

HASH_SEED = 42


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of each string."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the raw bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offsets of each string."""
    points = np.frombuffer(
        str(byte_view(strings)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, ragged.lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string, bit-identical to Spark's `xxhash64`."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into dictionary-encoded tokens. Text `i` is `distinct[ids[offsets[i]:offsets[i + 1]]]`.

    Most tokens repeat, so computing a value per distinct token is much cheaper than computing it per occurrence.
    """

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values`, which has one value per distinct token, over the tokens of each text."""
        return ragged.segment_sum(token_values[self.ids], self.offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words with the offsets of each text."""
    pieces = pc.ascii_split_whitespace(texts)
    return _filter_pieces(pieces, pc.not_equal(pieces.flatten(), ""))


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(*split_words(texts))


def tokenize_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lines, dropping blank lines."""
    pieces = pc.split_pattern(texts, "\n")
    return TokenizedTexts.of(
        *_filter_pieces(
            pieces, pc.not_equal(pc.ascii_trim_whitespace(pieces.flatten()), "")
        )
    )


def _filter_pieces(
    pieces: pa.ListArray, mask: pa.BooleanArray
) -> tuple[pa.Array, np.ndarray]:
    counts = ragged.segment_sum(
        mask.to_numpy(zero_copy_only=False), pieces.offsets.to_numpy()
    )
    return pieces.flatten().filter(mask), ragged.lengths_to_offsets(counts)
