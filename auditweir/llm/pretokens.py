"""Pre-tokenization: split texts into the spans within which byte-level BPE merges are applied."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from auditweir.llm import ragged
from auditweir.llm.texts import TokenizedTexts, binary_array, byte_view, code_points

# The pre-tokenization pattern used by the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
REGEX_CHUNK_BYTES = 1 << 17

# Hex code points of letters and numbers assigned after Unicode 16.0. tiktoken treats them as neither.
AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

Splitter = Callable[[pa.Array], TokenizedTexts]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that splits texts into the matches of `pattern`.

    `SPLIT_PATTERN` uses a vectorized implementation based on Unicode 16.0 character classes.
    Any other pattern is matched one text at a time, with the semantics of the `regex` package.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_char_class, kind_of=_build_char_class_table())
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    return partial(_split_by_regex, pattern=pattern)


def _build_char_class_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    for span in AFTER_UNICODE_16.split():
        first, _, last = span.partition("-")
        char_classes[int(first, 16) : int(last or first, 16) + 1] = OTHER
    return char_classes


def _split_by_char_class(texts: pa.Array, kind_of: np.ndarray) -> TokenizedTexts:
    data, offsets = byte_view(texts)
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    np.place(
        is_boundary, is_boundary.copy(), _word_starts(*code_points(texts), kind_of)
    )
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _word_starts(
    codepoints: np.ndarray, offsets: np.ndarray, kind_of: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a `SPLIT_PATTERN` match, plus a trailing True for the end of input."""
    char_classes = kind_of[codepoints]
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a plain space, it becomes the word's prefix.
    precedes_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= precedes_word
    is_word_start[1:-1] &= ~(precedes_word & (codepoints[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_word_start[:-1] & (codepoints == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for shift, letter in enumerate(suffix, 1):
            positions = positions[~is_text_start[positions + shift]]
            positions = positions[codepoints[positions + shift] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _split_by_regex(texts: pa.Array, pattern: str) -> TokenizedTexts:
    find_all = regex.compile(pattern).findall
    chunks, counts = [], []
    for chunk_slice in ragged.chunk_slices(byte_view(texts)[1], REGEX_CHUNK_BYTES):
        matches = [find_all(text) for text in texts[chunk_slice].to_pylist()]
        chunks.append(pa.array(list(chain.from_iterable(matches)), pa.large_string()))
        counts.extend(map(len, matches))
    return TokenizedTexts.of(
        pa.concat_arrays(chunks), ragged.lengths_to_offsets(counts)
    )
