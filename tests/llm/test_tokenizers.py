"""Test encoding and token counts against the reference libraries, tiktoken and SentencePiece."""

from __future__ import annotations

import base64
import random
import struct
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken

from auditweir.llm import byte_bpe, pretokens, queries, token_counts
from auditweir.llm.merges import merge_sequence, resolve_tokenizer_path
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_texts,
    generate_prose,
)

STRESS_TEXTS = [
    *EDGE_CASE_TEXTS,
    "ab" * 20_000,
    "=" * 777 + "\r" * 9,
    generate_prose(random.Random(0), 3000, "dd"),
    *generate_random_texts(random.Random(0), 2000, "aab  \n\r'st▁é1.=-\x00😀語"),
]
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def piece_model():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_VOCABULARY_FILE)
    )


@pytest.mark.parametrize(
    "name", [queries.BYTE_VOCABULARY_FILE, "byte_bpe_50k.tiktoken"]
)
def test_stress_text_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = byte_bpe.ByteVocabulary.load(resolve_tokenizer_path(name))
    reference = reference_encoding(name)
    rows = collect_sorted_by_id(
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, STRESS_TEXTS), vocabulary), vocabulary
        )
    )
    assert [row["token_ids"] for row in rows] == [
        reference.encode_ordinary(text or "") for text in STRESS_TEXTS
    ]
    assert [row["decoded"] for row in rows] == [
        (text or "").encode() for text in STRESS_TEXTS
    ]
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_sample_document_token_digests_match_tiktoken(
    spark, data_dir, sample_documents
):
    reference = reference_encoding(queries.BYTE_VOCABULARY_FILE)
    expected = []
    for doc in sample_documents:
        ids = reference.encode_ordinary(doc["text"])
        digests = [
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        ]
        expected.append([doc["doc_id"], len(ids), *digests])
    assert [
        list(row.values())
        for row in collect_sorted_by_id(queries.encode_documents(spark, data_dir))
    ] == expected


@pytest.mark.parametrize("pattern", [pretokens.SPLIT_PATTERN, r"\p{N}{1,3}| ?\P{N}"])
def test_pretokenization_matches_regex_findall(pattern):
    fragments = [*"''stmdlrveS   \n\t\xa0\x1c1½.é語😀", "'re", "'ve", "'ll"]
    texts = [
        "",
        "'",
        "s",
        "'l",
        "l",
        "a ",
        "b",
        *generate_random_texts(random.Random(1), 20_000, fragments, longest=12),
        "'r",
    ]
    split = pretokens.make_splitter(pattern)
    for batch in (texts, [""], [" "], ["'"]):
        words = split(pa.array(batch))
        actual = pa.LargeListArray.from_arrays(
            words.offsets, words.distinct.cast(pa.string()).take(words.ids)
        )
        assert actual.to_pylist() == [regex.findall(pattern, text) for text in batch]


def test_letter_and_number_splitting_matches_tiktoken_across_unicode_versions():
    # With these merges, the token IDs show whether a character was merged with the preceding letter, digit or dot.
    pairs = [
        prefix + bytes([byte])
        for prefix in (b"a", b"1", b".")
        for byte in range(0xC2, 0xF5)
    ]
    ranks = SINGLE_BYTE_RANKS | {pair: 256 + index for index, pair in enumerate(pairs)}
    reference = tiktoken.Encoding(
        "pairs",
        pat_str=pretokens.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x80, sys.maxunicode + 1)))
    )
    text = "".join(
        f"a{character}1{character}.{character}\n" for character in characters
    )
    ids, _ = byte_bpe.encode_batch(pa.array([text]), byte_bpe.ByteVocabulary.of(ranks))
    assert np.array_equal(ids, reference.encode_ordinary(text))


def test_merges_apply_by_rank_then_left_to_right():
    vocabulary = byte_bpe.ByteVocabulary.of(
        SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    ids, offsets = byte_bpe.encode_batch(
        pa.array(["abc", "", "aaaaaaa", "aab"]), vocabulary
    )
    assert ids.tolist() == [97, 256, 259, 258, 97, 97, 257]
    assert offsets.tolist() == [0, 2, 2, 5, 7]


def test_unknown_or_null_token_ids_decode_to_null(spark):
    vocabulary = byte_bpe.ByteVocabulary.of(SINGLE_BYTE_RANKS | {b"ab": 300})
    cases = [
        ([300, 195], b"ab\xc3"),
        ([], b""),
        (None, None),
        ([97, None], None),
        ([299], None),
        ([301], None),
    ]
    rows = [
        {"doc_id": doc_id, "token_ids": ids} for doc_id, (ids, _) in enumerate(cases)
    ]
    decoded_df = byte_bpe.decode(
        make_df(spark, rows, "doc_id long, token_ids array<int>, decoded int"),
        vocabulary,
    )
    assert [
        (row["token_ids"], row["decoded"]) for row in collect_sorted_by_id(decoded_df)
    ] == cases


@pytest.mark.parametrize(
    "ranks",
    [
        {b"a": 0},
        SINGLE_BYTE_RANKS | {b"abc": 256},
        SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257},
    ],
)
def test_rejects_incomplete_or_misordered_merge_ranks(ranks):
    with pytest.raises(ValueError):
        byte_bpe.ByteVocabulary.of(ranks)


def test_stress_text_token_counts_match_sentencepiece(
    spark, piece_vocabulary, piece_model
):
    texts = [*STRESS_TEXTS, *(" " * num_spaces + "a" for num_spaces in range(1, 70))]
    rows = collect_sorted_by_id(
        token_counts.count_tokens(documents(spark, texts), piece_vocabulary)
    )
    expected = [
        (len((text or "").encode()), len(piece_model.encode(text or "")))
        for text in texts
    ]
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected


def test_sample_document_token_counts_match_sentencepiece(
    spark, data_dir, sample_documents, piece_model
):
    counts = [
        len(ids)
        for ids in piece_model.encode([doc["text"] for doc in sample_documents])
    ]
    rows = collect_sorted_by_id(queries.count_document_tokens(spark, data_dir))
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (count, count > 4096) for count in counts
    ]
    assert any(row["over_limit"] for row in rows)


def test_leftmost_pair_merges_first_on_rank_tie():
    assert merge_sequence("abc", {"ab": 1, "bc": 1}) == ["ab", "c"]
    assert merge_sequence("abc", {"ab": 1, "bc": 0}) == ["a", "bc"]
