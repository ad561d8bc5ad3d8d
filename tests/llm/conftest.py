from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from auditweir.llm.byte_bpe import ByteVocabulary
from auditweir.llm.merges import resolve_tokenizer_path
from auditweir.llm.queries import BYTE_VOCABULARY_FILE, PIECE_VOCABULARY_FILE
from auditweir.llm.token_counts import PieceVocabulary


@pytest.fixture(scope="session")
def sample_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def byte_vocabulary() -> ByteVocabulary:
    return ByteVocabulary.load(resolve_tokenizer_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="session")
def piece_vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load(resolve_tokenizer_path(PIECE_VOCABULARY_FILE))
