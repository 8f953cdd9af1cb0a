"""Fixtures for tokenizers and sample document texts."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reviewpulse.llm.byte_pairs import BytePairTokenizer
from reviewpulse.llm.queries import BYTE_PAIR_MODEL
from reviewpulse.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def byte_pairs() -> BytePairTokenizer:
    return BytePairTokenizer.load(vocabulary_path(BYTE_PAIR_MODEL))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that maps a full text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_PAIR_MODEL))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
