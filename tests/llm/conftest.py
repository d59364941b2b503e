"""Shared tokenizer fixtures for the corpus tests."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from quaywatch.llm.queries import END_OF_DOCUMENT_ID, word_tokenizer
from quaywatch.llm.word_tokens import DocumentTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_dir) -> DocumentTokenizer:
    return word_tokenizer(spark, tokenizer_dir)


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document with the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")

    def encode(text: str | None) -> list[int]:
        return [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]

    return encode
