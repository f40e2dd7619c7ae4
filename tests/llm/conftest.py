"""Shared fixtures for the training-data operator tests."""

from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from martloom.llm.queries import TOKENIZER
from martloom.llm.tokenizer import resolve_tokenizer_path
from martloom.session import setting
from tests.llm.texts import TextGenerator


@pytest.fixture
def prose() -> TextGenerator:
    return TextGenerator(0)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return resolve_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes a whole text to reference token IDs with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Shrink Arrow batches so that related rows land in different batches, as in a large table."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield
