"""Shared corpus and tokenizer fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from reelscore.llm.queries import TOKENIZER
from reelscore.llm.tokens import tokenizer_path
from tests.llm.corpus import edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))
