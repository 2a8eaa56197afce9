"""Shared fixtures for the LLM operator tests."""

import pytest
from tokenizers import Tokenizer

from barflow.llm import jobs
from barflow.llm.vocabulary import resolve_vocabulary_path
from barflow.operators import joins


@pytest.fixture(params=["broadcast", "salted"])
def either_join_plan(request, monkeypatch):
    """Run a test with broadcast joins, then with the salted joins used for larger tables."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_vocabulary_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
