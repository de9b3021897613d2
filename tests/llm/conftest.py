"""Fixtures for the corpus operators."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from platesift.llm.pieces import DEFAULT_MODEL


@pytest.fixture(scope="session")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force small inputs through the shuffle joins and salted joins used for large ones."""
    monkeypatch.setattr("platesift.llm.cluster.BROADCAST_VALUES", -1)
    monkeypatch.setattr("platesift.operators.joins.ROWS_PER_SALT", 5)
