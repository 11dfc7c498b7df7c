"""Tokenizer path and join configuration fixtures for the corpus tests."""

import pytest

from flagfall.llm import queries
from flagfall.llm.shipping import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_tokenizer():
    return tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables exercise the salted join path."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
