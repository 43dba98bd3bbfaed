"""Shared helpers of the corpus tests. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, wordless, repeated and very long texts; a column named like an output."""
    texts = [None, "", " \n\t ", "one", "One", "a b c d e f", "a b c d e f", "é ß 日本 word " * 20_000, "#|% $$", "<|endoftext|> x  y\n\n z"]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", 5, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
