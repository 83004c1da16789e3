"""Fixtures of the corpus operator tests, beside those of the folder above."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def small_tables() -> str:
    """The smallest set of tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
