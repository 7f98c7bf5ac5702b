from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tallyhouse.llm import bpe
from tallyhouse.llm.token_counts import load_piece_rules
from tallyhouse.llm.vocabularies import BYTE_BPE_FILE, PIECE_BPE_FILE, vocabulary_path


@pytest.fixture(scope="session")
def documents(table) -> Callable[[list], DataFrame]:
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts with IDs assigned from 0."""

    def build_documents(rows: list) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        return table(pairs, "doc_id long, text string").coalesce(3)

    return build_documents


@pytest.fixture(scope="session")
def byte_bpe(spark) -> bpe.ByteBpe:
    return bpe.load_model(spark, vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def piece_rules(spark):
    return load_piece_rules(spark, vocabulary_path(PIECE_BPE_FILE))
