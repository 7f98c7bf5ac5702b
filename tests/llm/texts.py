"""Synthetic texts and helpers for the tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

_SYLLABLES = "ka lo mi re tu sen dor vi an el pho ir us ben ta".split()


def generate_text(n_words: int, seed: object) -> str:
    """Generate seeded random pseudo-words, so that long n-grams are unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "It's 3.14 o'clock;  they'LL say \"hi\"  \n\n  twice \r\n",
    "Ünïcödé ÉCOLE İstanbul ΟΔΟΣ é ﬁ ① 梦见 😀👍🏽 \U0010ffff",
    "nul\x00byte \x7f a\x7f \x1c\x1f no\xa0break\x85next line　wide ▁block",
    "<|endoftext|>a<|endoftext|><|startoftext|> <s> </s> <unk> <0x41> <|endoftext",
    "new letters: a՘b,࢏ \U00011de0 1",
    "a" * 5000,
    "x" + " " * 3001 + "y",
    "ab" * 1500 + "=" * 777,
    generate_text(30_000, "long"),
]


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def index_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
