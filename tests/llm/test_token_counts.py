from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import count_tokens_batch, count_tokens
from tallyhouse.llm.transducer import PieceRules, Transducer
from tallyhouse.llm.vocabularies import PIECE_BPE_FILE, vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, load_sample_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def transducer(piece_rules) -> Transducer:
    return Transducer(piece_rules)


def expected_token_counts(tokenizer, texts: dict) -> list[tuple]:
    non_null_texts = {doc_id: text or "" for doc_id, text in texts.items()}
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in non_null_texts.items()
    ]


def test_edge_case_texts_match_sentencepiece(documents, piece_rules, library):
    counts_df = count_tokens(documents(EDGE_CASE_TEXTS), piece_rules).drop("text")
    assert_same_rows(
        counts_df, expected_token_counts(library, dict(enumerate(EDGE_CASE_TEXTS)))
    )


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("ae th=-\r▁", max_size=200), min_size=1, max_size=5
    ),
    chunk_length=st.sampled_from([1, 2, 7, 32]),
)
def test_counts_are_independent_of_chunk_length(
    transducer, library, texts, chunk_length
):
    expected = [len(library.encode(text)) for text in texts]
    assert count_tokens_batch(transducer, texts, chunk_length).tolist() == expected


def test_concatenated_vocabulary_pieces_match_sentencepiece(transducer, library):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    random.Random(0).shuffle(pieces)
    texts = ["".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)]
    assert count_tokens_batch(transducer, texts).tolist() == list(
        map(len, library.encode(texts))
    )


@pytest.mark.parametrize("unit", [" ", "a", "-", "ha", "abc"])
def test_handles_long_runs_where_state_never_converges(transducer, library, unit):
    text = "x" + unit * 100_003
    assert count_tokens_batch(transducer, [text], 50)[0] == len(library.encode(text))


def test_later_character_can_undo_earlier_merge():
    rules = PieceRules(
        {"bc": 1, "ab": 2, "abcd": 4, "bcd": 3} | dict.fromkeys("▁abcd", 9)
    )
    texts = ["ab", "abc", "abcd", "abé"]
    # Expected tokens, including the leading space: [▁, ab], [▁, a, bc], [▁, abcd], [▁, ab, two byte tokens].
    assert count_tokens_batch(Transducer(rules), texts, 2).tolist() == [2, 3, 2, 4]


def test_rejects_piece_ranked_before_its_subpiece():
    with pytest.raises(ValueError, match="rank before"):
        PieceRules({"abc": 1, "ab": 2} | dict.fromkeys("abc", 9))


def test_query_matches_sentencepiece(spark, data_dir, library):
    expected = [
        (*row, row[2] > 4096)
        for row in expected_token_counts(library, load_sample_texts(data_dir))
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)
