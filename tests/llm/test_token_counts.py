"""Check unigram token counts against ``tokenizers`` and SentencePiece using the same vocabulary."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from blotter.llm import token_counts
from blotter.llm.queries import PIECE_MODEL, get_tokenizer_path, unigram_token_counts
from blotter.llm.token_counts import PieceCounter, count_tokens
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    read_rows,
    add_conflicting_columns,
)

MODEL_BYTES = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
COUNTER = PieceCounter(MODEL_BYTES)


@pytest.fixture(scope="module")
def library_count():
    """Return a ``tokenizers``-based counter. SentencePiece misses the best path when scores are this far apart."""
    processor = SentencePieceProcessor(model_proto=MODEL_BYTES)
    pieces = [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
    ]
    model = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text))) if text else 0


def build_unigram_model(scores):
    """Serialize a synthetic unigram model without byte fallback pieces."""
    model = b""
    for piece, score, piece_type in [
        ("<unk>", 0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]:
        entry = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        model += bytes([0x0A, len(entry)]) + entry
    return model


def test_query_matches_reference_tokenizer(spark, sample_dir, library_count):
    expected = [
        (doc_id, library_count(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(unigram_token_counts(spark, sample_dir), expected)


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.sampled_from("abethin  \n\t.1é漢🙂▁")
        | st.characters(codec="utf-8", exclude_characters="<")
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(library_count, text):
    assert COUNTER.count_all(pa.array([text])) == [library_count(text)]


def test_special_token_literals_are_treated_as_plain_text():
    text = "say <s> or <0x41> and <unk>"
    processor = SentencePieceProcessor(model_proto=MODEL_BYTES)
    normal_piece_ids = range(processor.piece_to_id("<0xFF>") + 1, len(processor))
    model = Unigram(
        [
            (processor.id_to_piece(piece_id), processor.get_score(piece_id))
            for piece_id in normal_piece_ids
        ],
        0,
        False,
    )
    assert COUNTER.count_all(pa.array([text])) == [
        len(model.tokenize(processor.normalize(text)))
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.text("aab z", max_size=30),
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(scores, text):
    model = build_unigram_model(scores)
    token_ids = SentencePieceProcessor(model_proto=model).encode(text)
    assert PieceCounter(model).count_all(pa.array([text])) == [len(token_ids)]


def test_cache_eviction_does_not_change_counts(monkeypatch, library_count):
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARACTERS", 8)
    text = "the others then gathered the other things " * 3
    assert PieceCounter(MODEL_BYTES).count_all(pa.array([text])) == [
        library_count(text)
    ]


def test_preserves_edge_case_rows(spark, library_count):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens"
    )
    assert collect_column_by_doc_id(
        count_tokens(docs_df, get_tokenizer_path(PIECE_MODEL)), "n_tokens"
    ) == list(map(library_count, EDGE_CASE_TEXTS))
    assert (
        collect_rows(count_tokens(docs_df.limit(0), get_tokenizer_path(PIECE_MODEL)))
        == []
    )
