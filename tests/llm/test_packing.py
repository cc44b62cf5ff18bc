"""Check sequence packing against a naive best-fit decreasing implementation and with round-trip tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.packing import (
    WINDOW,
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    pack_chunks,
)
from blotter.llm.queries import WORD_TOKENIZER, packed_pieces, get_tokenizer_path
from blotter.session import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    read_rows,
    add_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def tokenize_and_chunk(rows, window):
    for doc_id, text in rows:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def compute_best_fit_fill_levels(lengths, window):
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (level for level in fill_levels if level + length <= window), default=None
        )
        if best_fit is None:
            fill_levels.append(length)
        else:
            fill_levels[fill_levels.index(best_fit)] += length
    return sorted(fill_levels)


def assert_best_fit_packing(placements, window):
    """Assert that the ``(sequence_id, offset, length)`` chunk placements form a contiguous best-fit packing."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    assert sorted(fill_levels.values()) == compute_best_fit_fill_levels(
        [length for *_, length in placements], window
    )


def test_query_packs_each_token_exactly_once(spark, sample_dir):
    result = packed_pieces(spark, sample_dir).toArrow()
    chunks = tokenize_and_chunk(
        read_rows(sample_dir, "documents", "doc_id", "text"), WINDOW
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), n_tokens)
        for doc_id, start, length, n_tokens, ids in chunks
    ]
    assert_same_rows(result.select(range(5)), expected)
    assert_best_fit_packing(
        collect_rows(result.select(["sequence_id", "offset", "length"])), WINDOW
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 40))
def test_histogram_based_plan_matches_naive_packing(lengths, window):
    placements, ranks = [], Counter()
    for step in best_fit_decreasing(Counter(lengths), window):
        assert step.first_rank == ranks[step.length]
        ranks[step.length] += step.sequences * step.each
        for chunk_index in range(step.sequences * step.each):
            sequence_index, slot = divmod(chunk_index, step.each)
            placements.append(
                (
                    step.first_sequence + sequence_index,
                    step.filled + slot * step.length,
                    step.length,
                )
            )
    assert ranks == Counter(lengths)
    assert_best_fit_packing(placements, window)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(3)
    counts = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, WINDOW + 1)
    }
    assert len(list(best_fit_decreasing(counts, WINDOW))) < 10 * WINDOW


def test_edge_case_and_duplicate_rows_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(77, "the same row, many times over")] * 200,
    ]
    chunks_df = chunk_documents(
        add_conflicting_columns(
            create_documents_df_with_ids(spark, rows), "ids", "length", "id"
        ),
        TOKENIZER_PATH,
        window=100,
    )
    packed_df = pack_chunks(
        add_conflicting_columns(
            chunks_df, "offset", "rank", "bucket", "piece", "count"
        ),
        window=100,
    )
    table = packed_df.toArrow()
    assert_same_rows(table.select(range(5)), tokenize_and_chunk(rows, 100))
    assert_best_fit_packing(
        collect_rows(table.select(["sequence_id", "offset", "length"])), 100
    )

    sequences = dict(
        collect_rows(
            assemble_sequences(packed_df, window=100).select("sequence_id", "ids")
        )
    )
    for chunk in table.to_pylist():
        assert sequences[chunk["sequence_id"]].startswith(
            chunk["ids"], 4 * chunk["offset"]
        )


def test_pads_only_non_power_of_two_lengths(spark):
    def encode_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 1, 2, 8, encode_ids(6, 1)),
        (0, 0, 1, 7, encode_ids(1)),
        (1, 0, 4, 9, encode_ids(2, 3, 4, 1)),
    ]
    packed_df = create_local_dataframe(
        spark,
        rows,
        "sequence_id long, offset long, length long, doc_id long, ids binary",
    )
    expected = [
        (0, 3, [7, 8], [0, 1], encode_ids(1, 6, 1, 5, 5, 5, 5, 5)),
        (1, 4, [9], [0], encode_ids(2, 3, 4, 1)),
    ]
    assert_same_rows(assemble_sequences(packed_df, window=8, pad_id=5), expected)


def test_empty_corpus_returns_no_sequences(spark):
    assert (
        collect_rows(
            assemble_sequences(
                pack_chunks(
                    chunk_documents(create_documents_df(spark, []), TOKENIZER_PATH)
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError):
        list(best_fit_decreasing({length: 1}, 8))
