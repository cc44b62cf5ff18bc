"""Compare scores with reference implementations of context-tree weighting (CTW) and a unigram model."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.llm.language_model import score_texts
from blotter.llm.queries import language_model_scores
from blotter.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    lower,
    create_documents_df_with_ids,
    read_rows,
    add_conflicting_columns,
    split_words,
)


def compute_expected_unigram_scores(rows, is_held_out):
    tokens = [[*split_words(lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if not is_held_out(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    for (doc_id, _), doc_tokens in zip(rows, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield doc_id, is_held_out(doc_id), len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


def get_bit_contexts(text, depth):
    """For each bit, yield the preceding bits in its byte, the preceding bytes (most recent first), and the bit."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def compute_ctw_probability(events, level, depth):
    """Return the CTW probability of a sequence of ``(context, bit)`` events as an exact fraction."""
    estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if level == depth or not events:
        return estimate
    context_bytes = {context[level] for context, _ in events}
    children = (
        [event for event in events if event[0][level] == byte] for byte in context_bytes
    )
    return (
        estimate
        + math.prod(
            compute_ctw_probability(child, level + 1, depth) for child in children
        )
    ) / 2


def compute_expected_ctw_score(text, train_texts, depth):
    train_events = [
        train_event
        for train_text in train_texts
        for train_event in get_bit_contexts(train_text, depth)
    ]
    score = 0.0
    for prefix, *event in get_bit_contexts(text, depth):
        events = [
            (context, bit)
            for train_prefix, context, bit in train_events
            if train_prefix == prefix
        ]
        score += math.log10(
            compute_ctw_probability([*events, event], 0, depth)
            / compute_ctw_probability(events, 0, depth)
        )
    return score


def test_query_matches_unigram_reference_and_compresses_held_out_text(
    spark, sample_dir
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    result = language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(
        result.select(range(6)),
        compute_expected_unigram_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
        ),
    )
    held_out_bpb = sorted(
        row["bits_per_byte"] for row in result.to_pylist() if row["held_out"]
    )
    assert held_out_bpb[len(held_out_bpb) // 2] < 3


@pytest.mark.parametrize(("depth", "common_keys"), [(0, 1_000), (2, 0), (4, 6)])
def test_scores_match_reference_for_each_key_lookup_strategy(spark, depth, common_keys):
    train_texts = ["abra Cadabra abra", "cadabra é", "cadabra é", None, "ab" * 20]
    texts = [*train_texts, "ABRA cad", "zq🙂 zq🙂", ""]
    result = score_texts(
        create_documents_df(spark, texts),
        F.col("doc_id") >= 5,
        depth=depth,
        common_keys=common_keys,
    )
    expected = [compute_expected_ctw_score(text, train_texts, depth) for text in texts]
    assert collect_column_by_doc_id(result, "score") == pytest.approx(
        expected, rel=1e-7
    )
    expected_bpb = [
        -score * math.log2(10) / (len(lower(text).encode()) + 1)
        for score, text in zip(expected, texts)
    ]
    assert collect_column_by_doc_id(result, "bits_per_byte") == pytest.approx(
        expected_bpb, rel=1e-7
    )
    assert_same_rows(
        result.select(result.columns[:6]),
        compute_expected_unigram_scores(
            [*enumerate(texts)], lambda doc_id: doc_id >= 5
        ),
    )


def test_scrambled_text_has_higher_bits_per_byte_than_held_out_text(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    held_out_texts = [
        text
        for _, text in collect_rows(docs.filter("doc_id < 20 and length(text) > 500"))
    ]
    scrambled = [
        (-1, "".join(random.Random(4).sample(text, len(text))))
        for text in held_out_texts
    ]
    scores = score_texts(
        docs.union(create_documents_df_with_ids(spark, scrambled)),
        F.col("doc_id") < 20,
        depth=2,
    )
    bpb_rows = collect_rows(
        scores.filter("held_out and n_tokens > 40").select("doc_id", "bits_per_byte")
    )
    assert max(bpb for doc_id, bpb in bpb_rows if doc_id >= 0) < min(
        bpb for doc_id, bpb in bpb_rows if doc_id < 0
    )


def test_scores_every_edge_case_and_duplicate_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "one more " * 300_000),
    ]
    docs = add_conflicting_columns(
        create_documents_df_with_ids(spark, rows),
        "held_out",
        "score",
        "row",
        "key",
        "words",
        "id",
    )
    result = score_texts(docs, F.col("doc_id") % 2 == 0, depth=1, common_keys=2)
    assert_same_rows(
        result.select(result.columns[:6]),
        compute_expected_unigram_scores(rows, lambda doc_id: (doc_id or 0) % 2 == 0),
    )
    assert all(
        -math.inf < score < 0 for score in collect_column_by_doc_id(result, "score")
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_texts(
        create_documents_df(spark, ["some text", None]), F.lit(True), depth=1
    )
    assert collect_column_by_doc_id(result, "bits_per_byte") == pytest.approx([8, 8])
    assert collect_column_by_doc_id(result, "base_score") == [
        0,
        0,
    ] and collect_column_by_doc_id(result, "n_known") == [0, 0]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_rows(score_texts(create_documents_df(spark, []), F.lit(False), depth=1))
        == []
    )
