"""Check text metrics against a pure Python reference and quality predictions against held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.quality import (
    PRIOR_COUNT,
    drop_low_quality_texts,
    fit_log_ratios,
    evaluate_quality,
)
from blotter.llm.queries import quality_verdicts, read_trusted_ids
from blotter.llm.text_measures import compute_text_metrics
from blotter.session import create_local_dataframe
from blotter.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    lower,
    read_rows,
    add_conflicting_columns,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails(text):
    n_words, *_, n_repeat_words = compute_expected_metrics(text)
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


def make_distinct_word_text(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    result = quality_verdicts(spark, sample_dir).toArrow()
    assert_same_rows(
        result.select(range(7)),
        [
            (doc_id, *compute_expected_metrics(text), fails(text))
            for doc_id, text in rows
        ],
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab  \n\n\r\x0b#é\xa0", max_size=40), min_size=1, max_size=5))
def test_metrics_match_python_reference(texts):
    assert list(zip(*compute_text_metrics(pa.array(["skipped", *texts])[1:]))) == [
        compute_expected_metrics(text) for text in texts
    ]


def test_predictions_match_held_out_labels(spark, largest_dir):
    docs_df = read_table(spark, largest_dir, "documents")
    labels_df = read_table(spark, largest_dir, "labels")
    scored_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df, read_trusted_ids(spark, largest_dir).filter("doc_id % 2 = 0")
        ),
    )
    holdout_df = scored_df.filter("doc_id % 2 = 1 and not base_failed").join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept) as kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_log_ratio_matches_multinomial_reference(spark):
    texts = [
        "The cat sat, the cat ran.",
        "the dog sat",
        "buy ### now ### buy",
        "the cat",
        None,
    ]

    def extract_ngrams(text):
        tokens = re.findall(r"[a-z]+|[#,.]+", lower(text))
        return [*tokens, *zip(tokens, tokens[1:])]

    raw_counts, trusted_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = trusted_counts.total() / raw_counts.total()
    ngram_log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + PRIOR_COUNT)
            / (scale * raw_counts[ngram] + PRIOR_COUNT)
        )
        for ngram in raw_counts
    }
    expected = [
        sum(map(ngram_log_ratios.get, extract_ngrams(text)))
        / max(1, len(extract_ngrams(text)))
        for text in texts
    ]

    docs_df = create_documents_df(spark, texts)
    log_ratios = fit_log_ratios(
        docs_df,
        create_local_dataframe(spark, [[0], [1], [1], [None], [99]], "doc_id long"),
        buckets=1 << 20,
    )
    assert collect_column_by_doc_id(
        evaluate_quality(docs_df, log_ratios), "log_ratio"
    ) == pytest.approx(expected)


def test_trusted_id_sampling_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, [f"word{i}" for i in range(40)])
    log_ratios = [
        fit_log_ratios(docs_df, ids_df, max_trusted=5, buckets=1 << 20)
        for ids_df in (docs_df, docs_df.repartition(7))
    ]
    assert np.array_equal(*log_ratios)
    assert ((log_ratios[0] > 0).sum(), (log_ratios[0] < 0).sum()) == (5, 35)


def test_thresholds_are_inclusive(spark):
    half_repeated = make_distinct_word_text(30) + " a" * 30
    docs_df = create_documents_df(
        spark,
        [
            make_distinct_word_text(49),
            make_distinct_word_text(50),
            half_repeated,
            half_repeated + " a",
        ],
    )
    assert collect_column_by_doc_id(
        evaluate_quality(docs_df, np.full(8, -0.5), min_log_ratio=-0.5), "kept"
    ) == [False, True, True, False]
    assert not any(
        collect_column_by_doc_id(
            evaluate_quality(docs_df, np.full(8, -0.5), min_log_ratio=-0.499), "kept"
        )
    )


def test_handles_edge_case_rows_and_empty_trusted_set(spark):
    texts = [*EDGE_CASE_TEXTS, make_distinct_word_text(200_000)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts), "kept", "n_words", "trusted", "id", "row"
    )
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert not log_ratios.any()
    assert collect_column_by_doc_id(
        evaluate_quality(docs_df, log_ratios), "n_repeat_words"
    ) == [compute_expected_metrics(text)[-1] for text in texts]
    assert (
        collect_rows(drop_low_quality_texts(docs_df.union(docs_df), log_ratios))
        == [(len(EDGE_CASE_TEXTS), texts[-1], *["clash"] * 5)] * 2
    )


def test_empty_corpus_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        collect_rows(evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df))) == []
    )
