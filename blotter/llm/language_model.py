"""Score texts with a byte-level language model trained on the corpus and a word unigram baseline."""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.context_tree import (
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_ngram_log_probabilities,
)
from blotter.llm.key_sums import (
    MAX_COMMON_KEYS,
    KeyExtractor,
    count_keys,
    with_key_sums,
)
from blotter.llm.texts import split_words, sanitize_text
from blotter.storage import materialize, short_lived_copies

DEPTH = 4


def score_texts(
    docs: DataFrame,
    held_out: Column,
    text_col: str = "text",
    id_col: str = "doc_id",
    depth: int = DEPTH,
    common_keys: int = MAX_COMMON_KEYS,
) -> DataFrame:
    """Train on rows where ``held_out`` is false and score every row. Both models lowercase ASCII letters.

    - ``score`` is the log10 probability of the text's bytes and end marker, under context-tree weighting with
      ``depth`` bytes of context. The model is not updated during scoring. ``bits_per_byte`` is the code length per
      byte, counting the end marker as one byte.
    - ``base_score`` is the log10 probability of the text's words and one end marker, under a unigram model with
      add-one smoothing and a single out-of-vocabulary entry. ``n_tokens`` counts these tokens, ``n_known`` counts
      those seen in training, and ``train_tokens`` is the total number of training tokens.

    Both models are tables that retain every context and word, without pruning. A null or empty text consists of only
    the end marker. Duplicate rows are each used for training and scored, and a null ``held_out`` is treated as true.
    Without training data, every byte costs eight bits. Texts are never truncated, and empty input returns no rows.
    Only the id column, which may be null, is kept from the input, so other column names cannot collide.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select(
        F.col(id_col).alias("id"), is_held_out, sanitize_text(text_col).alias("text")
    )
    ngram_extractor = KeyExtractor(
        "long", lambda batch: extract_byte_ngrams(batch, depth)
    )
    word_extractor = KeyExtractor(
        "string", lambda batch: split_words(pc.ascii_lower(batch))
    )

    with short_lived_copies(docs.sparkSession):
        ngram_counts = materialize(count_keys(texts, ngram_extractor), "gram-counts")
        byte_model = materialize(
            compute_ngram_log_probabilities(ngram_counts, depth), "byte-model"
        )
        word_counts = materialize(
            count_keys(texts.filter(~F.col("held_out")), word_extractor).drop("learnt"),
            "word-counts",
        )
        word_model = word_counts.withColumn("value", F.log10(F.col("uses") + 1))

        num_train_docs = texts.filter(~F.col("held_out")).count()
        num_distinct_words, total_words = word_counts.agg(
            F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
        ).first()
        num_train_tokens = total_words + num_train_docs
        vocab_size = num_distinct_words + min(num_train_docs, 1)

        key_sums = with_key_sums(
            texts,
            {
                "bytes": (ngram_extractor, byte_model),
                "words": (word_extractor, word_model),
            },
            common_keys,
        )
        num_tokens = F.col("words.keys") + 1
        baseline_score = (
            F.col("words.total")
            + math.log10(num_train_docs + 1)
            - num_tokens * math.log10(num_train_tokens + vocab_size + 1)
        )
        scores = key_sums.select(
            F.col("id").alias(id_col),
            "held_out",
            num_tokens.alias("n_tokens"),
            (F.col("words.found") + min(num_train_docs, 1)).alias("n_known"),
            F.lit(num_train_tokens).cast("long").alias("train_tokens"),
            baseline_score.alias("base_score"),
            F.col("bytes.total").alias("score"),
            (-F.col("bytes.total") / math.log10(2) / F.col("bytes.keys")).alias(
                "bits_per_byte"
            ),
        )
        return materialize(scores, "text-scores", lasting=True)
