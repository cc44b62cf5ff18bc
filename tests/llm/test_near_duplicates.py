"""Compare near-duplicate groups with a brute-force, all-pairs Jaccard comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm.blocks import assign_tiles
from blotter.llm.chosen_path import ForestConfig
from blotter.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from blotter.llm.queries import near_duplicate_documents
from blotter.llm.shingles import (
    count_pairwise_overlaps,
    compute_shingle_sets,
    summarize,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    create_documents_df_with_ids,
    generate_random_words,
    read_rows,
    get_shingles,
    add_conflicting_columns,
)


def compute_expected_duplicate_groups(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = (
            len(left & right)
            if 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
            else 0
        )
        if (
            4 * overlap >= 3 * (len(left) + len(right) - overlap)
            and component[left_id] != component[right_id]
        ):
            new_label, old_label = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = compute_expected_duplicate_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)


def test_groups_pairs_at_similarity_threshold_but_not_below(spark):
    rng, texts = random.Random(5), []
    for index in range(200):
        words = generate_random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[: 79 - index % 2]).upper()]
    expected = compute_expected_duplicate_groups(list(enumerate(texts)))
    assert sum(not is_kept for *_, is_kept in expected) == 100
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, texts)), expected
    )


def test_handles_large_clusters_chains_and_shared_passages_with_deep_trees_and_small_blocks(
    spark, either_scale
):
    rng = random.Random(6)
    original = generate_random_words(rng, 120)
    passage = generate_random_words(rng, 40)
    chain = generate_random_words(rng, 700)
    texts = [
        apply_random_edits(rng, original, rng.choice([1, 1, 1, 2, 3, 4]))
        for _ in range(300)
    ]
    texts += [
        " ".join(passage + generate_random_words(rng, rng.randrange(2, 90)))
        for _ in range(300)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    texts += ["the same few words"] * 300
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        create_documents_df(spark, texts), leaf_size=40, block_size=50
    )
    assert_same_rows(result, compute_expected_duplicate_groups(list(enumerate(texts))))


def test_edge_case_groups_match_reference(spark):
    long_doc_words = generate_random_words(random.Random(7), 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, "ONE\n"),
        (21, "ONE\n"),
        (22, "one two"),
        (None, "one"),
    ]
    rows += [(30, "first text"), (30, "second text"), (31, "second text")]
    rows += [(40, " ".join(long_doc_words)), (41, " ".join(long_doc_words[9:]))]
    docs = add_conflicting_columns(
        create_documents_df_with_ids(spark, rows),
        "id",
        "kept",
        "n_shingles",
        "node",
        "component",
        "row",
    )
    assert_same_rows(
        find_near_duplicate_groups(docs), compute_expected_duplicate_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
        (5, "d"),
    ]
    docs = add_conflicting_columns(
        create_documents_df_with_ids(spark, rows), "kept", "row"
    )
    expected = [(1, "a b"), (3, None), (4, None), (None, "a b"), (5, "c")]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "clash", "clash") for row in expected]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(create_documents_df(spark, []))) == []


def test_overlaps_are_exact_for_rare_and_common_shingles():
    rng = random.Random(8)
    original = generate_random_words(rng, 50)
    texts = [
        apply_random_edits(rng, original[: rng.randrange(10, 50)], 2) for _ in range(40)
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 5)
    expected = np.triu(
        [
            [len(get_shingles(left) & get_shingles(right)) for right in texts]
            for left in texts
        ],
        1,
    )
    assert np.array_equal(count_pairwise_overlaps(hashes, np.diff(offsets)), expected)


def test_minhash_collision_rates_match_independent_trials():
    rng = random.Random(9)
    texts = [
        " ".join(words[:end])
        for words in (generate_random_words(rng, 104) for _ in range(2_000))
        for end in (104, 79)
    ]
    signatures = np.array(summarize(pa.array(texts), 5)[2].to_pylist())
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.75, abs=0.005)
    assert collision_rates.var() == pytest.approx(
        0.75 * 0.25 / signatures.shape[1], rel=0.15
    )


def test_tree_count_grows_with_recall_and_corpus_size():
    cases = (1e5, 0.9), (1e5, 0.99), (1e10, 0.9)
    baseline, high_recall, large_corpus = (
        ForestConfig.for_recall(num_docs, 0.75, recall, 250)
        for num_docs, recall in cases
    )
    assert (
        baseline.trees < min(high_recall.trees, large_corpus.trees)
        and baseline.depth < large_corpus.depth
    )
    with pytest.raises(ValueError):
        ForestConfig.for_recall(1_000, 0.75, 1.0, 250)


def test_tiling_splits_hot_key_and_joins_each_pair_once(spark):
    df = spark.range(900).select(
        "id", F.greatest(F.lit(0), F.col("id") % 30 - 20).alias("key")
    )
    df = df.withColumn("seeks", F.col("id") % 7 == 0)

    def join_pairs(input_df, join_key):
        return (
            input_df.filter("seeks")
            .select(join_key, "id")
            .join(input_df.filter("not seeks").select(join_key, "id"), join_key)
            .drop(join_key)
        )

    tiled_df = assign_tiles(df, "key", "id", F.lit(1), 40)
    assert sorted(collect_rows(join_pairs(tiled_df, "tile"))) == sorted(
        collect_rows(join_pairs(df, "key"))
    )
    assert tiled_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 120
