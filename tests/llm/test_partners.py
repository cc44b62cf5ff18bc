"""Check that candidate filtering keeps every match of an outlier without comparing it to the whole cluster."""

import random
from collections import defaultdict
from itertools import product

import pyarrow as pa

from blotter.llm.arrays import to_binary_array
from blotter.llm.partners import find_match_candidates
from blotter.llm.shingles import compute_shingle_sets
from blotter.session import create_local_dataframe
from tests.comparing import collect_rows
from tests.llm.corpora import apply_random_edits, generate_random_words, get_shingles


def collect_candidate_pairs(spark, cluster, outliers, blocks):
    """Return the ID pairs that share a join key, treating the cluster as one component and outliers as singletons."""
    texts = cluster + outliers
    packed_shingles = to_binary_array(
        *compute_shingle_sets(pa.array(texts), 5)
    ).to_pylist()
    shingles_df = create_local_dataframe(
        spark, list(enumerate(packed_shingles)), "id long, shingles binary"
    )
    rows = [
        (0, blocks, i, len(get_shingles(text)), i if i >= len(cluster) else 0)
        for i, text in enumerate(texts)
    ]
    members_df = create_local_dataframe(
        spark,
        rows,
        "anchor long, blocks long, id long, n_shingles long, component long",
    )
    ids_by_key = defaultdict(lambda: ([], []))
    for key, doc_id, _, is_probe in collect_rows(
        find_match_candidates(
            members_df.filter("component > 0"), members_df, shingles_df, 75
        )
    ):
        ids_by_key[key][not is_probe].append(doc_id)
    return {
        pair
        for probe_ids, indexed_ids in ids_by_key.values()
        for pair in product(probe_ids, indexed_ids)
    }


def test_candidates_include_all_outlier_matches(spark, either_scale):
    rng = random.Random(1)
    original = generate_random_words(rng, 80)
    vocabulary = generate_random_words(rng, 3)

    def make_variant(n_edits):
        replacements = {
            i: rng.choice(vocabulary) for i in rng.sample(range(0, 80, 4), n_edits)
        }
        return " ".join(
            replacements.get(i, word)
            for i, word in enumerate(original[: rng.randrange(55, 81)])
        )

    cluster = [make_variant(1) for _ in range(200)]
    outliers = [make_variant(rng.randrange(2, 6)) for _ in range(200)]
    shingles = [get_shingles(text) for text in cluster + outliers]
    expected_pairs = {
        (left, right)
        for left, right in product(range(200, 400), range(400))
        if left != right
        and 4 * len(shingles[left] & shingles[right])
        >= 3 * len(shingles[left] | shingles[right])
    }
    assert len(expected_pairs) > 200
    assert expected_pairs <= collect_candidate_pairs(
        spark, cluster, outliers, blocks=40
    )


def test_outliers_pair_only_on_shared_edits_or_with_short_members(spark):
    rng = random.Random(2)
    original = generate_random_words(rng, 104)
    cluster = [
        " ".join(original[:84]),
        *(apply_random_edits(rng, original, 1) for _ in range(499)),
    ]
    variants = [
        [
            f"edit{variant_id}" if i % 25 == 10 else word
            for i, word in enumerate(original)
        ]
        for variant_id in range(500)
    ]
    outliers = [" ".join(words) for words in [*variants, variants[0][1:]]]
    candidate_pairs = collect_candidate_pairs(spark, cluster, outliers, blocks=10)
    assert {
        (left, right) for left, right in candidate_pairs if right not in (left, 0)
    } == {(500, 1000), (1000, 500)}
