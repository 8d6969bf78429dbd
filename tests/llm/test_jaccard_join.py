from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import queries
from closebell.llm.jaccard_join import cluster_by_jaccard, compute_part_signatures
from closebell.llm.prefix_tree import find_similar_sets
from closebell.llm.words import mix_bits
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    in_order,
    make_df_from_texts,
    read_rows,
    make_adversarial_documents,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
THRESHOLDS = st.sampled_from(
    [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 200), st.lists(st.sets(st.integers(1, 220)), min_size=1), THRESHOLDS
)
def test_prefix_tree_search_matches_brute_force(base_size, changes, threshold):
    sets = [set(range(base_size)) ^ change for change in changes]
    all_indices = np.arange(len(sets))
    matches = find_similar_sets(
        [np.array(sorted(members)) for members in sets],
        all_indices,
        all_indices,
        threshold,
    )
    assert sorted(
        (indexed, probe) for indexed, probes in matches for probe in probes
    ) == [
        (left, right)
        for left, left_set in enumerate(sets)
        for right, right_set in enumerate(sets)
        if left != right
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]


@settings(deadline=None, max_examples=500)
@given(st.integers(1, 600), st.integers(0, 10**9), THRESHOLDS, st.data())
def test_sets_at_threshold_share_more_signatures_than_either_can_skip(
    overlap, seed, threshold, data
):
    n_differences = int(overlap / threshold) - overlap
    hashes = mix_bits(
        np.arange(1, overlap + n_differences + 1, dtype=np.uint64) + np.uint64(seed)
    )
    n_left_only = data.draw(st.integers(0, n_differences))
    sets = np.sort(hashes[: n_left_only + overlap]), np.sort(hashes[n_left_only:])
    size_class = min(map(len, sets)).bit_length()
    (left_signatures, left_max_skips), (right_signatures, right_max_skips) = (
        compute_part_signatures(members, size_class, threshold) for members in sets
    )
    n_shared = len(set(left_signatures) & set(right_signatures))
    assert n_shared > max(left_max_skips, right_max_skips)


@pytest.mark.parametrize(
    "width, threshold, slice_sets", [(3, "0.9", 512), (5, "0.8", 6)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, slice_sets
):
    rows = make_adversarial_documents()
    docs = make_documents_df(spark, rows, "body", "row_key", "size", "component_id")
    clusters = cluster_by_jaccard(docs, width, float(threshold), slice_sets)
    assert sorted_tuples(clusters, *RESULT_COLUMNS) == in_order(
        brute_force.jaccard_groups(rows, width, threshold)
    )


def test_chain_at_exact_threshold_forms_one_cluster(spark):
    # Adjacent texts share 18 of 20 words; all other pairs are below the threshold.
    texts = [" ".join(f"w{n}" for n in range(start, start + 19)) for start in range(40)]
    clusters = cluster_by_jaccard(
        make_df_from_texts(spark, texts), width=1, threshold=0.9
    ).collect()
    assert {row.component_id for row in clusters} == {0}
    assert sorted(row.n_links for row in clusters) == [1, 1, *[2] * 38]
    assert [row.doc_id for row in clusters if row.leads] == [0]


def test_clusters_without_link_counts_match_brute_force(spark):
    rows = make_adversarial_documents()
    docs = make_documents_df(spark, rows, "n_links", "root", "block")
    clusters = cluster_by_jaccard(docs, slice_sets=6, count_links=False)
    expected = [row[:3] for row in brute_force.jaccard_groups(rows, 5, "0.8")]
    assert "n_links" not in clusters.columns and sorted_tuples(
        clusters, *RESULT_COLUMNS[:3]
    ) == in_order(expected)


def test_cliques_connected_by_chain_form_one_cluster_without_link_counts(spark):
    def make_text(start, *extra_words):
        return " ".join([*(f"w{n}" for n in range(start, start + 38)), *extra_words])

    # Adjacent texts in the chain share 36 of 40 words; more distant pairs are below the threshold.
    chain = [make_text(start) for start in range(0, 41, 2)]
    cliques = [
        make_text(start, f"own{start}-{n}") for start in (0, 40, 44) for n in range(80)
    ]
    clusters = cluster_by_jaccard(
        make_df_from_texts(spark, chain + cliques), 1, 0.9, 8, count_links=False
    )
    assert dict(sorted_tuples(clusters.groupBy("component_id").count())) == {
        0: 21 + 160,
        181: 80,
    }


def test_near_duplicate_groups_query_matches_brute_force(spark, market):
    expected = brute_force.jaccard_groups(
        read_rows(market, "documents", "doc_id", "text"), 3, "0.9"
    )
    assert sorted_tuples(queries.near_duplicate_groups(spark, market)) == in_order(
        expected
    )
