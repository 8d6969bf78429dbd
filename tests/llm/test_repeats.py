import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import queries
from closebell.llm.passages import remove_repeated_passages
from closebell.llm.repeats import segment_by_anchor
from closebell.llm.substrings import remove_repeated_bytes
from closebell.llm.suffix_array import DIFFERENCE_COVERS, SuffixSorter
from closebell.llm.words import flatten_texts
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.brute_force import sha256, split_words
from tests.llm.samples import (
    to_binary_array,
    make_documents_df,
    in_order,
    make_df_from_texts,
    read_rows,
    make_adversarial_documents,
)

CONFLICTING_COLUMNS = (
    "repeats",
    "removed",
    "_content_key",
    "key",
    "body",
    "n_removed",
    "kept_bytes",
)
PIECES = st.sampled_from(
    [b"\x00", b"\xff", b"ab", b"a" * 70, b"abc " * 50, b"ab" * 130]
)


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(PIECES, max_size=12), st.sampled_from([2, 7, 8, 45, 128, 191, 400]))
def test_concatenated_buckets_form_suffix_array(pieces, depth):
    text = b"".join(pieces) + b"z" * depth
    windows = brute_force.sliding_windows(text, depth)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(
        np.arange(len(windows)), 50
    )
    suffixes, is_group_start = map(np.concatenate, zip(*buckets))
    ordered_windows = [windows[suffix] for suffix in suffixes]
    assert ordered_windows == sorted(windows) and len(set(suffixes)) == len(windows)
    assert list(is_group_start) == [
        prev != curr for prev, curr in zip([None, *ordered_windows], ordered_windows)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(1, 6))
def test_segments_cover_each_window_once_with_consistent_anchor(texts, anchor_range):
    data, offsets = flatten_texts(to_binary_array(texts))
    anchors = {}
    starts = []
    segments = segment_by_anchor(data, offsets, 6, anchor_range)
    for _, start, end, anchor in sorted(set(zip(*segments))):
        assert end - start < 6 + anchor_range
        for pos in range(start, end - 5):
            window = data[pos : pos + 6].tobytes()
            assert window not in anchors or list(segments.value).count(anchor) > 1
            assert anchors.setdefault(window, anchor) == anchor
            starts.append(pos)
    assert starts == [
        pos for start, end in zip(offsets, offsets[1:]) for pos in range(start, end - 5)
    ]


@pytest.mark.parametrize("min_words, shard_bytes", [(50, 2**20), (12, 300)])
def test_remove_repeated_passages_matches_brute_force(spark, min_words, shard_bytes):
    rows = make_adversarial_documents()
    actual = remove_repeated_passages(
        make_documents_df(spark, rows, *CONFLICTING_COLUMNS), min_words, shard_bytes
    ).collect()
    expected = brute_force.remove_duplicate_passages(rows, min_words)
    assert in_order(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text)) for r in actual
    ) == in_order(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            kept_words,
        )
        for (doc_id, text), kept_words in zip(rows, expected)
    )


@pytest.mark.parametrize("min_bytes, shard_bytes", [(400, 1500), (37, 2**20)])
def test_remove_repeated_bytes_matches_brute_force(spark, min_bytes, shard_bytes):
    rows = make_adversarial_documents()
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows, *CONFLICTING_COLUMNS), min_bytes, shard_bytes
    ).collect()
    expected = brute_force.remove_duplicate_substrings(
        [text for _, text in rows], min_bytes
    )
    assert in_order(
        (r.doc_id, bytes(r.kept_bytes), len(r.removed)) for r in actual
    ) == in_order((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


def test_passage_deduplication_preserves_whitespace(spark):
    deduplicated_df = remove_repeated_passages(
        make_df_from_texts(spark, ["a b c", "x\ty a\nb  c z", "a b"]), min_words=3
    )
    assert sorted_tuples(deduplicated_df, "doc_id", "kept_text") == [
        (0, "a b c"),
        (1, "x\ty  z"),
        (2, "a b"),
    ]


def test_repeated_passages_query_matches_brute_force(spark, market):
    rows = read_rows(market, "documents", "doc_id", "text")
    expected = brute_force.remove_duplicate_passages(rows, 50)
    assert sorted_tuples(queries.repeated_passages(spark, market)) == in_order(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(rows, expected)
    )


def test_repeated_bytes_query_matches_brute_force(spark, small_market):
    rows = read_rows(small_market, "documents", "doc_id", "text")
    expected = brute_force.remove_duplicate_substrings([text for _, text in rows], 400)
    assert sorted_tuples(queries.repeated_bytes(spark, small_market)) == in_order(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            sha256(kept_bytes),
        )
        for (doc_id, text), (kept_bytes, n_spans) in zip(rows, expected)
    )
