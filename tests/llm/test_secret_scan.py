"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import string

import pytest

from closebell.llm import queries
from closebell.llm.secret_scan import SecretScanner, scan_secrets
from closebell.llm.vocabularies import load_token_ranks
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.brute_force import format_spans, sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_order,
    make_df_from_texts,
    read_rows,
)

FRAGMENTS = [
    *"=: '\"😀\n",
    "Token",
    "API_key",
    "paſſword",
    "AKIA",
    "ABCDEF",
    "0123abcd" * 2,
    "x.y/z",
]


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(load_token_ranks(), min_length=20, max_chars_per_token=1.9)


def test_detects_random_keys_with_high_recall(scanner):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    detected = [
        scanner.spans(f"é {key}.") == [(2, 2 + len(key), "random", "<random>")]
        for key in keys
    ]
    assert sum(detected) >= 485


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ],
)
def test_single_case_keys_are_not_classified_as_identifiers(scanner, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert (
        sum(scanner.spans(key) == [(0, 32, "random", "<random>")] for key in keys)
        >= 950
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "AbstractSingletonProxyFactoryBean",
        "MAX_HTTP2_CONNECTIONS_PER_HOST",
        "src/main/resources/i18n/messages",
        "2024-01-31/0001-0002-0003",
        "Donaudampfschifffahrtsgesellschaft",
        "123e4567-e89b-12d3-a456-426614174000",
        "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "data:image/png;base64,iVBORw0KGgoZxQ7pLm3NSUhEUgq9Xz2Kd8fT",
    ],
)
def test_ignores_digests_and_identifiers(scanner, harmless):
    assert scanner.spans(f"see {harmless} here") == []


def test_pattern_spans_match_brute_force_on_random_text(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "aZ9" * 100_000]),
        (None, "a" * 32),
        *[(0, "same")] * 2,
    ]
    actual = scan_secrets(
        make_documents_df(spark, rows, "spans", "clean_text"), load_token_ranks()
    ).collect()
    assert in_order((row.doc_id, row.text) for row in actual) == in_order(rows)
    for row in actual:
        pattern_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "random"
        ]
        assert pattern_spans == brute_force.find_secrets(row.text)


def test_overlapping_secrets_are_masked_once(spark):
    texts = [f"😀 token = '{'0a' * 20}' and Zk3Qp9Xv7LmT2wRb8NcY5hJd!", None]
    masked_df = scan_secrets(make_df_from_texts(spark, texts), load_token_ranks())
    assert sorted_tuples(masked_df, "doc_id", "clean_text") == [
        (0, "😀 <assign>' and <random>!"),
        (1, None),
    ]


def test_query_matches_brute_force_and_does_not_flag_prose(spark, market):
    expected = []
    for doc_id, text in read_rows(market, "documents", "doc_id", "text"):
        spans = brute_force.find_secrets(text)
        counts = map([kind for kind, _, _ in spans].count, ["assign", "access", "hex"])
        expected.append(
            (doc_id, *counts, sha256(format_spans(spans)), format_spans(spans))
        )
    assert sorted_tuples(queries.secret_spans(spark, market)) == in_order(expected)
