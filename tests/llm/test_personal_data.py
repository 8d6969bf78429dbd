"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random

from closebell.llm import queries
from closebell.llm.personal_data import EntityDetector, sanitise
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.brute_force import format_spans, sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_order,
    make_df_from_texts,
    generate_text,
    read_rows,
)

FRAGMENTS = [
    *"@.+- (1😀é\n﻿",
    "ann",
    "ann@mail.example",
    "10.0.0.255",
    "1.2.3.256",
    "0001.2.3.4",
    "4111 1111-1111 1111",
    "4111111111111112",
    "+1 (555) 555-0100",
    "+4222222222222",
]


def test_entities_match_brute_force_on_random_text(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "7 " * 20_000,
        "a@b" + ".c" * 20_000,
        "x@y.example, " * 5000,
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (0, "a@b.c"), (0, "a@b.c")]
    docs_df = make_documents_df(
        spark, rows, "spans", "clean_text", "key", "_content_key", "term"
    )
    actual = sanitise(docs_df).collect()
    assert in_order((row.doc_id, row.text) for row in actual) == in_order(rows)
    for row in actual:
        entities = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ]
        assert sorted(entities) == sorted(brute_force.find_pii(row.text))
        masked_prefix, offset = "", 0
        for span in row.spans:
            if span.start >= offset:
                masked_prefix += row.text[offset : span.start] + span.replacement
            offset = max(offset, span.end)
        assert row.clean_text == (row.text and masked_prefix + row.text[offset:])


def test_identifying_terms_are_generalised_or_masked(spark):
    pii_texts = [
        f"Qwyx of Marlowe street, day {day}: ann@mail.example" for day in "abc"
    ]
    other_texts = [
        f"market of the street, day {generate_text(n, 3)} mail example"
        for n in range(60)
    ]
    cleaned = dict(
        sorted_tuples(
            sanitise(make_df_from_texts(spark, pii_texts + other_texts)),
            "doc_id",
            "clean_text",
        )
    )
    assert cleaned[0] == "<term> of mar… street, day a: <email>"
    assert [cleaned[n] for n in range(3, 63)] == other_texts


def test_masks_name_in_two_texts_and_keeps_unrelated_words(spark):
    pii_texts = [f"{generate_text(n, 20)} Qwyx ann@mail.example" for n in range(2)]
    other_texts = [generate_text(n, 20) for n in range(2, 1000)]
    cleaned = dict(
        sorted_tuples(
            sanitise(make_df_from_texts(spark, pii_texts + other_texts)),
            "doc_id",
            "clean_text",
        )
    )
    assert [cleaned[n] for n in range(2)] == [
        f"{generate_text(n, 20)} <term> <email>" for n in range(2)
    ]


def test_masks_name_in_one_text_when_singleton_terms_are_rare(spark):
    texts = ["call Qwyx on +1 (555) 555-0100"] * 2 + ["call the desk on any day"] * 300
    cleaned = dict(
        sorted_tuples(
            sanitise(make_df_from_texts(spark, texts)), "doc_id", "clean_text"
        )
    )
    assert cleaned[0] == cleaned[1] == "call <term> on <phone>"


def test_masks_name_that_cooccurs_with_different_emails(spark):
    pii_texts = [f"{generate_text(n, 20)} Qwyx ann{n}@mail.example" for n in range(3)]
    other_texts = [generate_text(n, 20) for n in range(3, 1000)]
    cleaned = dict(
        sorted_tuples(
            sanitise(make_df_from_texts(spark, pii_texts + other_texts)),
            "doc_id",
            "clean_text",
        )
    )
    assert [cleaned[n] for n in range(3)] == [
        f"{generate_text(n, 20)} <term> <email>" for n in range(3)
    ]


def test_duplicate_texts_do_not_inflate_cooccurrence_counts(spark):
    texts = ["Qwyx: ann@mail.example"] * 5 + [generate_text(n, 5) for n in range(30)]
    cleaned = dict(
        sorted_tuples(
            sanitise(make_df_from_texts(spark, texts)), "doc_id", "clean_text"
        )
    )
    assert {cleaned[n] for n in range(5)} == {"Qwyx: <email>"}


def test_supports_custom_entity_detectors(spark):
    texts = [f"case {n} has fernpox and takes zyxin" for n in "abc"] + [
        "case has and takes"
    ] * 30
    cleaned_df = sanitise(
        make_df_from_texts(spark, texts), [EntityDetector("illness", r"\bfernpox\b")]
    )
    assert (
        cleaned_df.filter("doc_id = 0").first().clean_text
        == "case a has <illness> and takes <term>"
    )


def test_query_matches_brute_force_without_python_udfs(spark, market):
    expected = []
    for doc_id, text in read_rows(market, "documents", "doc_id", "text"):
        spans = brute_force.find_pii(text)
        kinds = [kind for kind, _, _ in spans]
        counts = map(kinds.count, ["email", "ip", "card", "phone"])
        expected.append((doc_id, *counts, sha256(format_spans(spans))))
    result_df = queries.personal_data_spans(spark, market)
    assert sorted_tuples(result_df.drop("spans")) == in_order(expected)
    assert "Python" not in result_df._jdf.queryExecution().toString()
