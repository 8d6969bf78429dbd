import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.domains import DomainClassifier
from closebell.llm.mixing import fit_mixture
from tests.builders import sorted_tuples
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_order,
    generate_text,
    read_rows,
)

ROWS = [
    *(
        (n, generate_text(n, 30 + n % 50, "north" if n % 5 else "south"))
        for n in range(1000)
    ),
    *(
        (n, f"{generate_text(n, 20)} {generate_text(n, 15 + n % 10, 'south')}")
        for n in range(1000, 1200)
    ),
    *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 5000)], 1200),
    (None, generate_text(1, 40)),
    *[(1300, generate_text(2, 40, "south"))] * 2,
]


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("doc_id") % 5 == 0, "books").otherwise("web")
    source_label = F.when(F.col("doc_id") < 300, source)
    return make_documents_df(
        spark, ROWS, "rate", "domain", "rows", "_row_key"
    ).withColumn("source", source_label)


@pytest.fixture(scope="module")
def classifier(docs):
    return DomainClassifier.fit(docs, "source")


def token_matrix(mixture) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's expected token counts by domain and its sampling rate."""
    rows = mixture.rates.collect()
    tokens = [row.rows * row.n_tokens * np.array(row.posteriors) for row in rows]
    return np.array(tokens), np.array([row.rate for row in rows])


def test_classifies_unlabelled_texts_and_gives_mixed_texts_soft_posteriors(
    docs, classifier
):
    books_prob = {
        row.row_key.id: row.posteriors[0]
        for row in classifier.memberships(docs).collect()
    }
    assert all((books_prob[n] > 0.5) == (n % 5 == 0) for n in range(300, 1000))
    mean_probs = [
        np.mean([books_prob[n] for n in range(1000 + offset, 1200, 10)])
        for offset in (0, 5, 9)
    ]
    assert mean_probs == sorted(mean_probs) and any(
        0.3 < books_prob[n] < 0.7 for n in range(1000, 1200)
    )
    assert books_prob[1200] == pytest.approx(0.2)


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"books": 3, "web": 1}, total_tokens=80_000)
    tokens, rates = token_matrix(mixture)
    assert (
        rates @ tokens == pytest.approx([60_000, 20_000], rel=1e-3) and rates.min() == 0
    )
    plan = mixture.plan(docs).collect()
    assert in_order((row.doc_id, row.n_tokens) for row in plan) == in_order(
        (doc_id, len(split_words(text))) for doc_id, text in ROWS
    )
    assert all(abs(row.n_copies - row.rate) < 1 for row in plan)
    sampled_docs = mixture.draw(docs)
    assert sampled_docs.count() == sum(row.n_copies for row in plan)
    totals = dict(sorted_tuples(sampled_docs.groupBy("domain").sum("n_tokens")))
    assert totals["books"] / sum(totals.values()) == pytest.approx(0.75, abs=0.06)


def test_infeasible_targets_yield_least_squares_rates(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"books": 1}, max_rate=2)
    tokens, rates = token_matrix(mixture)
    residuals = (rates @ tokens - list(mixture.target.values())) / tokens.sum(axis=0)
    gradient = tokens @ residuals / np.maximum(tokens.sum(axis=1), 1)
    assert mixture.expected["books"] < 0.9 * mixture.target["books"]
    assert rates == pytest.approx((rates - gradient).clip(0, 2), abs=0.02)


def test_rare_domain_is_upsampled_to_target_share(spark, classifier, caplog):
    rows = [
        (n, generate_text(n, 60, "north" if n % 100 else "south")) for n in range(500)
    ]
    tokens, rates = token_matrix(
        fit_mixture(make_documents_df(spark, rows), classifier)
    )
    assert rates @ tokens == pytest.approx([15_000, 15_000], rel=1e-3)
    assert "missed" not in caplog.text


def test_missed_targets_are_logged(docs, classifier, caplog):
    mixture = fit_mixture(docs, classifier, total_tokens=1e7, max_rate=2)
    assert f"{mixture.target} are missed; expect {mixture.expected}" in caplog.text


@pytest.mark.parametrize(
    "weights", [{"news": 1}, {"web": 0}, {"web": 2, "books": -1}, {}]
)
def test_invalid_weights_raise_value_error(docs, classifier, weights):
    with pytest.raises(ValueError):
        fit_mixture(docs, classifier, weights)


def test_samples_each_non_blank_text_once_without_labels(docs):
    sampled_docs = fit_mixture(
        docs, DomainClassifier.fit(docs.limit(0), "source")
    ).draw(docs)
    assert sorted_tuples(sampled_docs, "doc_id", "text") == in_order(
        row for row in ROWS if split_words(row[1])
    )


def test_mixing_rates_query_balances_ground_truth_languages(spark, market):
    language_by_id = dict(read_rows(market, "documents", "doc_id", "lang"))
    totals = dict.fromkeys(language_by_id.values(), 0.0)
    for row in queries.mixing_rates(spark, market).collect():
        totals[language_by_id[row.doc_id]] += row.rate * row.n_tokens
    shares = np.array(list(totals.values())) / sum(totals.values())
    assert shares == pytest.approx(1 / len(totals), abs=0.04)
