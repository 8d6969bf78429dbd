import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.isolation_forest import IsolationForest
from closebell.llm.quality_classifier import QualityClassifier, fit_hinge_loss
from closebell.llm.quality_rules import QualityRules, compute_rule_statistics
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_documents_df,
    in_order,
    generate_text,
    read_rows,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FRAGMENTS = st.sampled_from(
    [*" \n\r\x0b\x1c#|é😀", "a b c d ", "a b c d e\n", "w" * 40, "w" * 39]
)
# Transformations that deliberately degrade text quality.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "!! "),
)


def make_labeled_documents(count: int) -> list[tuple[int, str, int]]:
    """Return (doc_id, text, quality) tuples with every fifth text corrupted."""
    texts = [generate_text(n, 40 + n % 200) for n in range(count)]
    return [
        (n, text, 1) if n % 5 else (n, TEXT_CORRUPTIONS[n % 3](text), 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 600 mixed-quality documents and labels for the first 300, plus edge cases in both."""
    rows = [(doc_id, text) for doc_id, text, _ in make_labeled_documents(600)]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)], 600),
        (None, generate_text(2, 80)),
        rows[1],
    ]
    labels = [(doc_id, quality) for doc_id, _, quality in make_labeled_documents(300)]
    labels += [(1, 1), (None, 0), (301, None), (9999, 1), (600, 0)]
    return (
        make_documents_df(spark, rows, "label", "kept", "score", "n_words", "quality"),
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1))
def test_rule_statistics_match_brute_force(texts):
    stats = compute_rule_statistics(to_binary_array(texts))
    assert list(zip(*map(stats.get, BASE_METRIC_COLUMNS))) == [
        brute_force.rule_statistics(t) for t in texts
    ]


def test_isolation_forest_detects_outlier_in_constant_feature():
    sample = np.random.default_rng(0).normal([0.3, 0.5, 0.0], [0.02, 0.02, 0], (500, 3))
    forest = IsolationForest(sample)
    assert forest.scores(np.array([[0.3, 0.5, 0.7]]))[0] > forest.scores(sample).max()


def test_rules_reject_only_low_quality_documents_including_unlabeled(corpus):
    docs_df, labels_df = corpus
    verdicts_df = QualityRules.fit(docs_df, labels_df).judge(docs_df)
    expected = [
        (doc_id, bool(quality)) for doc_id, _, quality in make_labeled_documents(600)
    ]
    expected += [
        *((doc_id, False) for doc_id in range(600, 607)),
        (607, True),
        (None, True),
    ]
    assert sorted_tuples(verdicts_df, "doc_id", "kept") == in_order(
        [*expected, (1, True)]
    )


def test_only_base_rules_apply_without_labels(corpus):
    docs_df, labels_df = corpus
    verdicts_df = QualityRules.fit(docs_df, labels_df.limit(0)).judge(docs_df)
    assert sorted_tuples(verdicts_df.select("base_failed", "kept").distinct()) == [
        (False, True),
        (True, False),
    ]


def test_quality_verdicts_match_brute_force_and_labels(spark, market):
    verdicts = queries.quality_verdicts(spark, market).collect()
    assert in_order(
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in verdicts
    ) == in_order(
        (doc_id, *brute_force.rule_statistics(text))
        for doc_id, text in read_rows(market, "documents", "doc_id", "text")
    )
    labels_by_id = dict(read_rows(market, "labels", "doc_id", "quality"))
    eval_rows = [
        row for row in verdicts if row.doc_id in labels_by_id and not row.base_failed
    ]
    assert np.mean([row.kept == labels_by_id[row.doc_id] for row in eval_rows]) > 0.99


def test_fit_hinge_loss_converges_to_max_margin():
    vectors = [(np.array([0]), np.array([value])) for value in (2.0, 5.0, -2.0, -3.0)]
    weights, bias = fit_hinge_loss(vectors, np.array([1, 1, -1, -1]), width=1, cost=10)
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


@pytest.mark.parametrize("max_rows", [20_000, 120])
def test_classifier_scores_unlabeled_and_edge_case_rows(corpus, max_rows):
    docs_df, labels_df = corpus
    scored = (
        QualityClassifier.fit(docs_df, labels_df, max_rows=max_rows)
        .score(docs_df)
        .collect()
    )
    assert len(scored) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored}
    assert (
        np.mean(
            [
                predictions[n] == quality
                for n, _, quality in make_labeled_documents(600)[300:]
            ]
        )
        > 0.97
    )


def test_classifier_score_defaults_to_half_without_labels(corpus):
    docs_df, labels_df = corpus
    scored_df = QualityClassifier.fit(docs_df, labels_df.limit(0)).score(docs_df)
    assert sorted_tuples(scored_df.select("score").distinct()) == [(0.5,)]


def test_quality_scores_are_accurate_without_holdout_leakage(spark, market, tmp_path):
    scored = sorted_tuples(queries.quality_scores(spark, market))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, is_holdout, _, _ in scored
    )
    labels_by_id = dict(read_rows(market, "labels", "doc_id", "quality"))
    holdout_predictions = {
        n: predicted
        for n, is_holdout, _, predicted in scored
        if is_holdout and n in labels_by_id
    }
    assert (
        np.mean(
            [
                predicted == labels_by_id[n]
                for n, predicted in holdout_predictions.items()
            ]
        )
        > 0.95
    )

    spark.read.parquet(f"{market}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.abs(
        F.col("quality") - F.col("doc_id").isin(list(holdout_predictions)).cast("int")
    )
    labels_df = spark.read.parquet(f"{market}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted_tuples(queries.quality_scores(spark, str(tmp_path))) == scored
