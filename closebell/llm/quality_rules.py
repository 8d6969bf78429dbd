"""Reject documents whose rule statistics are outliers relative to good documents.

Two fixed rules catch texts that are too short or too repetitive. An isolation forest scores all the
statistics jointly, so no other limit needs manual tuning: the rejection threshold is calibrated on
labelled rows.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.matrices import as_matrix, as_vectors, slice_batches
from closebell.llm.corpus import row_key, with_label
from closebell.llm.isolation_forest import IsolationForest
from closebell.llm.tasks import Columns, annotate, broadcast_model
from closebell.llm.words import NOT_SPACE, PUNCTUATION, TokenisedBatch, byte_class
from closebell.sources.scratch import staged

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_NGRAM_SIZE = 8
# UTF-8 continuation bytes start with the bits 10.
IS_UTF8_START_BYTE = np.arange(256) >> 6 != 0b10
COUNTED_BYTE_CLASSES = {
    "word_chars": NOT_SPACE & IS_UTF8_START_BYTE,
    "n_symbols": byte_class("#*$%&|<>"),
    "n_punctuation": PUNCTUATION,
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
}
COUNT_COLUMNS = (
    "n_words",
    *COUNTED_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled",
)
# Input features of the isolation forest, as (numerator, denominator) pairs of counts.
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_doubled", "n_words"),
)
STATISTICS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in COUNT_COLUMNS) + ", base_failed boolean"
)
# Number of steps in the threshold grid search from 0 to 1.
THRESHOLD_STEPS = 1000
SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 50_000,
        false_reject_cost: float = 2.0,
    ) -> "QualityRules":
        """Fit the forest on at most ``max_rows`` good documents and calibrate it on all labels.

        The threshold is the median of those with the lowest weighted error, where rejecting a good
        document costs ``false_reject_cost`` times as much as keeping a bad one. Null labels are
        ignored. With fewer than two good documents, the forest rejects nothing.
        """
        labelled = with_label(docs.select("doc_id", "text"), labels, "quality")
        with_features = annotate(
            labelled, _extract_features, "base_failed boolean, point array<double>"
        )
        training_rows = with_features.filter(~F.col("base_failed")).select(
            F.xxhash64(row_key()).alias("draw"), "label", "point"
        )
        with staged(training_rows) as (examples, _):
            sample = (
                examples.filter("label = 1")
                .orderBy("draw")
                .limit(max_rows)
                .toArrow()["point"]
            )
            forest = IsolationForest(
                as_matrix(sample) if len(sample) else np.zeros((0, 0))
            )
            return cls(
                forest, _calibrate_threshold(forest, examples, false_reject_cost)
            )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the :data:`COUNT_COLUMNS`, ``base_failed``, ``anomaly_score`` and the ``kept`` flag.

        Each row is evaluated independently from its text. Null and empty texts fail the minimum
        word count.
        """
        get_forest = broadcast_model(docs.sparkSession, self.forest)
        threshold = self.threshold

        def evaluate_batch(texts: pa.Array) -> Columns:
            counts = compute_rule_statistics(texts)
            scores = get_forest().scores(_build_feature_matrix(counts))
            is_accepted = ~counts["base_failed"] & (scores < threshold)
            return {**counts, "anomaly_score": scores, "kept": is_accepted}

        return annotate(
            docs,
            evaluate_batch,
            f"{STATISTICS_SCHEMA}, anomaly_score double, kept boolean",
        )


def compute_rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's :data:`COUNT_COLUMNS` and whether it fails either fixed rule."""
    words = TokenisedBatch(texts)
    byte_ranges = pairwise(words.text_starts.tolist())
    byte_counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in byte_ranges
        ]
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    n_repeat_words = np.array(
        [
            _count_repeated_words(shingles)
            for shingles in words.shingles(REPEAT_NGRAM_SIZE)
        ]
    )
    too_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    return {
        "n_words": words.counts,
        **{name: byte_counts @ mask for name, mask in COUNTED_BYTE_CLASSES.items()},
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": n_repeat_words,
        "n_doubled": np.array(
            [
                np.count_nonzero(unigrams[1:] == unigrams[:-1])
                for unigrams in words.shingles(1)
            ]
        ),
        "base_failed": (words.counts < MIN_WORDS) | too_repetitive,
    }


def _count_repeated_words(shingles: np.ndarray) -> int:
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(shingles, duplicates))
    return int(np.minimum(np.diff(starts), REPEAT_NGRAM_SIZE).sum()) + REPEAT_NGRAM_SIZE


def _build_feature_matrix(counts: Columns) -> np.ndarray:
    """Build the matrix of ratio features, taking square roots to stabilise their variance."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIO_FEATURES
    ]
    return np.sqrt(np.column_stack(ratios))


def _extract_features(texts: pa.Array) -> Columns:
    counts = compute_rule_statistics(texts)
    return {
        "base_failed": counts["base_failed"],
        "point": as_vectors(_build_feature_matrix(counts)),
    }


def _calibrate_threshold(
    forest: IsolationForest, examples: DataFrame, false_reject_cost: float
) -> float:
    get_forest = broadcast_model(examples.sparkSession, forest)

    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        batches = slice_batches([vectors], SCORING_BATCH_SIZE)
        return pa.array(
            np.concatenate([get_forest().scores(as_matrix(batch)) for batch in batches])
        )

    binned_scores = examples.select(
        "label", F.floor(score("point") * THRESHOLD_STEPS).alias("step")
    )
    histogram = np.zeros((2, THRESHOLD_STEPS + 1))
    for label, step, count in binned_scores.groupBy("label", "step").count().collect():
        histogram[label, step] = count
    false_accepts, true_accepts = np.cumsum(histogram, axis=1)
    errors = false_accepts + false_reject_cost * (true_accepts[-1] - true_accepts)
    best_steps = np.flatnonzero(errors == errors.min())
    return (int(best_steps[len(best_steps) // 2]) + 1) / THRESHOLD_STEPS
