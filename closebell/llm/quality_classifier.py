"""Score document quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between good and bad documents, computed over all labelled rows. A linear model with hinge
loss is then fitted on a bounded sample by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import row_key, sparing_disk, with_label
from closebell.llm.tasks import Columns, annotate, broadcast_model
from closebell.llm.words import PUNCTUATION, TokenisedBatch, distinct, mix_bits
from closebell.sources.scratch import staged

FEATURE_BITS = 20
# Slope of the sigmoid that maps a margin to a score: margins of -1 and 1 give 0.05 and 0.95.
SCORE_SLOPE = 3.0
MAX_EPOCHS = 1000
# Training has converged once no example's projected gradient exceeds this.
GRADIENT_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM model: per-feature log-count ratios and weights, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_rows: int = 20_000,
        max_nonzeros: int = 8_000_000,
        cost: float = 10.0,
    ) -> "QualityClassifier":
        """Train a model to predict ``label_column`` from text alone, ignoring null labels.

        The ratios use every labelled document. The weights are fitted on a deterministic,
        deduplicated random sample of at most ``max_rows`` documents and ``max_nonzeros`` feature
        entries in total. Without labels, every text scores 0.5.
        """
        labelled = with_label(docs.select("doc_id", "text"), labels, label_column)
        with_features = annotate(
            labelled, lambda texts: {"grams": features(texts)}, "grams array<int>"
        )
        training_rows = with_features.select(
            F.xxhash64(row_key()).alias("draw"),
            F.size("grams").alias("size"),
            "label",
            "grams",
        )
        with sparing_disk(docs.sparkSession), staged(training_rows) as (examples, _):
            ratios = _log_count_ratios(examples)
            sample = _bounded_sample(examples, max_rows, max_nonzeros)
        feature_indices = [grams.values.to_numpy() for grams in sample["grams"]]
        signs = 2 * sample["label"].to_numpy() - 1
        vectors = [
            (indices, _normalise_features(ratios, indices))
            for indices in feature_indices
        ]
        return cls(ratios, *fit_hinge_loss(vectors, signs, len(ratios), cost))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, between 0 and 1, and ``predicted``, which is 1 when ``score >= 0.5``.

        Each row is scored independently from its text. Null texts are treated as empty.
        """
        get_model = broadcast_model(
            docs.sparkSession, (self.ratios, self.weights, self.bias)
        )

        def score_batch(texts: pa.Array) -> Columns:
            ratios, weights, bias = get_model()
            dot_products = np.array(
                [
                    weights[indices] @ _normalise_features(ratios, indices)
                    for indices in features(texts)
                ]
            )
            scores = (1 + np.tanh(SCORE_SLOPE * (dot_products + bias) / 2)) / 2
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return annotate(docs, score_batch, "score double, predicted int")


def features(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's unigrams, bigrams and punctuation runs into sorted feature indices.

    A set doesn't capture a text's length or repetitiveness, so one extra feature encodes each.
    """
    words = TokenisedBatch(texts)
    punctuation = TokenisedBatch(texts, PUNCTUATION)
    feature_sets = []
    for unigrams, bigrams, punctuation_runs in zip(
        words.shingles(1), words.shingles(2), punctuation.shingles(1)
    ):
        unique_bigrams = distinct(bigrams)
        length_bucket = (len(unigrams) ** 2).bit_length()
        diversity_bucket = 10 * len(unique_bigrams) // (len(bigrams) + 1)
        bucket_hashes = mix_bits(
            np.array([2 * length_bucket + 1, 2 * diversity_bucket + 2], np.uint64)
        )
        hashes = np.concatenate(
            [unigrams, unique_bigrams, punctuation_runs, bucket_hashes]
        )
        feature_sets.append(distinct((hashes >> (64 - FEATURE_BITS)).astype(np.int32)))
    return feature_sets


def fit_hinge_loss(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse (indices, values) vectors and return its weights and bias.

    Each step solves the dual problem exactly for one example's multiplier. Examples whose
    multiplier is unchanged leave the active set until the rest converge, then all are rechecked.
    """
    weights = np.zeros(width)
    bias = 0.0
    multipliers = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    active = np.arange(len(vectors))
    for _ in range(MAX_EPOCHS):
        updated, max_gradient = [], 0.0
        for i in rng.permutation(active).tolist():
            (indices, values), sign = vectors[i], int(signs[i])
            gradient = sign * (float(weights.take(indices) @ values) + bias) - 1
            new_multiplier = min(
                max(multipliers[i] - gradient / hessian_diag[i], 0.0), cost
            )
            if step := sign * (new_multiplier - multipliers[i]):
                weights[indices] += step * values
                bias, multipliers[i] = bias + step, new_multiplier
                updated.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient > GRADIENT_TOLERANCE:
            active = np.array(updated)
        elif len(active) < len(vectors):
            active = np.arange(len(vectors))
        else:
            return weights, bias
    raise RuntimeError(f"No convergence in {MAX_EPOCHS} epochs; try a lower cost.")


def _normalise_features(ratios: np.ndarray, indices: np.ndarray) -> np.ndarray:
    values = ratios[indices]
    return values / (np.linalg.norm(values) or 1)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute smoothed log-count ratios by counting per partition, then summing each slice."""
    n_slices, width = 64, 2**FEATURE_BITS

    def to_record_batches(
        counts_by_slice: dict[int, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        if counts_by_slice:
            yield pa.record_batch(
                {
                    "slice": list(counts_by_slice),
                    "counts": list(counts_by_slice.values()),
                }
            )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_counts = np.zeros(2 * width, np.int64)
        for batch in batches:
            labels = (
                batch["label"].take(pc.list_parent_indices(batch["grams"])).to_numpy()
            )
            np.add.at(
                feature_counts, labels * width + batch["grams"].flatten().to_numpy(), 1
            )
        return to_record_batches(
            dict(enumerate(np.split(feature_counts, n_slices)))
            if feature_counts.any()
            else {}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + counts.values.to_numpy()
        return to_record_batches(totals)

    schema = "slice bigint, counts array<bigint>"
    partial_counts = examples.select("label", "grams").mapInArrow(
        count_features, schema
    )
    totals = (
        partial_counts.repartition(n_slices, "slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    )
    smoothed = np.ones((n_slices, 2 * width // n_slices))
    for slice_id, counts in zip(totals["slice"].to_pylist(), totals["counts"]):
        smoothed[slice_id] += counts.values.to_numpy()
    neg_counts, pos_counts = smoothed.reshape(2, width)
    return np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts).astype(
        np.float32
    )


def _bounded_sample(examples: DataFrame, max_rows: int, max_nonzeros: int) -> pa.Table:
    """Collect the examples with the lowest ``draw`` hashes within both limits, sorted by hash."""
    candidates = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_nonzeros
    ]
    sample = examples.filter(
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return sample.dropDuplicates(["draw"]).toArrow().sort_by("draw")
