"""Queries that run each corpus operator on a data directory and summarise results per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import personal_data, secret_scan
from closebell.llm.corpus import Corpus, text_bytes, with_label
from closebell.llm.decontamination import find_leaks, with_contamination
from closebell.llm.domains import DomainClassifier
from closebell.llm.jaccard_join import cluster_by_jaccard
from closebell.llm.mixing import fit_mixture
from closebell.llm.passages import remove_repeated_passages
from closebell.llm.quality_classifier import QualityClassifier
from closebell.llm.quality_rules import QualityRules
from closebell.llm.spans import format_spans
from closebell.llm.substrings import remove_repeated_bytes
from closebell.llm.token_counts import count_tokens
from closebell.llm.vocabularies import load_token_ranks, load_word_pieces


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest containment."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    annotated = with_contamination(docs, find_leaks(docs, corpus.benchmark()))
    return annotated.select("doc_id", "contaminated", "n_items", "containment")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    clusters = cluster_by_jaccard(
        Corpus(spark, data_dir).documents(), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII, and of the terms that disclose it, in each document."""
    kinds = [detector.kind for detector in personal_data.DETECTORS]
    entity_spans = F.concat(*(_filter_spans_by_kind([kind]) for kind in kinds))
    return personal_data.sanitise(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *_span_counts(kinds),
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(
            F.concat(entity_spans, _filter_spans_by_kind([personal_data.TERM_KIND]))
        ).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that occur in earlier documents."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, data_dir).documents(), min_words=50
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials and other random-looking strings in each document."""
    kinds = list(secret_scan.SECRET_PATTERNS)
    return secret_scan.scan_secrets(
        Corpus(spark, data_dir).documents(), load_token_ranks()
    ).select(
        "doc_id",
        *_span_counts(kinds),
        F.sha2(format_spans(_filter_spans_by_kind(kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    with_counts = count_tokens(Corpus(spark, data_dir).documents(), load_word_pieces())
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = QualityRules.fit(docs, corpus.labels()).judge(docs)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every 400-byte substring that occurs more than once."""
    deduplicated = remove_repeated_bytes(
        Corpus(spark, data_dir).documents(), min_bytes=400
    )
    n_bytes = F.length(text_bytes()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give every language an equal share of the tokens.

    The language classifier is trained on the manually labelled documents.
    """
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    classifier = DomainClassifier.fit(
        with_label(docs, corpus.labels(), "quality"), "lang"
    )
    plan = fit_mixture(docs, classifier).plan(docs)
    return plan.select(
        "doc_id", "source", "domain", "posterior", "n_tokens", "rate", "n_copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out a third of the labels for evaluation."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = QualityClassifier.fit(docs, corpus.labels().filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _span_counts(kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_spans_by_kind([kind])).cast("bigint").alias(f"n_{kind}")
        for kind in kinds
    ]
