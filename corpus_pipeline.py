"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise, resample.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. Input columns outside the documents schema are dropped, and an empty
input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.corpus import (
    DOCUMENT_COLUMNS,
    ROW_KEY_FIELDS,
    Corpus,
    row_key,
    with_label,
)
from closebell.llm.decontamination import find_leaks
from closebell.llm.domains import DomainClassifier
from closebell.llm.jaccard_join import cluster_by_jaccard
from closebell.llm.mixing import fit_mixture
from closebell.llm.personal_data import sanitise
from closebell.llm.quality_rules import QualityRules
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    rules = QualityRules.fit(docs, Corpus(spark, sf_dir).labels())
    return (
        rules.judge(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with the same id and text are deduplicated to the row that sorts first. Texts without
    words are not clustered.
    """
    duplicate_keys = (
        cluster_by_jaccard(docs, count_links=False)
        .filter(~F.col("leads"))
        .select("row_key.*")
    )
    keyed_docs = docs.select(
        row_key().alias("key"), F.struct(*DOCUMENT_COLUMNS).alias("row")
    )
    distinct_docs = (
        keyed_docs.select("key.*", "row")
        .groupBy(ROW_KEY_FIELDS)
        .agg(F.min("row").alias("row"))
    )
    return distinct_docs.join(duplicate_keys, ROW_KEY_FIELDS, "left_anti").select(
        "row.*"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    leaks = find_leaks(docs, Corpus(spark, sf_dir).benchmark())
    contaminated_keys = materialize(leaks.select("row_key").distinct(), "pipeline")
    keyed_docs = docs.select(*DOCUMENT_COLUMNS, row_key().alias("row_key"))
    return join_lookup(keyed_docs, contaminated_keys, ["row_key"], "left_anti").select(
        *DOCUMENT_COLUMNS
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the words that disclose it. No rows are dropped, and most are unchanged."""
    masked_docs = sanitise(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("clean_text")).otherwise(
        F.col("n_chars")
    )
    updated_docs = masked_docs.withColumns(
        {"text": F.col("clean_text"), "n_chars": n_chars}
    )
    return updated_docs.select(*DOCUMENT_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input token count, split equally by language, with one row per sampled copy.

    The language classifier is trained on the manually labelled input documents. If there are none,
    each document is sampled once. Texts without words are never sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    labelled_docs = with_label(docs, Corpus(spark, sf_dir).labels(), "quality")
    sampled_docs = fit_mixture(docs, DomainClassifier.fit(labelled_docs, "lang")).draw(
        docs
    )
    return sampled_docs.select(
        *DOCUMENT_COLUMNS, "domain", "n_tokens", "rate", "copy_no"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
