"""Corpus tables, plus the keys and settings shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.skew import join_lookup
from closebell.sources.folders import escape_glob

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
ROW_KEY_FIELDS = ["id", "text_hash"]
# Sentinel for null ids, so that they sort last.
MAX_DOC_ID = 2**63 - 1
# Broadcast up to this many labels (about 40 bytes each); use a shuffle join above that.
MAX_BROADCAST_LABELS = 1_000_000
LOW_DISK_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Corpus:
    """Reader for the text tables in a data folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.location = escape_glob(str(data_dir).rstrip("/"))

    def documents(self) -> DataFrame:
        """Read the documents, one per row, with :data:`DOCUMENT_COLUMNS`."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the manually assigned labels: ``doc_id`` and a ``quality`` of 0 or 1."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items to exclude from the training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a key that distinguishes documents despite null or duplicate ids. Keys sort by ``id``."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def content_hash(content: Column) -> Column:
    """Return a 16-byte truncated SHA-256 hash, which resists deliberately crafted collisions."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def with_label(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return the documents with a 0 or 1 in ``label_column`` of ``labels``, added as ``label``.

    If an id has several labels, the minimum is used.
    """
    valid_labels = labels.filter(F.col(label_column).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min(label_column).cast("int").alias("label")
    )
    if labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    return join_lookup(docs.drop("label"), doc_labels, ["doc_id"], "inner")


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each step.

    Peak disk usage then depends on a job's largest materialized step, not the sum of all steps.
    """
    original_conf = {name: spark.conf.get(name) for name in LOW_DISK_SPARK_CONF}
    for name, value in LOW_DISK_SPARK_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
