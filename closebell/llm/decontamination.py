"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A benchmark item is too small relative to a long document for their MinHashes to match. Items are
therefore partitioned by size, and each partition is matched against overlapping windows twice the
size of its largest item. This gives a lower bound on the Jaccard similarity between a leaked item
and its window, which determines the partition's number of hash functions (cf. Zhu et al., "LSH
Ensemble", 2016). Every candidate is then verified against the full document using exact shingles.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import ROW_KEY_TYPE, row_key, text_bytes
from closebell.llm.tasks import Columns, map_text_batches, broadcast_model
from closebell.llm.words import (
    LETTERS_AND_DIGITS,
    TokenisedBatch,
    enumerate_group_members,
    mix_bits,
    window_hashes,
)
from closebell.operators.skew import join_lookup

# Approximate size limit for each benchmark index, including a fixed per-item overhead for hashes.
MAX_INDEX_BYTES = 2**26
BYTES_PER_ITEM = 1024
# Probability that candidate generation misses an item that just meets the threshold in one passage.
FALSE_NEGATIVE_RATE = 1e-6
# Non-ASCII spaces, quotes, dashes, etc., treated as word separators like their ASCII equivalents.
UNICODE_PUNCTUATION_PATTERN = re.compile(
    r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\ufeff]"
)
WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
FILTER_BITS = 22


@dataclass(frozen=True)
class MinHashPartition:
    """MinHashes of items with at most ``stride`` shingles, sorted per hash function."""

    stride: int
    minima: np.ndarray
    items: np.ndarray


class ContainmentIndex:
    """A containment index of benchmark texts."""

    def __init__(self, texts: Sequence[bytes], width: int, threshold: float):
        self.texts = [_normalise_text(text) for text in texts]
        self.width = width
        self.threshold = threshold
        sets_by_stride = defaultdict(dict)
        for item_idx, shingles in enumerate(_tokenise(self.texts).shingles(width)):
            if len(shingles):
                sets_by_stride[2 ** (len(shingles) - 1).bit_length()][item_idx] = (
                    np.unique(shingles)
                )
        self.partitions = [
            self._partition(*group) for group in sorted(sets_by_stride.items())
        ]
        self.may_match = np.zeros(2**FILTER_BITS, bool)
        for partition in self.partitions:
            self.may_match[_filter_index(partition.minima)] = True

    def contained(self, documents: Sequence[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield the document index, item index and exact containment score for each leak."""
        documents = [_normalise_text(text) for text in documents]
        for doc_idx, item_indices in self._candidates(_tokenise(documents)).items():
            doc_shingles = _exact_shingles(documents[doc_idx], self.width)
            for item_idx in item_indices:
                item_shingles = _exact_shingles(self.texts[item_idx], self.width)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self.threshold:
                    yield doc_idx, item_idx, containment

    def _partition(
        self, stride: int, shingle_sets: dict[int, np.ndarray]
    ) -> MinHashPartition:
        sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
        min_overlap = self.threshold * sizes.min()
        min_jaccard = min_overlap / (2 * stride + sizes.min() - min_overlap)
        multipliers = _generate_hash_multipliers(
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-min_jaccard))
        )
        shingles = np.concatenate(list(shingle_sets.values()))
        starts = np.cumsum(sizes) - sizes
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        item_indices = np.array(list(shingle_sets), np.int32)[
            np.argsort(minhashes, axis=1)
        ]
        return MinHashPartition(stride, np.sort(minhashes, axis=1), item_indices)

    def _candidates(self, words: TokenisedBatch) -> dict[int, set[int]]:
        """Map each document to the items that share a MinHash with one of its windows."""
        shingles = window_hashes(words.hashes, self.width)
        shingle_counts = np.maximum(words.counts - self.width + 1, 0)
        candidates = defaultdict(set)
        for partition in self.partitions:
            # Each column holds one stride of a document; a window spans two adjacent columns.
            doc_indices, block_indices = enumerate_group_members(
                -(-shingle_counts // partition.stride)
            )
            positions = (
                block_indices * partition.stride + np.arange(partition.stride)[:, None]
            )
            columns = shingles[
                words.bounds[doc_indices]
                + np.minimum(positions, shingle_counts[doc_indices] - 1)
            ]
            next_column = np.arange(len(block_indices)) + (
                np.roll(block_indices, -1) > 0
            )
            multipliers = _generate_hash_multipliers(len(partition.minima))
            for multiplier, item_minhashes, item_indices in zip(
                multipliers, partition.minima, partition.items
            ):
                minhashes = (columns * multiplier).min(axis=0)
                minhashes = np.minimum(minhashes, minhashes[next_column])
                windows = np.flatnonzero(self.may_match[_filter_index(minhashes)])
                starts = item_minhashes.searchsorted(minhashes[windows])
                ends = item_minhashes.searchsorted(minhashes[windows], "right")
                for hit in np.flatnonzero(ends > starts):
                    candidates[int(doc_indices[windows[hit]])].update(
                        item_indices[starts[hit] : ends[hit]].tolist()
                    )
        return candidates


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find documents containing at least ``threshold`` of an item's ``width``-word shingles.

    Returns ``doc_id``, ``row_key``, ``item_id`` and ``containment``. Benchmark items are
    deduplicated, and matching ignores case, punctuation and whitespace. Items that are null or
    shorter than ``width`` words are not evidence of a leak and never match. A benchmark larger than
    ``index_bytes`` is split into blocks of about that size, each requiring one scan of the documents.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), text_bytes().alias("body")
    )
    items = benchmark.select("item_id", text_bytes().alias("body")).distinct()
    estimated_bytes = (
        items.agg(F.sum(F.length("body") + BYTES_PER_ITEM)).first()[0] or 1
    )
    block_count = math.ceil(estimated_bytes / index_bytes)

    def search_block(block_idx: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "body"), block_count) == block_idx
        ).toArrow()
        block_index = ContainmentIndex(
            block_items["body"].to_pylist(), width, threshold
        )
        load_index = broadcast_model(
            docs.sparkSession, (block_index, block_items["item_id"].to_pylist())
        )

        def find_batch_leaks(batch: pa.RecordBatch) -> Columns:
            index, item_ids = load_index()
            matches = list(index.contained(batch["body"].to_pylist()))
            row_indices = np.array([doc_idx for doc_idx, _, _ in matches], np.int64)
            return {
                **{
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", "row_key")
                },
                "item_id": [item_ids[item_idx] for _, item_idx, _ in matches],
                "containment": [containment for _, _, containment in matches],
            }

        schema = (
            f"doc_id bigint, row_key {ROW_KEY_TYPE}, item_id bigint, containment double"
        )
        return map_text_batches(texts, find_batch_leaks, schema)

    return reduce(DataFrame.unionByName, map(search_block, range(block_count)))


def with_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag, the leaked item count ``n_items`` and the max ``containment``."""
    leak_stats = leaks.groupBy(F.col("row_key").alias("_row_key")).agg(
        F.size(F.collect_set(F.struct("item_id"))).cast("bigint").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    keyed_docs = docs.drop("n_items", "containment").withColumn("_row_key", row_key())
    return (
        join_lookup(keyed_docs, leak_stats, ["_row_key"], "left")
        .withColumn("contaminated", F.col("n_items").isNotNull())
        .withColumns({name: F.zeroifnull(name) for name in ("n_items", "containment")})
        .drop("_row_key")
    )


def _normalise_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    return (
        UNICODE_PUNCTUATION_PATTERN.sub(" ", text.decode(errors="replace"))
        .casefold()
        .encode()
    )


def _tokenise(texts: Sequence[bytes]) -> TokenisedBatch:
    return TokenisedBatch(pa.array(texts, pa.large_binary()), LETTERS_AND_DIGITS)


def _exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = WORD_PATTERN.findall(text)
    return set(zip(*(words[offset:] for offset in range(width))))


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 64-bit shingle hashes."""
    return mix_bits(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _filter_index(minhashes: np.ndarray) -> np.ndarray:
    return minhashes.view(np.int64) & (2**FILTER_BITS - 1)
