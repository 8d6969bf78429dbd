"""Exact substring deduplication using suffix arrays.

Suffixes that could share a prefix of the required length are routed to the same shard (see
:mod:`closebell.llm.repeats`). Each shard builds its suffix array one bucket at a time. A suffix
starts a repeat if it matches an adjacent entry or comes from a segment with multiple copies.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.repeats import (
    RUNS_TYPE,
    SHARD_BYTES,
    Spans,
    WindowSearchConfig,
    segment_by_anchor,
    cut_out,
    with_repeats,
)
from closebell.llm.suffix_array import SuffixSorter
from closebell.llm.tasks import Columns, annotate
from closebell.llm.words import enumerate_group_members, flatten_texts, find_true_runs


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first, so duplicate rows are emptied regardless of
    id. Occurrences may overlap but never cross documents. Adds the merged ``removed`` byte ranges
    and ``kept_bytes``, which is binary because a range may split a character. Null text is treated
    as empty.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    segment_texts = partial(_segment_texts, min_bytes)
    find_repeats = partial(_find_repeated_substrings, min_bytes)
    annotated = with_repeats(
        docs, WindowSearchConfig(min_bytes, segment_texts, find_repeats, shard_bytes)
    )
    schema = f"kept_bytes binary, removed {RUNS_TYPE}"
    return annotate(annotated, _remove_spans, schema, F.col("repeats")).drop("repeats")


def _segment_texts(length: int, texts: pa.Array, reach: int) -> Spans:
    data, bounds = flatten_texts(texts)
    return _to_relative_spans(segment_by_anchor(data, bounds, length, reach), bounds)


def _find_repeated_substrings(length: int, shard: pa.RecordBatch) -> Spans:
    data, bounds = flatten_texts(shard["body"])
    text_no, offsets = enumerate_group_members(np.diff(bounds) - length + 1)
    copies = (
        np.minimum(shard["copies"].to_numpy(), 2)
        .astype(np.uint8)
        .repeat(np.diff(bounds))
    )
    is_repeated = np.zeros(len(data), bool)
    for suffixes, is_group_start in SuffixSorter(data, length).buckets(
        bounds[text_no] + offsets
    ):
        group_ids = np.cumsum(is_group_start)
        is_repeated[suffixes] = np.bincount(group_ids, copies[suffixes])[group_ids] > 1
    start, end = find_true_runs(is_repeated)
    text_no = np.searchsorted(bounds, start, "right") - 1
    return _to_relative_spans(
        Spans(text_no, start, end + length - 1, np.zeros_like(start)), bounds
    )


def _to_relative_spans(spans: Spans, bounds: np.ndarray) -> Spans:
    text_starts = bounds[spans.text_no]
    return Spans(
        spans.text_no, spans.start - text_starts, spans.end - text_starts, spans.value
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    cleaned_texts, removed_ranges = zip(
        *map(cut_out, texts.to_pylist(), spans.to_pylist())
    )
    return {"kept_bytes": cleaned_texts, "removed": removed_ranges}
