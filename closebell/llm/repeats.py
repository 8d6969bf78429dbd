"""Find repeated windows in a corpus by routing identical windows to the same small shard.

A window is a fixed number of symbols (bytes or words). Its anchor is its minimizer: the minimum
hash of its ``reach`` overlapping k-grams. Identical windows always share an anchor, and adjacent
windows usually do. Each text is split into segments, one per run of windows with the same anchor.
A segment whose anchor is unique can't contain a repeat and is never shuffled. The remaining
segments are deduplicated before the shuffle, then grouped by anchor and searched.

If a skewed anchor's segments exceed the shard size, as with common boilerplate, they are
re-segmented with a smaller reach. At a reach of one, an anchor hashes the whole window and has
only one distinct segment.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import content_hash, row_key, sparing_disk, text_bytes
from closebell.llm.tasks import Columns, build_list_array, map_text_batches, map_groups
from closebell.llm.words import (
    enumerate_group_members,
    distinct,
    doubling_steps,
    run_start_mask,
    window_hashes,
)
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize, staged

SHARD_BYTES = 2**20
HASH_BATCH_SIZE = 2**15
RUNS_TYPE = "array<struct<start: int, end: int>>"
REPEAT_SPANS_TYPE = "array<struct<start: int, end: int, first_id: bigint>>"


class Spans(NamedTuple):
    """Spans within a batch of texts, ordered by text, each with an associated ``value``."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class WindowSearchConfig:
    """Configuration for finding repeated windows of ``length`` symbols. Offsets are in bytes.

    ``cut`` takes texts and a reach, and returns their segments with the anchor as the value.
    ``find`` takes a shard of distinct segments, each with its ``body``, number of ``copies`` and
    their ``first_id``. It returns the spans of repeated windows with the first id as the value.
    """

    length: int
    cut: Callable[[pa.Array, int], Spans]
    find: Callable[[pa.RecordBatch], Spans]
    shard_bytes: int = SHARD_BYTES


def with_repeats(docs: DataFrame, config: WindowSearchConfig) -> DataFrame:
    """Add ``repeats``, the unordered spans of windows that occur more than once in the corpus."""
    texts = docs.select(
        content_hash(text_bytes()).alias("key"),
        text_bytes().alias("body"),
        F.lit(1).cast("bigint").alias("copies"),
        row_key()["id"].alias("first_id"),
    )
    # A larger reach gives fewer segments but shorter k-grams, which match by chance more often.
    reach = max(1, config.length * 2 // 3)
    with sparing_disk(docs.sparkSession):
        repeated_spans = _find_repeated_spans(
            texts, config, sorted({reach, math.isqrt(reach), 1}, reverse=True)
        )
    keyed_docs = docs.drop("repeats").withColumn(
        "_content_key", content_hash(text_bytes())
    )
    joined = join_lookup(
        keyed_docs,
        repeated_spans.toDF("_content_key", "repeats"),
        ["_content_key"],
        "left",
    )
    repeats = F.coalesce("repeats", F.array().cast(REPEAT_SPANS_TYPE))
    return joined.withColumn("repeats", repeats).drop("_content_key")


def segment_by_anchor(
    symbols: np.ndarray, bounds: np.ndarray, length: int, reach: int
) -> Spans:
    """Segment the texts delimited by ``bounds``, returning offsets into ``symbols``.

    A segment whose anchor recurs within it may contain an internal repeat, so it is emitted twice.
    """
    if len(symbols) < length:
        return Spans(*np.zeros((4, 0), np.int64))
    change_positions, anchors, anchor_recurs = _find_anchor_changes(
        symbols, length, reach
    )
    starts = distinct(np.r_[change_positions, bounds[bounds < len(symbols)]])
    text_no = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.r_[starts[1:], len(symbols)], bounds[text_no + 1] - length + 1)
    # Split runs longer than `reach` windows, which only occur in periodic text.
    run_idx, chunk_idx = enumerate_group_members(
        np.maximum(ends - starts + reach - 1, 0) // reach
    )
    segment_starts = starts[run_idx] + chunk_idx * reach
    emit_counts = 1 + np.logical_or.reduceat(anchor_recurs, segment_starts)
    run_idx = run_idx.repeat(emit_counts)
    segment_starts = segment_starts.repeat(emit_counts)
    anchor = anchors[
        np.searchsorted(change_positions, segment_starts, "right") - 1
    ].view(np.int64)
    return Spans(
        text_no[run_idx],
        segment_starts,
        np.minimum(segment_starts + reach, ends[run_idx]) + length - 1,
        anchor,
    )


def cut_out(text: bytes, spans: Sequence[dict]) -> tuple[bytes, list[dict]]:
    """Return the text with the spans removed, along with the merged ranges they cover."""
    merged: list[dict] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    gap_starts = [0, *(span["end"] for span in merged)]
    gap_ends = [*(span["start"] for span in merged), None]
    return (
        b"".join(
            text[gap_start:gap_end] for gap_start, gap_end in zip(gap_starts, gap_ends)
        ),
        merged,
    )


def _find_anchor_changes(
    symbols: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, the new anchors and a recurrence mask.

    The mask flags each window whose anchor is unchanged and equals the hash of its last k-gram.
    """
    positions = []
    anchors = []
    anchor_recurs = []
    prev_anchor = None
    for start in range(0, len(symbols) - length + 1, HASH_BATCH_SIZE):
        block = symbols[start : start + HASH_BATCH_SIZE + length - 1]
        minimizers = kgram_hashes = window_hashes(block, length - reach + 1)
        for step in doubling_steps(reach):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changed = run_start_mask(minimizers)
        changed[0], prev_anchor = minimizers[0] != prev_anchor, minimizers[-1]
        positions.append(start + np.flatnonzero(changed))
        anchors.append(minimizers[changed])
        anchor_recurs.append(~changed & (kgram_hashes[reach - 1 :] == minimizers))
    return tuple(map(np.concatenate, (positions, anchors, anchor_recurs)))


def _find_repeated_spans(
    texts: DataFrame, config: WindowSearchConfig, reaches: Sequence[int]
) -> DataFrame:
    """Materialize the ``key`` and repeated ``spans`` of each distinct text that has repeats."""
    with ExitStack() as exit_stack:
        with staged(_extract_anchors(texts, config, reaches[0])) as (anchors, _):
            segments, _ = exit_stack.enter_context(
                staged(_find_shared_segments(texts, anchors))
            )
        segment_spans = _search_segments(segments, config, reaches[1:], exit_stack)
        joined = join_lookup(
            segments.select("whole", "offset", "key"), segment_spans, ["key"], "inner"
        )
        spans = joined.select("whole", "offset", F.inline("spans"))
        shifted_bounds = [
            (F.col(name) + F.col("offset")).alias(name) for name in ("start", "end")
        ]
        spans_by_text = spans.groupBy(F.col("whole").alias("key")).agg(
            F.collect_list(F.struct(*shifted_bounds, "first_id")).alias("spans")
        )
        return materialize(spans_by_text, "repeats")


def _extract_anchors(
    texts: DataFrame, config: WindowSearchConfig, reach: int
) -> DataFrame:
    """Return one row per segment with its position and anchor, omitting the body."""

    def locate_segments(batch: pa.RecordBatch) -> Columns:
        segments = config.cut(batch["body"], reach)
        passthrough = {
            name: batch[name].take(segments.text_no) for name in ("key", "copies")
        }
        return {
            **passthrough,
            "offset": segments.start,
            "size": segments.end - segments.start,
            "anchor": segments.value,
        }

    schema = "key binary, copies bigint, offset int, size int, anchor bigint"
    return map_text_batches(texts, locate_segments, schema)


def _find_shared_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return segments whose anchor recurs, with their source text key (``whole``) and ``offset``."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        parent_indices = pc.list_parent_indices(batch["wanted"])
        offsets, sizes, segment_anchors = batch["wanted"].flatten().flatten()
        bodies = batch["body"].to_pylist()
        locations = zip(
            *(column.to_numpy().tolist() for column in (parent_indices, offsets, sizes))
        )
        return {
            **{
                name: batch[name].take(parent_indices)
                for name in ("copies", "first_id")
            },
            "whole": batch["key"].take(parent_indices),
            "offset": offsets,
            "size": sizes,
            "anchor": segment_anchors,
            "body": [
                bodies[row_idx][offset : offset + size]
                for row_idx, offset, size in locations
            ],
        }

    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    candidates = (
        join_lookup(anchors, shared_anchors.select("anchor"), ["anchor"], "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("offset", "size", "anchor"))).alias(
                "wanted"
            )
        )
    )
    segments = map_text_batches(
        _merge_duplicates(texts).join(candidates, "key"),
        extract_segments,
        "whole binary, offset int, size int, anchor bigint, body binary, copies bigint, "
        "first_id bigint",
    )
    return segments.withColumn("key", content_hash(F.col("body")))


def _search_segments(
    segments: DataFrame,
    config: WindowSearchConfig,
    fallback_reaches: Sequence[int],
    exit_stack: ExitStack,
) -> DataFrame:
    """Return the ``key`` and repeated ``spans`` of each distinct segment."""

    def search_shard(shard: pa.RecordBatch) -> Columns:
        spans = config.find(shard)
        fields = {"start": spans.start, "end": spans.end, "first_id": spans.value}
        return {
            "key": shard["key"],
            "spans": build_list_array(spans.text_no, len(shard), fields),
        }

    def search_shards(df: DataFrame) -> DataFrame:
        deduplicated = _merge_duplicates(df, "anchor")
        return map_groups(
            deduplicated,
            "anchor",
            search_shard,
            f"key binary, spans {REPEAT_SPANS_TYPE}",
        )

    if not fallback_reaches:
        return search_shards(segments)
    anchor_sizes = (
        segments.select("anchor", "key", "size")
        .distinct()
        .groupBy("anchor")
        .sum("size")
    )
    oversized = anchor_sizes.filter(F.col("sum(size)") > config.shard_bytes).select(
        "anchor"
    )
    skewed_anchors, (skewed_count,) = exit_stack.enter_context(
        staged(oversized, F.count("anchor"))
    )
    if not skewed_count:
        return search_shards(segments)
    skewed_segments = _merge_duplicates(
        join_lookup(segments, skewed_anchors, ["anchor"], "left_semi")
    )
    with staged(skewed_segments) as (deduplicated, _):
        skewed_spans = _find_repeated_spans(deduplicated, config, fallback_reaches)
    return search_shards(
        join_lookup(segments, skewed_anchors, ["anchor"], "left_anti")
    ).unionByName(skewed_spans)


def _merge_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("key", *extra_keys).agg(
        F.first("body").alias("body"),
        F.sum("copies").alias("copies"),
        F.min("first_id").alias("first_id"),
    )
