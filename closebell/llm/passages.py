"""Remove passages duplicated from earlier documents, using Aho-Corasick automata.

Documents are split into segments and routed to the shards that could contain their passages (see
:mod:`closebell.llm.repeats`), which avoids scanning each document with every automaton. Each shard
verifies which passages are repeated, compiles them into an automaton with one symbol per word, and
scans its segments to locate every occurrence.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import row_key
from closebell.llm.repeats import (
    RUNS_TYPE,
    SHARD_BYTES,
    Spans,
    WindowSearchConfig,
    segment_by_anchor,
    cut_out,
    with_repeats,
)
from closebell.llm.tasks import Columns, annotate
from closebell.llm.words import TokenisedBatch, enumerate_group_members

# Words are encoded as code points starting here. The available range exceeds a shard's word count.
FIRST_SYMBOL_CODE = 0x10000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``kept_text``, the
    ``removed`` byte ranges, ``n_words`` and ``n_removed``. Repeats within a document or between rows
    with the same id are preserved. Null ids sort last, and null text is treated as empty.
    """
    segment_fn = partial(_segment_texts, min_words)
    search_fn = partial(_find_passage_occurrences, min_words)
    docs_with_repeats = with_repeats(
        docs, WindowSearchConfig(min_words, segment_fn, search_fn, shard_bytes)
    )
    duplicate_spans = F.filter(
        "repeats", lambda span: span["first_id"] < row_key()["id"]
    )
    schema = f"kept_text string, removed {RUNS_TYPE}, n_words bigint, n_removed bigint"
    return annotate(docs_with_repeats, _remove_spans, schema, duplicate_spans).drop(
        "repeats"
    )


def _segment_texts(length: int, texts: pa.Array, reach: int) -> Spans:
    words = TokenisedBatch(texts)
    return _to_byte_spans(
        segment_by_anchor(words.hashes, words.bounds, length, reach), words
    )


def _find_passage_occurrences(length: int, shard: pa.RecordBatch) -> Spans:
    """Find all occurrences of repeated passages in the shard, each with the min id containing it."""
    words = TokenisedBatch(shard["body"])
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    encoded_text = (
        (word_ids + FIRST_SYMBOL_CODE).astype("<u4").tobytes().decode("utf-32-le")
    )
    passages = _find_repeated_passages(words, shard, length)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_idx, (start, end) in enumerate(
        zip(passages.start.tolist(), passages.end.tolist())
    ):
        automaton.add_word(encoded_text[start:end], passage_idx)
    automaton.make_automaton()
    matches = chain.from_iterable(
        automaton.iter(encoded_text) if len(automaton) else []
    )
    last_word, passage_indices = np.fromiter(matches, np.int64).reshape(-1, 2).T
    start = last_word + 1 - (passages.end - passages.start)[passage_indices]
    text_indices = np.searchsorted(words.bounds, last_word, "right") - 1
    occurrences = np.array(
        [text_indices, start, last_word + 1, passages.value[passage_indices]]
    )
    return _to_byte_spans(
        Spans(*occurrences[:, start >= words.bounds[text_indices]]), words
    )


def _find_repeated_passages(
    words: TokenisedBatch, shard: pa.RecordBatch, length: int
) -> Spans:
    """Return one occurrence of each maximal run of repeated windows that always occur together."""
    text_indices, positions = enumerate_group_members(words.counts - length + 1)
    windows = np.concatenate(words.shingles(length))
    _, first_occurrence, window_ids, counts = np.unique(windows, True, True, True)
    copies = np.bincount(window_ids, shard["copies"].to_numpy()[text_indices])
    first_id = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(first_id, window_ids, shard["first_id"].to_numpy()[text_indices])

    predecessors = np.where(positions > 0, np.roll(window_ids, 1), -1)
    first_predecessor = predecessors[first_occurrence]
    has_unique_predecessor = (
        np.bincount(window_ids, predecessors == first_predecessor[window_ids]) == counts
    )
    extends_run = (
        (first_predecessor >= 0)
        & has_unique_predecessor
        & (counts[first_predecessor] == counts)
    )
    run_starts = np.flatnonzero(~extends_run[window_ids])
    passage_lengths = np.diff(run_starts, append=len(window_ids)) + length - 1
    keep_mask = (first_occurrence[window_ids[run_starts]] == run_starts) & (
        copies[window_ids[run_starts]] > 1
    )
    run_starts = run_starts[keep_mask]
    passage_lengths = passage_lengths[keep_mask]
    start = words.bounds[text_indices[run_starts]] + positions[run_starts]
    return Spans(
        text_indices[run_starts],
        start,
        start + passage_lengths,
        first_id[window_ids[run_starts]],
    )


def _to_byte_spans(spans: Spans, words: TokenisedBatch) -> Spans:
    text_offsets = words.text_starts[spans.text_no]
    start = words.starts[spans.start] - text_offsets
    end = words.ends[spans.end - 1] - text_offsets
    return Spans(spans.text_no, start, end, spans.value)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    cleaned_texts, removed_ranges = zip(
        *map(cut_out, texts.to_pylist(), spans.to_pylist())
    )
    cleaned_array = pa.array(cleaned_texts, pa.binary())
    n_words = TokenisedBatch(texts).counts
    return {
        "kept_text": cleaned_array.view(pa.string()),
        "removed": removed_ranges,
        "n_words": n_words,
        "n_removed": n_words - TokenisedBatch(cleaned_array).counts,
    }
