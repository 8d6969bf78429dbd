"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-gram sets.

Similar pairs (links) are found with one prefix tree (:mod:`closebell.llm.prefix_tree`) per tile of
sets. Spark co-locates every similar pair in a tile while shuffling little text:

1. Identical sets are deduplicated to one representative document.
2. Each set is partitioned into parts by hash range. Similar sets differ in few n-grams, and thus in
   few parts, so they must share one of their least frequent parts in the corpus.
3. Sets that share such a part are assigned to one block, and overlapping blocks are merged in a
   single pass. Most documents are in no block, and a near-duplicate cluster usually lands in one.
4. Large blocks are split into slices, and each pair of slices forms a tile. Tiles return link
   counts and spanning edges, so the full set of pairs is never materialized as rows.
5. If only the clusters are needed, a linear number of tiles is processed first. Sets connected in
   that pass are not compared again, which avoids an all-pairs comparison within large clusters.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.matrices import label_connected_components
from closebell.llm import tiling
from closebell.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY_TYPE,
    ROW_KEY_FIELDS,
    row_key,
    sparing_disk,
    text_bytes,
)
from closebell.llm.prefix_tree import find_similar_sets
from closebell.llm.tasks import Columns, map_text_batches, map_groups
from closebell.llm.words import (
    TokenisedBatch,
    ascii_lower,
    distinct,
    run_start_mask,
    mix_bits,
    window_hashes,
)
from closebell.operators.graphs import connected_components
from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize, staged

LINK_SCHEMA = f"node {ROW_KEY_TYPE}, n_links bigint, root {ROW_KEY_TYPE}"
# Using more parts than can differ lets a set skip its most frequent ones, such as boilerplate.
PARTS_PER_DIFFERENCE = 1.25


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    slice_sets: int = tiling.SETS_PER_SLICE,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lower-cased. A text shorter than ``width`` words
    is one shingle; a null or blank text has no shingles or links. Shingles are 64-bit hashes.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component), ``n_links`` (the number of other rows directly linked), ``row_key``
    and ``leads`` (whether it is the cluster representative). Duplicate rows are linked like any
    other copies and have the same ``leads`` value. Null ids sort last.

    Counting links is quadratic in the number of distinct near-duplicates in a cluster. Disabling
    ``count_links`` gives the same clusters, omits ``n_links`` and avoids all-pairs comparison within
    a cluster. Documents that resemble a cluster without linking to it are still compared with all
    of its members.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), text_bytes().alias("body")
    )
    with sparing_disk(docs.sparkSession), ExitStack() as stack:
        with staged(_build_signature_entries(texts, width, min_similarity)) as (
            entries,
            _,
        ):
            set_metadata = entries.filter("own_class").select(
                "doc_id", "row_key", "digest", "size"
            )
            doc_sets = materialize(set_metadata, "shingle-sets")
            block_members, _ = stack.enter_context(
                staged(_assign_blocks(entries, stack))
            )
        distinct_sets = materialize(_deduplicate_sets(doc_sets), "shingle-sets")

        def compute_links(assignments: DataFrame) -> DataFrame:
            tiles = _build_tiles(assignments, distinct_sets, texts)
            tile_links = map_groups(
                tiles, "tile", partial(_join_tiles, width, min_similarity), LINK_SCHEMA
            )
            return materialize(tile_links, "shingle-links")

        sliced_blocks = tiling.with_slice_counts(
            _merge_overlapping_blocks(block_members), slice_sets
        )
        if count_links:
            links = compute_links(tiling.plan_all_pair_tiles(sliced_blocks))
            return _expand_to_documents(
                doc_sets,
                _with_link_counts(
                    _with_component_root(distinct_sets, _find_component_roots(links)),
                    links,
                ),
            )
        roots = _find_roots_with_pruning(
            sliced_blocks, distinct_sets, compute_links, slice_sets
        )
        return _expand_to_documents(
            doc_sets, _with_component_root(distinct_sets, roots)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenisedBatch(ascii_lower(texts))
    shingle_sets = [distinct(shingles) for shingles in words.shingles(width)]
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_hashes = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        shingle_sets[text_idx] = window_hashes(word_hashes, len(word_hashes))
    return shingle_sets


def compute_part_signatures(
    shingles: np.ndarray, size_class: int, threshold: Fraction
) -> tuple[np.ndarray, int]:
    """Return a set's part signatures for a size class and how many of the most frequent it can skip.

    A pair's size class is the bit length of the smaller set's size. Empty parts are treated as the
    most frequent, and any that can be skipped are dropped up front.
    """
    max_size = 2**size_class - 1
    slack = threshold.denominator - threshold.numerator
    numerator = threshold.numerator
    part_count = math.ceil((max_size * slack // numerator + 1) * PARTS_PER_DIFFERENCE)
    required_count = min(len(shingles), max_size) * slack // numerator + 1
    lower_bounds = np.arange(part_count, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // part_count
    )
    prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    boundary_sums = prefix_sums[
        np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
    ]
    part_sums = boundary_sums[1:] - boundary_sums[:-1]
    signature_count = max(required_count, np.count_nonzero(part_sums))
    signatures = (part_sums + lower_bounds + np.uint64(size_class))[
        np.argsort(part_sums == 0, stable=True)
    ]
    # Six bytes are enough: a hash collision only adds an extra candidate.
    return (mix_bits(signatures[:signature_count]) >> 16).view(
        np.int64
    ), signature_count - required_count


def _build_signature_entries(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return a row with a unique ``entry`` id for each document and size class it could match in."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        entries = []
        for row_idx, shingles in enumerate(build_shingle_sets(batch["body"], width)):
            size = len(shingles)
            digest = xxhash.xxh3_128_digest(shingles)
            for size_class in range(
                math.ceil(size * threshold).bit_length(), size.bit_length() + 1
            ):
                parts, skip_count = (
                    compute_part_signatures(shingles, size_class, threshold)
                    if size
                    else (None, 0)
                )
                entries.append(
                    (
                        row_idx,
                        digest,
                        size,
                        size_class == size.bit_length(),
                        parts,
                        skip_count,
                    )
                )
        row_indices, *columns = zip(*entries)
        key_columns = {
            name: batch[name].take(list(row_indices)) for name in ("doc_id", "row_key")
        }
        return key_columns | dict(
            zip(["digest", "size", "own_class", "parts", "spare"], columns)
        )

    schema = (
        f"doc_id bigint, row_key {ROW_KEY_TYPE}, digest binary, size bigint, own_class boolean, "
        "parts array<bigint>, spare int"
    )
    return map_text_batches(texts, compute_batch_signatures, schema).withColumn(
        "entry", F.monotonically_increasing_id()
    )


def _assign_blocks(entries: DataFrame, stack: ExitStack) -> DataFrame:
    """Assign each set to a ``block`` for every shared part among its least frequent parts.

    The block id is the minimum ``entry`` id containing that part.
    """
    parts = entries.select("entry", F.explode("parts").alias("part"))
    part_counts = parts.groupBy("part").agg(
        F.count("entry").alias("held"), F.min("entry").alias("block")
    )
    shared_parts, _ = stack.enter_context(staged(part_counts.filter("held > 1")))
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("held", "part", "block")), asc=False
    )
    ranked = (
        join_lookup(parts, shared_parts, ["part"], "inner")
        .groupBy("entry")
        .agg(by_frequency_desc["block"].alias("blocks"))
        .join(entries.select("entry", "digest", "size", "spare"), "entry")
    )
    rarest_blocks = F.array_distinct(
        F.slice("blocks", F.col("spare") + 1, F.size("blocks"))
    )
    return ranked.select(
        "digest", "size", F.explode(rarest_blocks).alias("block")
    ).distinct()


def _merge_overlapping_blocks(block_members: DataFrame) -> DataFrame:
    """Remap each whole block to the minimum block id that any of its members belongs to."""
    blocks_per_set = block_members.groupBy("digest").agg(
        F.collect_list("block").alias("blocks")
    )
    block_mapping = (
        blocks_per_set.select(
            F.array_min("blocks").alias("least"), F.explode("blocks").alias("block")
        )
        .groupBy("block")
        .agg(F.min("least").alias("merged"))
    )
    remapped = join_lookup(block_members, block_mapping, ["block"], "inner")
    return remapped.select("digest", "size", F.col("merged").alias("block")).distinct()


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its representative ``node`` and count of ``copies``."""
    by_digest = doc_sets.filter("size > 0").groupBy("digest")
    return by_digest.agg(
        F.min("row_key").alias("node"), F.count("size").alias("copies")
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the minimum node in its connected component."""
    edges = links.filter("node != root").select(
        F.least("node", "root").alias("low"), F.greatest("node", "root").alias("high")
    )
    return connected_components(edges)


def _with_component_root(distinct_sets: DataFrame, roots: DataFrame) -> DataFrame:
    return distinct_sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_roots_with_pruning(
    sliced_blocks: DataFrame,
    distinct_sets: DataFrame,
    compute_links: Callable[[DataFrame], DataFrame],
    slice_sets: int,
) -> DataFrame:
    """Find components using one tile per slice, then compare only sets that are not yet connected."""
    with ExitStack() as stack:
        block_members, _ = stack.enter_context(staged(sliced_blocks))
        roots = _find_component_roots(
            compute_links(tiling.plan_tree_tiles(block_members))
        )
        roots_by_digest = _with_component_root(distinct_sets, roots).select(
            "digest", "root"
        )
        multi_slice_members = (
            block_members.filter("slices > 1")
            .drop("slices")
            .join(roots_by_digest, "digest")
        )
        multi_slice_members, _ = stack.enter_context(staged(multi_slice_members))
        assignments = tiling.plan_cross_group_tiles(multi_slice_members, slice_sets)
        assignments, (assignment_count,) = stack.enter_context(
            staged(assignments, F.count("digest"))
        )
        if not assignment_count:
            return roots
        return _find_component_roots(
            roots.unionByName(compute_links(assignments).select("node", "root"))
        )


def _build_tiles(
    assignments: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each set's text to its assigned tiles, flagged as ``stored``, ``probe`` or both."""
    replicated = (
        assignments.groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "own", "meets"))).alias(
                "blocks"
            )
        )
        .join(distinct_sets, "digest")
        .select("*", "node.*")
        .join(
            texts.select("row_key.*", "body").dropDuplicates(ROW_KEY_FIELDS),
            ROW_KEY_FIELDS,
        )
        .select("*", F.posexplode("blocks").alias("place", "at"))
        .select("*", "at.own", F.inline("at.meets"))
        .withColumn("other", F.explode(F.sequence("start", F.col("end") - 1)))
    )
    return replicated.select(
        F.xxhash64(
            "at.block", F.least("own", "other"), F.greatest("own", "other")
        ).alias("tile"),
        (F.col("own") <= F.col("other")).alias("stored"),
        (F.col("own") >= F.col("other")).alias("probe"),
        F.slice("blocks.block", 1, F.col("place")).alias("earlier_blocks"),
        "node",
        "copies",
        "body",
    )


def _join_tiles(width: int, threshold: Fraction, batch: pa.RecordBatch) -> Columns:
    """Return each linked ``node`` with its per-tile ``n_links`` and ``root`` (min connected node)."""
    ids, text_hashes = (column.to_numpy() for column in batch["node"].flatten())
    batch = batch.take(np.lexsort([text_hashes, ids, batch["tile"].to_numpy()]))
    shingle_sets = build_shingle_sets(batch["body"], width)
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist()
    for start, end in pairwise([*tile_starts, len(batch)]):
        adjacency = _compute_tile_adjacency(
            batch[start:end], shingle_sets[start:end], threshold
        )
        node_indices = np.arange(end - start)
        roots[start:end] = start + label_connected_components(
            node_indices, node_indices, adjacency
        )
        n_links[start:end] = adjacency @ copies[start:end]
    linked_rows = np.flatnonzero(n_links)
    nodes = batch["node"]
    return {
        "node": nodes.take(linked_rows),
        "n_links": n_links[linked_rows],
        "root": nodes.take(roots[linked_rows]),
    }


def _compute_tile_adjacency(
    tile: pa.RecordBatch, shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a tile's symmetric adjacency matrix, excluding links counted in an earlier block."""
    stored_indices, probe_indices = (
        np.flatnonzero(tile[side]) for side in ("stored", "probe")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for row_idx, matches in find_similar_sets(
        shingle_sets, stored_indices, probe_indices, threshold
    ):
        adjacency[row_idx, matches] = True
    rows_by_earlier_block: dict[int, list[int]] = {}
    for row_idx, blocks in enumerate(tile["earlier_blocks"].to_pylist()):
        for block in blocks:
            rows_by_earlier_block.setdefault(block, []).append(row_idx)
    for row_indices in rows_by_earlier_block.values():
        adjacency[np.ix_(row_indices, row_indices)] = False
    return adjacency | adjacency.T


def _with_link_counts(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    cross_set_counts = links.groupBy("node").agg(F.sum("n_links").alias("outside"))
    sets_with_counts = distinct_sets.join(cross_set_counts, "node", "left")
    return sets_with_counts.withColumn(
        "n_links", F.col("copies") - 1 + F.zeroifnull("outside")
    )


def _expand_to_documents(doc_sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    root = F.coalesce("root", "row_key")
    link_count_cols = (
        [F.zeroifnull("n_links").alias("n_links")]
        if "n_links" in distinct_sets.columns
        else []
    )
    return join_lookup(doc_sets, distinct_sets, ["digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.least("doc_id", F.nullif(root["id"], F.lit(MAX_DOC_ID))).alias(
            "component_id"
        ),
        *link_count_cols,
        "row_key",
        (root == F.col("row_key")).alias("leads"),
    )
