"""Approximate nearest-neighbour search for each ticker's peers by return correlation.

Tickers are clustered into index cells, and each is compared with the members of its nearest cells.
At a fixed search depth, recall drops as the market grows, so an exact search on a sample of tickers
provides ground truth, and the depth for all tickers is raised until the target recall is met. A
deeper search costs more compute, but each vector is still shuffled at most once per region.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.matrices import (
    as_matrix,
    top_k_per_row,
    slice_batches,
    group_indices_by_value,
)
from closebell.operators.selection import top_n_per_key
from closebell.operators.vector_index import IndexCells, build_index
from closebell.operators.vectors import ReturnVectors, build_return_vectors
from closebell.sources.scratch import materialize

log = logging.getLogger(__name__)

PEER_PAIR_SCHEMA = "ticker string, peer_ticker string, correlation double"
# Correlations within this tolerance are treated as ties.
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PeerSearchConfig:
    """Result size and accuracy settings for the peer search.

    Attributes:
        peers: Number of peers to return per ticker.
        orderings: Minimum number of cells to search per ticker.
        cell_rows: Target number of tickers per index centroid; higher in a very large market.
        passes: Number of k-means iterations used to refine the centroids.
        recall: Minimum fraction of the true peers that must be found.
        probes: Number of tickers sampled to measure recall.
    """

    peers: int = 5
    orderings: int = 10
    cell_rows: int = 256
    passes: int = 2
    recall: float = 0.95
    probes: int = 512


def similar_tickers(
    prices: DataFrame, config: PeerSearchConfig = PeerSearchConfig()
) -> DataFrame:
    """Find each ticker's most correlated peers, with the exact correlation for each pair."""
    return find_nearest_peers(build_return_vectors(prices), config)


def find_nearest_peers(
    vectors: ReturnVectors, config: PeerSearchConfig = PeerSearchConfig()
) -> DataFrame:
    """Run the :func:`similar_tickers` search on precomputed return vectors."""
    neighbours = _search_to_target_recall(vectors, config)
    rank_window = Window.partitionBy("ticker").orderBy(
        F.desc("correlation"), "peer_ticker"
    )
    return (
        neighbours.withColumn("peer_rank", F.row_number().over(rank_window))
        .select("ticker", "peer_rank", "peer_ticker", "correlation")
        .filter(F.col("peer_rank") <= config.peers)
    )


def _search_to_target_recall(
    vectors: ReturnVectors, config: PeerSearchConfig
) -> DataFrame:
    """Find each ticker's nearest neighbours, doubling the depth until the target recall is met."""
    if not vectors.count:
        return vectors.rows.sparkSession.createDataFrame([], PEER_PAIR_SCHEMA)
    members, cells = build_index(
        vectors, max(config.cell_rows, config.peers + 1), config.passes
    )
    block_rows = vectors.block_rows()
    ground_truth = _compute_ground_truth_peers(members, cells, config, block_rows)
    depth = max(config.orderings, _estimate_search_depth(ground_truth, config))
    expected_count = vectors.count * min(config.peers, vectors.count - 1)
    while True:
        queries = _assign_queries_to_regions(members, cells, depth, block_rows)
        neighbours = _find_top_k_in_cells(
            queries, members, cells, config.peers, block_rows
        )
        recall = _compute_recall(neighbours, ground_truth)
        log.info(
            "The nearest %d cells hold %.1f%% of the probes' peers", depth, 100 * recall
        )
        # Searching all cells is exhaustive, so the result is exact.
        if depth >= len(cells) or (
            recall >= config.recall and neighbours.count() == expected_count
        ):
            return neighbours
        depth *= 2


def _compute_ground_truth_peers(
    members: DataFrame, cells: IndexCells, config: PeerSearchConfig, block_rows: int
) -> DataFrame:
    """Find exact neighbours for a sample of tickers, with the search ``depth`` needed for each."""
    # Salt the hash so that the probes are sampled independently of the centroid training set.
    sample_hash = F.xxhash64("ticker", F.lit("probe"))
    sampled_tickers = (
        members.select("ticker").orderBy(sample_hash, "ticker").limit(config.probes)
    )
    probes = members.join(F.broadcast(sampled_tickers), "ticker", "left_semi").toArrow()
    tickers = probes["ticker"].to_numpy()
    k = config.peers
    matrix = as_matrix(probes["vector"]) if len(probes) else cells.centres[:0]

    def find_exact_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = cells.nearest_first(matrix).argsort(axis=1) + 1
        for block in slice_batches(batches, block_rows):
            block_tickers = block["ticker"].to_numpy(zero_copy_only=False)
            correlations = (matrix @ as_matrix(block["vector"]).T).clip(-1, 1)
            correlations[
                np.intersect1d(tickers, block_tickers, return_indices=True)[1:]
            ] = -np.inf
            depths = cell_ranks[:, block["cell"].to_numpy()]
            # Break ties in favour of the lowest search depth.
            scores = correlations - depths * (ROUNDING_TOLERANCE / len(cells))
            rows, columns = top_k = top_k_per_row(scores, k)
            pairs = pa.array(tickers[rows], pa.string()), block["ticker"].take(columns)
            arrays = [*pairs, correlations[top_k], depths[top_k], scores[top_k]]
            yield pa.record_batch(
                arrays, ["ticker", "peer_ticker", "correlation", "depth", "merit"]
            )

    candidates = members.mapInArrow(
        find_exact_top_k, f"{PEER_PAIR_SCHEMA}, depth bigint, merit double"
    )
    candidates = candidates.filter(F.col("ticker") != F.col("peer_ticker"))
    top_peers = top_n_per_key(
        candidates, ["ticker"], [F.desc("merit"), "peer_ticker"], k
    )
    return materialize(top_peers, "true-peers")


def _estimate_search_depth(ground_truth: DataFrame, config: PeerSearchConfig) -> int:
    """Estimate how many cells the target recall requires, with a margin of two standard errors."""
    variance = max(config.recall * (1 - config.recall), 0) / max(config.probes, 1)
    quantile = min(config.recall + 2 * math.sqrt(variance), 1.0)
    return math.ceil(ground_truth.agg(F.percentile("depth", quantile)).first()[0] or 1)


def _compute_recall(neighbours: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, where a hit is any neighbour at least as correlated as the k-th true peer."""
    thresholds = ground_truth.groupBy("ticker").agg(
        F.min("correlation").alias("bar"), F.count(F.lit(1)).alias("wanted")
    )
    hits = F.count_if(F.col("correlation") >= F.col("bar") - ROUNDING_TOLERANCE).alias(
        "good"
    )
    hit_counts = (
        thresholds.join(neighbours, "ticker", "left")
        .groupBy("ticker", "wanted")
        .agg(hits)
    )
    total_hits, total_expected = hit_counts.agg(
        F.sum(F.least("good", "wanted")), F.sum("wanted")
    ).first()
    return total_hits / total_expected if total_expected else 1.0


def _assign_queries_to_regions(
    members: DataFrame, cells: IndexCells, depth: int, block_rows: int
) -> DataFrame:
    """Split each ticker's ``depth`` nearest cells into one row per ``region``, listed in ``sought``."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, block_rows):
            nearest = cells.nearest_first(as_matrix(block["vector"]))[:, :depth].astype(
                np.int32
            )
            for region, indices in group_indices_by_value(
                cells.region_of[nearest.ravel()]
            ):
                rows, offsets = np.unique(
                    indices // nearest.shape[1], return_index=True
                )
                target_cells = pa.ListArray.from_arrays(
                    np.r_[offsets, len(indices)], nearest.flat[indices]
                )
                arrays = [
                    *block.take(rows).columns,
                    np.full(len(rows), region),
                    target_cells,
                ]
                yield pa.record_batch(arrays, ["ticker", "vector", "region", "sought"])

    schema = "ticker string, vector array<double>, region int, sought array<int>"
    return members.select("ticker", "vector").mapInArrow(route_queries, schema)


def _find_top_k_in_cells(
    queries: DataFrame, members: DataFrame, cells: IndexCells, k: int, block_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours among the members of its target cells.

    Each task first buffers one region's members in memory, then streams the queries against them.
    """

    def search_batch(
        batch: pa.RecordBatch, members_by_cell: dict[int, list]
    ) -> pa.RecordBatch:
        matrix = as_matrix(batch["vector"])
        tickers = batch["ticker"].to_numpy(zero_copy_only=False)
        # Keep k + 1 candidates, since a ticker also matches itself.
        top_scores = np.full((len(batch), k + 1), -np.inf)
        peers = np.full(top_scores.shape, None, object)
        parent_indices = np.asarray(pc.list_parent_indices(batch["sought"]))
        for cell, indices in group_indices_by_value(
            np.asarray(batch["sought"].flatten())
        ):
            query_rows = parent_indices[indices]
            for member_tickers, member_matrix in members_by_cell[cell]:
                correlations = matrix[query_rows] @ member_matrix.T
                improves_top_k = correlations.max(axis=1) > top_scores[query_rows].min(
                    axis=1
                )
                if improves_top_k.any():
                    rows = query_rows[improves_top_k]
                    correlations = correlations[improves_top_k]
                    block_top_k = top_k_per_row(correlations, k + 1)
                    shape = (len(rows), -1)
                    scores = np.hstack(
                        [top_scores[rows], correlations[block_top_k].reshape(shape)]
                    )
                    merged_peers = np.hstack(
                        [peers[rows], member_tickers[block_top_k[1]].reshape(shape)]
                    )
                    top_k = top_k_per_row(scores, k + 1)
                    top_scores[rows], peers[rows] = scores[top_k].reshape(
                        shape
                    ), merged_peers[top_k].reshape(shape)
        valid_indices = np.nonzero(
            np.isfinite(top_scores) & (peers != tickers[:, None])
        )
        pairs = batch["ticker"].take(valid_indices[0]), pa.array(
            peers[valid_indices], pa.string()
        )
        columns = ["ticker", "peer_ticker", "correlation"]
        return pa.record_batch([*pairs, top_scores[valid_indices].clip(-1, 1)], columns)

    def search_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members_by_cell = defaultdict(list)
        for batch in slice_batches(batches, block_rows):
            if len(member_batch := batch.filter(batch["cell"].is_valid())):
                tickers = member_batch["ticker"].to_numpy(zero_copy_only=False)
                matrix = as_matrix(member_batch["vector"])
                for cell, rows in group_indices_by_value(
                    member_batch["cell"].to_numpy()
                ):
                    members_by_cell[cell].append((tickers[rows], matrix[rows]))
            if len(query_batch := batch.filter(batch["cell"].is_null())):
                yield search_batch(query_batch, members_by_cell)

    routed_members = members.withColumn("region", F.get(F.lit(cells.region_of), "cell"))
    candidates = (
        routed_members.unionByName(queries, allowMissingColumns=True)
        .repartitionById(int(cells.region_of.max()) + 1, F.col("region"))
        .sortWithinPartitions(F.asc_nulls_last("cell"), "ticker")
        .mapInArrow(search_region, PEER_PAIR_SCHEMA)
    )
    top_peers = top_n_per_key(
        candidates, ["ticker"], [F.desc("correlation"), "peer_ticker"], k
    )
    return materialize(top_peers, "neighbours")
