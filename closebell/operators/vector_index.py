"""An index of return vectors, clustered into cells by centroid and grouped into regions.

Only the centroids are fitted on a sample; every ticker is assigned to a cell. Each task processes
one region of similar cells, and a ticker is shuffled to a region once regardless of how many of
its cells it probes.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.matrices import as_matrix, slice_batches, normalise_rows
from closebell.operators.vectors import ReturnVectors
from closebell.sources.scratch import materialize

# Limits for fitting centroids. The per-centroid sample size and total entry cap are approximate.
MAX_CENTROIDS = 1024
SAMPLES_PER_CENTROID = 32
MAX_SAMPLE_ENTRIES = 2**23
# Use up to REGIONS regions, adding more only to keep each one near REGION_ENTRIES entries.
REGIONS = 16
REGION_ENTRIES = 2**24


@dataclass(frozen=True)
class IndexCells:
    """The centroids (``centres``), with the centroid index and region index of each cell."""

    centres: np.ndarray
    centre_of: np.ndarray
    region_of: np.ndarray

    def __len__(self) -> int:
        return len(self.centre_of)

    def nearest_first(self, matrix: np.ndarray) -> np.ndarray:
        """Return all cell indices in probe order, nearest first, for each row of ``matrix``."""
        return np.argsort(
            -(matrix @ self.centres.T)[:, self.centre_of], axis=1, kind="stable"
        )


def build_index(
    vectors: ReturnVectors, rows_per_cell: int, iterations: int
) -> tuple[DataFrame, IndexCells]:
    """Return each ``ticker`` and ``vector`` with its assigned ``cell``, plus the cell metadata.

    ``vectors`` must not be empty. A cluster over twice the average size is split into several
    cells, so cells stay balanced even when the tickers are very similar.
    """
    centroids = _fit_centroids(vectors, rows_per_cell, iterations)
    block_rows = vectors.block_rows()

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_rows):
            nearest = (as_matrix(batch["vector"]) @ centroids.T).argmax(axis=1)
            yield batch.append_column("centre", pa.array(nearest, pa.int32()))

    schema = "ticker string, vector array<double>, centre int"
    assigned_df = materialize(
        vectors.rows.select("ticker", "vector").mapInArrow(assign_centroids, schema),
        "index",
    )
    counts = dict(assigned_df.groupBy("centre").count().collect())
    cluster_sizes = np.array(
        [counts.get(centroid, 0) for centroid in range(len(centroids))]
    )

    rows_per_region = max(1, REGION_ENTRIES // vectors.width)
    cell_counts = np.ceil(
        cluster_sizes / min(2 * vectors.count / len(centroids), rows_per_region)
    ).astype(int)
    cell_to_centroid = np.repeat(np.arange(len(centroids)), cell_counts)
    cell_sizes = cluster_sizes[cell_to_centroid] / cell_counts[cell_to_centroid]
    num_regions = min(
        len(cell_sizes), max(REGIONS, math.ceil(vectors.count / rows_per_region))
    )
    cell_to_region = (
        (cell_sizes.cumsum() - cell_sizes / 2) * num_regions / vectors.count
    ).astype(np.int32)

    first_cell, num_cells = (
        F.get(F.lit(lookup), "centre")
        for lookup in (cell_counts.cumsum() - cell_counts, cell_counts)
    )
    cell = (first_cell + F.pmod(F.xxhash64("ticker"), num_cells)).cast("int")
    return assigned_df.select("ticker", "vector", cell.alias("cell")), IndexCells(
        centroids, cell_to_centroid, cell_to_region
    )


def _fit_centroids(
    vectors: ReturnVectors, rows_per_cell: int, iterations: int
) -> np.ndarray:
    """Fit k-means centroids on a bounded sample, ordered so that similar ones are adjacent."""
    centroid_budget = MAX_SAMPLE_ENTRIES // (vectors.width * SAMPLES_PER_CENTROID)
    num_centroids = min(vectors.count // rows_per_cell, MAX_CENTROIDS, centroid_budget)
    if num_centroids < 2:
        return np.zeros((1, vectors.width))
    hash_bucket = F.pmod(F.xxhash64("ticker", F.lit("centre")), F.lit(vectors.count))
    sample_df = vectors.rows.filter(hash_bucket < num_centroids * SAMPLES_PER_CENTROID)
    sample_table = sample_df.select(
        "ticker", F.col("vector").cast("array<float>")
    ).toArrow()
    points = as_matrix(sample_table.sort_by("ticker")["vector"])
    centroids = normalise_rows(
        np.array([cluster.sum(axis=0) for cluster in _bisect(points, num_centroids)])
    )
    for _ in range(iterations):
        blocks = np.array_split(points, SAMPLES_PER_CENTROID)
        nearest = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        # Include each centroid in its own sum, so an empty cluster's centroid is unchanged.
        np.add.at(centroids, nearest, points)
        centroids = normalise_rows(centroids)
    return centroids.astype(float)


def _bisect(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Recursively split ``points`` by principal component into ``num_clusters`` balanced groups."""
    if num_clusters == 1 or len(points) < num_clusters:
        return [points]
    centred = points - points.mean(axis=0)
    direction = centred[:1]
    for _ in range(8):
        direction = normalise_rows(direction @ centred.T @ centred)
    sorted_points = points[np.argsort(centred @ direction[0], kind="stable")]
    low, high = np.split(
        sorted_points, [len(points) * (num_clusters // 2) // num_clusters]
    )
    return _bisect(low, num_clusters // 2) + _bisect(
        high, num_clusters - num_clusters // 2
    )


# Pickle IndexCells by value in task closures, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
