"""NumPy helpers for tasks that process batches of equal-length vectors."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

ArrowData = pa.Table | pa.RecordBatch


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of vectors, inverting :func:`as_matrix`."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns, matrix.ravel()
    )


def slice_batches(batches: Iterable[ArrowData], max_rows: int) -> Iterator[ArrowData]:
    """Split Arrow batches or tables into consecutive slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest scores, unsorted."""
    k = min(k, scores.shape[1])
    column_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    return np.repeat(np.arange(len(scores)), k), column_indices.ravel()


def group_indices_by_value(
    values: np.ndarray,
) -> Iterator[tuple[np.generic, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, both in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct, np.split(order, starts[1:]))


def label_connected_components(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    ``adjacency[i, j]`` is true if nodes ``left[i]`` and ``right[j]`` share an edge. Each pass uses
    one edge per node, so a dense matrix costs no more than a sparse one.
    """
    root = np.arange(max(left.max(), right.max()) + 1)
    while (cross_edges := adjacency & (root[left][:, None] != root[right])).any():
        row_mask = cross_edges.any(axis=1)
        col_mask = cross_edges.any(axis=0)
        neighbours = (
            right[cross_edges.argmax(axis=1)[row_mask]],
            left[cross_edges.argmax(axis=0)[col_mask]],
        )
        src_roots = root[np.r_[left[row_mask], right[col_mask]]]
        dst_roots = root[np.r_[neighbours]]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root[root] != root).any():
            root = root[root]
    return root


# Pickle these helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
