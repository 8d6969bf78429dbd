"""Build vectors from ticker return series and compare them in tiles of bounded size.

A vector has one entry per trading session, so the calendar bounds its dimension. Vectors are
mean-centred and have unit norm, so the dot product of two is their Pearson correlation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.matrices import (
    as_matrix,
    as_vectors,
    slice_batches,
    normalise_rows,
)
from closebell.operators.returns import MIN_RETURNS, plausible_returns
from closebell.operators.skew import with_group_position
from closebell.sources.scratch import materialize, materialize_counting

# Vectors are multiplied in blocks of at most this many rows and entries.
BLOCK_ROWS = 2048
BLOCK_ENTRIES = 2**20
# Each task gets up to this many blocks per side, which reduces row replication across tasks.
BLOCKS_PER_TILE = 8
# Each LSH ordering uses one hyperplane per hash bit, defined by two tickers from the sample.
NUM_HYPERPLANES = 64
TICKER_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class ReturnVectors:
    """``count`` materialized rows, each with a ``ticker`` and a ``vector`` of ``width`` entries."""

    rows: DataFrame
    count: int
    width: int

    def block_rows(self, max_rows: int = BLOCK_ROWS) -> int:
        """Return the number of vectors per block."""
        return _block_rows(self.width, max_rows)


def build_return_vectors(
    prices: DataFrame, keep_constant: bool = False
) -> ReturnVectors:
    """Build a vector for each ticker with enough plausible returns, zero-filling missing returns.

    Tickers with constant returns are excluded unless ``keep_constant`` is set.
    """
    epoch_day = F.unix_date("trade_date")
    trading_days = np.array(sorted(prices.agg(F.collect_set(epoch_day)).first()[0]))
    block_rows = _block_rows(len(trading_days), BLOCK_ROWS)

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_rows):
            entries = batch["entries"].flatten()
            row_indices = np.asarray(pc.list_parent_indices(batch["entries"]))
            matrix = np.zeros((len(batch), len(trading_days)))
            col_indices = np.searchsorted(trading_days, entries.field("day"))
            matrix[row_indices, col_indices] = entries.field("day_return")
            vectors = as_vectors(
                normalise_rows(matrix - matrix.mean(axis=1, keepdims=True))
            )
            yield pa.record_batch({"ticker": batch["ticker"], "vector": vectors})

    series_df = (
        plausible_returns(prices)
        .groupBy("ticker")
        .agg(
            F.collect_list(F.struct(epoch_day.alias("day"), "day_return")).alias(
                "entries"
            ),
            (F.max("day_return") > F.min("day_return")).alias("varies"),
        )
        .filter(
            (F.size("entries") >= MIN_RETURNS)
            & (F.col("varies") | F.lit(keep_constant))
        )
    )
    dense_df = series_df.mapInArrow(densify, "ticker string, vector array<double>")
    return ReturnVectors(
        *materialize_counting(dense_df, "return-vectors"), len(trading_days)
    )


def sum_vectors(df: DataFrame, key: str) -> DataFrame:
    """Sum ``vector`` element-wise per ``key``, with the row count as ``members``.

    Vectors are exploded into entries so each task can partially aggregate before the shuffle.
    """
    return (
        df.select(key, F.posexplode("vector").alias("place", "entry"))
        .groupBy(key, "place")
        .agg(F.sum("entry").alias("entry"), F.count(F.lit(1)).alias("members"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"].alias(
                "vector"
            ),
            F.max("members").alias("members"),
        )
    )


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Compare each query vector with each candidate in the same ``cell`` exactly once.

    Both inputs have ``cell``, ``name`` and ``vector`` columns. Each side of a cell is
    hash-partitioned into tiles of a few blocks, and a task gets one tile from each side, so a
    skewed cell is distributed across the cluster. ``compare`` multiplies two blocks and returns
    only the results to keep; the full cross product is never materialized as rows.
    """

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        num_blocks = F.ceil(F.count(F.lit(1)) / block_rows)
        blocks_per_tile = F.least(F.floor(F.sqrt(num_blocks)), F.lit(BLOCKS_PER_TILE))
        return df.groupBy("cell").agg(
            F.ceil(num_blocks / blocks_per_tile).alias(count_col)
        )

    def hash_to_tile(count_col: str) -> Column:
        return F.pmod(F.xxhash64("name"), count_col)

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def compare_sides(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["is_seeker"]), tile.filter(
            pc.invert(tile["is_seeker"])
        )
        block_pairs = product(*(slice_batches([side], block_rows) for side in sides))
        return pa.concat_tables(
            [compare(*pair) for pair in block_pairs] or [pa.table({})]
        )

    tile_counts_df = count_tiles(queries, "seeker_tiles").join(
        count_tiles(candidates, "candidate_tiles"), "cell"
    )
    query_tiles_df = queries.join(tile_counts_df, "cell").select(
        *queries.columns,
        F.lit(True).alias("is_seeker"),
        hash_to_tile("seeker_tiles").alias("seeker_tile"),
        explode_tiles("candidate_tiles").alias("candidate_tile"),
    )
    candidate_tiles_df = candidates.join(tile_counts_df, "cell").select(
        *candidates.columns,
        F.lit(False).alias("is_seeker"),
        explode_tiles("seeker_tiles").alias("seeker_tile"),
        hash_to_tile("candidate_tiles").alias("candidate_tile"),
    )
    tiled_df = query_tiles_df.unionByName(candidate_tiles_df, allowMissingColumns=True)
    return apply_per_group(
        tiled_df, ["cell", "seeker_tile", "candidate_tile"], compare_sides, schema
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    # Groups are compute-heavy for their size, so stop Spark coalescing partitions by byte size.
    repartitioned_df = df.repartition(_task_count(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(func, schema)


def assign_lsh_cells(
    vectors: ReturnVectors,
    rows_per_cell: int,
    orderings: int = 1,
    within: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Assign each ``ticker`` a ``cell`` per ``ordering``; similar tickers tend to share cells.

    Each ordering sorts a group's tickers by a locality-sensitive hash whose hyperplanes each lie
    midway between two sampled tickers. The result is split into cells of ``rows_per_cell`` tickers
    or up to twice that, so cell size is bounded regardless of ticker count or similarity. Each
    ``seed`` produces different orderings.
    """
    sample_table = (
        vectors.rows.orderBy(F.xxhash64("ticker"), "ticker")
        .limit(TICKER_SAMPLE_SIZE)
        .toArrow()
    )
    points = (
        as_matrix(sample_table["vector"])
        if len(sample_table)
        else np.zeros((1, vectors.width))
    )
    pair_indices = np.random.default_rng(seed).integers(
        len(points), size=(2, orderings * NUM_HYPERPLANES)
    )
    hyperplanes = points[pair_indices[0]] - points[pair_indices[1]]

    @F.arrow_udf("array<bigint>")
    def hash_vectors(column: pa.Array) -> pa.Array:
        sign_bits = [
            as_matrix(block) @ hyperplanes.T > 0
            for block in slice_batches([column], BLOCK_ROWS)
        ]
        packed = np.packbits(np.vstack(sign_bits), axis=1).view(">i8")
        return as_vectors(packed.astype(np.int64))

    hash_codes = F.posexplode(hash_vectors("vector")).alias("ordering", "code")
    hashed_df = materialize(
        vectors.rows.select("ticker", *within, hash_codes), "similarity-codes"
    )
    ranked_df = with_group_position(
        hashed_df, [*within, "ordering"], ["code", "ticker"]
    )
    cell = F.expr(
        f"position * greatest(group_size div {rows_per_cell}, 1) div group_size"
    )
    return ranked_df.select("ticker", *within, "ordering", cell.alias("cell"))


def _task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def _block_rows(width: int, max_rows: int) -> int:
    return max(1, min(max_rows, BLOCK_ENTRIES // max(width, 1)))
