"""Partition blocks of sets into bounded slices and plan which slice pairs (tiles) to compare.

Each strategy takes block members (``block``, ``digest``, ``size``) and returns tile assignments:
``block``, ``digest``, the member's slice (``own``) and the slice ranges to compare (``meets``).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.tasks import task_count
from closebell.operators.skew import join_lookup

SETS_PER_SLICE = 512
# Sets are weighted in units of this many shingles, so slices of long documents hold fewer sets.
SHINGLES_PER_SET = 1024
# To improve parallelism, slices may be up to this many times smaller than memory requires.
SLICE_REFINEMENT_FACTOR = 4
FAN_OUT = 16


def with_slice_counts(members: DataFrame, sets_per_slice: int) -> DataFrame:
    """Add each block's number of ``slices`` to its members, dropping single-member blocks."""
    blocks = _slice_counts(members, sets_per_slice, "block").filter("sets > 1")
    return join_lookup(members, blocks.drop("sets"), ["block"], "inner")


def plan_all_pair_tiles(sliced_members: DataFrame) -> DataFrame:
    """Plan one comparison per pair in a block. The tile count is quadratic in the slice count."""
    return _build_tile_assignments(
        sliced_members, _hash_slice_id(), (F.lit(0), F.col("slices"))
    )


def plan_tree_tiles(sliced_members: DataFrame) -> DataFrame:
    """Plan one tile per slice, pairing it with its parent in a tree and the root with itself."""
    slice_id = _hash_slice_id()
    parent = F.floor(slice_id / FAN_OUT)
    child_range = F.greatest(slice_id * FAN_OUT, F.lit(1)), F.least(
        (slice_id + 1) * FAN_OUT, "slices"
    )
    return _build_tile_assignments(
        sliced_members, slice_id, (parent, parent + 1), child_range
    )


def plan_cross_group_tiles(members: DataFrame, sets_per_slice: int) -> DataFrame:
    """Plan tiles covering every pair in a block whose known groups have a different ``root``.

    A group large enough to fill a slice gets its own ``crowd`` id and dedicated slices, which are
    never compared with each other. Smaller groups share the remaining slices under ``crowd`` 0.
    """
    block_window = Window.partitionBy("block")
    large_groups = (
        members.groupBy("block", "root")
        .agg(_weighted_set_count().alias("weight"))
        .filter(SLICE_REFINEMENT_FACTOR * F.col("weight") >= sets_per_slice)
        .select(
            "block",
            "root",
            F.row_number().over(block_window.orderBy("root")).alias("crowd"),
        )
    )
    labelled_members = join_lookup(
        members, large_groups, ["block", "root"], "left"
    ).fillna(0, ["crowd"])
    slice_ranges = (
        _slice_counts(labelled_members, sets_per_slice, "block", "crowd")
        .withColumn("end", F.sum("slices").over(block_window.orderBy("crowd")))
        .withColumn("total", F.sum("slices").over(block_window))
        .filter("crowd = 0 OR slices < total")
    )
    start = F.col("end") - F.col("slices")
    upper_start = F.when(F.col("crowd") == 0, start).otherwise(F.col("end"))
    joined = join_lookup(labelled_members, slice_ranges, ["block", "crowd"], "inner")
    return _build_tile_assignments(
        joined,
        start + _hash_slice_id(),
        (F.lit(0), start),
        (upper_start, F.col("total")),
    )


def _weighted_set_count() -> Column:
    return F.sum(F.greatest(F.lit(1), F.col("size") / SHINGLES_PER_SET))


def _slice_counts(members: DataFrame, sets_per_slice: int, *keys: str) -> DataFrame:
    target_slices = math.isqrt(2 * task_count(members.sparkSession)) + 1
    refined_slices = F.least(
        F.ceil(SLICE_REFINEMENT_FACTOR * _weighted_set_count() / sets_per_slice),
        F.lit(target_slices),
    )
    slices = F.least(
        F.greatest(F.ceil(_weighted_set_count() / sets_per_slice), refined_slices),
        F.count("size"),
    )
    return members.groupBy(*keys).agg(
        slices.alias("slices"), F.count("size").alias("sets")
    )


def _hash_slice_id() -> Column:
    return F.pmod(F.xxhash64("digest"), "slices")


def _build_tile_assignments(
    members: DataFrame, slice_id: Column, *ranges: tuple[Column, Column]
) -> DataFrame:
    range_structs = [
        F.struct(start.alias("start"), end.alias("end")) for start, end in ranges
    ]
    non_empty_ranges = F.filter(
        F.array(*range_structs), lambda r: r["start"] < r["end"]
    )
    return members.select(
        "digest", "block", slice_id.alias("own"), non_empty_ranges.alias("meets")
    )
