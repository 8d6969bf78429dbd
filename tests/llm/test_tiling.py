from itertools import combinations

from pyspark.sql import functions as F

from closebell.llm import tiling


def make_block_df(spark, count: int):
    return spark.range(count).selectExpr("7L AS block", "id AS digest", "50L AS size")


def get_slice_pairings(assignments_df) -> dict[int, tuple[int, set[int]]]:
    """Map each member's digest to its slice and the set of slices it is compared with."""
    return {
        row.digest: (
            row.own,
            {other for start, end in row.meets for other in range(start, end)},
        )
        for row in assignments_df.collect()
    }


def test_tree_tiling_replication_is_bounded_regardless_of_block_size(spark):
    for count in (2000, 20_000):
        pairings = get_slice_pairings(
            tiling.plan_tree_tiles(
                tiling.with_slice_counts(make_block_df(spark, count), 50)
            )
        )
        tile_counts = [len(paired_slices) for _, paired_slices in pairings.values()]
        assert len(tile_counts) == count and sum(tile_counts) < 2.3 * count
        assert max(tile_counts) <= tiling.FAN_OUT + 1
        tiles = {
            (left, right)
            for left, paired_slices in pairings.values()
            for right in paired_slices
        }
        assert tiles == {(right, left) for left, right in tiles}


def test_cross_group_tiles_pair_only_members_of_different_groups(spark):
    def get_root(digest):
        return digest // 100 if digest < 200 else digest

    root_expr = F.expr("if(digest < 200, digest div 100, digest)")
    pairings = get_slice_pairings(
        tiling.plan_cross_group_tiles(
            make_block_df(spark, 250).withColumn("root", root_expr), 20
        )
    )
    for left, right in combinations(range(250), 2):
        (left_slice, left_targets), (right_slice, right_targets) = (
            pairings[left],
            pairings[right],
        )
        assert (
            (right_slice in left_targets)
            == (left_slice in right_targets)
            == (get_root(left) != get_root(right))
        )


def test_single_group_block_has_no_cross_group_tiles(spark):
    assert tiling.plan_cross_group_tiles(
        make_block_df(spark, 500).withColumn("root", F.lit(0)), 20
    ).isEmpty()
