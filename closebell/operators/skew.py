"""Skew-aware joins and ordered windows for groups that may be too large for one task.

A join or a window sends each group to one task. That is fine for a ticker's daily bars, but one
ticker can dominate the deliveries or a snapshot's lines, and each month contains every ticker.

The window operators compute group sizes first. Regular groups use a plain window; skewed groups
are range-partitioned into slices that are processed in parallel, with the same result. These
operators read their input more than once, so it should be materialized.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.operators.selection import top_n_per_key, cumulative_window
from closebell.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.closebell.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows``, which may contain hot keys, to a ``lookup`` table with unique keys.

    Spark broadcasts the lookup table if it is under the size threshold. Otherwise it shuffles both
    sides and splits hot keys across tasks, unless a downstream step relies on the join's
    partitioning. Also joining on a hash of the keys, which no downstream step groups by, prevents
    that dependency.
    """
    dtypes = dict(rows.dtypes)
    lookup_keys = {f"_their_{name}": F.col(name).cast(dtypes[name]) for name in keys}
    conditions = [F.hash(*keys) == F.hash(*lookup_keys)]
    conditions += [
        F.col(key) == F.col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    return rows.join(lookup.withColumns(lookup_keys).drop(*keys), conditions, how).drop(
        *lookup_keys
    )


def apply_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, window)``, which adds columns using up to ``lookback`` prior rows.

    ``keys`` must not be null, and ``order_by`` must be unique within a group.
    """
    regular_rows, sliced, slice_count = _split_skewed_groups(rows, keys, order_by)
    result = transform(regular_rows, Window.partitionBy(*keys).orderBy(*order_by))
    if sliced is None:
        return result
    lookback_rows = _slice_lookback_rows(sliced, keys, order_by, lookback)
    padded = sliced.withColumn("_own", F.lit(True)).unionByName(
        lookback_rows.withColumn("_own", F.lit(False))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    transformed = transform(_repartition_by_slice(padded, slice_count), slice_window)
    return result.unionByName(transformed.filter("_own").drop("_own", "_slice"))


def with_group_position(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``."""
    regular_rows, sliced, slice_count = _split_skewed_groups(rows, keys, order_by)
    group_window = Window.partitionBy(*keys)
    result = regular_rows.withColumns(
        {
            "position": F.row_number()
            .over(group_window.orderBy(*order_by))
            .cast("bigint")
            - 1,
            "group_size": F.count(F.lit(1)).over(group_window),
        }
    )
    if sliced is None:
        return result
    running_count = F.sum("count").over(
        cumulative_window(group_window.orderBy("_slice"))
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (running_count - F.col("count")).alias("_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    numbered = _repartition_by_slice(
        sliced.join(offsets, [*keys, "_slice"]), slice_count
    ).withColumn("position", F.col("_before") + slice_row_number - 1)
    return result.unionByName(numbered.drop("_slice", "_before"))


def _split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return regular groups' rows, skewed groups' rows with ``_slice``, and the slice count."""
    threshold = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    hot_keys = rows.groupBy(*keys).count().filter(F.col("count") > threshold)
    skewed_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return rows, None, 0
    hot_keys = materialize(hot_keys.select(*keys), "crowded-groups")
    slice_count = max(
        math.ceil(skewed_row_count / threshold),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    sliced = (
        join_lookup(rows, hot_keys, keys, "left_semi")
        .repartitionByRange(slice_count, *keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    return (
        join_lookup(rows, hot_keys, keys, "left_anti"),
        materialize(sliced, "slices"),
        slice_count,
    )


def _repartition_by_slice(sliced: DataFrame, slice_count: int) -> DataFrame:
    """Repartition by slice ID so Spark won't coalesce highly compressible slices into one task."""
    return sliced.repartitionById(slice_count, F.col("_slice"))


def _slice_lookback_rows(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], lookback: int
) -> DataFrame:
    """Copy the ``lookback`` rows preceding each slice of a group, labelled with that slice's ID."""
    value_columns = [
        name for name in sliced.columns if name not in {*keys, *order_by, "_slice"}
    ]
    tails = (
        top_n_per_key(
            sliced, [*keys, "_slice"], [F.desc(name) for name in order_by], lookback
        )
        .groupBy(*keys, "_slice")
        .agg(F.collect_list(F.struct(*order_by, *value_columns)).alias("tail"))
    )
    lookback_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-lookback, -1)
    )
    newest_first = F.sort_array(
        F.flatten(F.collect_list("tail").over(lookback_window)), asc=False
    )
    return tails.withColumn("tail", F.slice(newest_first, 1, lookback)).select(
        *keys, "_slice", F.inline("tail")
    )
