"""Materialize intermediate results to the cluster's shared storage.

Materializing truncates lineage and survives executor loss. Downstream steps benefit from column
pruning, and the known data size lets Spark choose between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebell.session import is_local_mode
from closebell.sources.folders import Folder, escape_glob


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path like :func:`scratch_folder`, and delete it on exit."""
    scratch = Folder(spark, _scratch_root(spark))
    temp_name = scratch.draft("temporary")
    try:
        yield scratch.path(temp_name)
    finally:
        scratch.discard(temp_name)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, keeping the files for later actions."""
    return _materialize_with_totals(rows, scratch_folder(rows.sparkSession, purpose))[0]


def materialize_counting(
    rows: DataFrame, purpose: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count all of them, or those matching ``where``, in one pass."""
    count_expr = F.count(F.lit(1)) if where is None else F.count_if(where)
    materialized_df, (row_count,) = _materialize_with_totals(
        rows, scratch_folder(rows.sparkSession, purpose), count_expr
    )
    return materialized_df, row_count


@contextmanager
def staged(rows: DataFrame, *totals: Column) -> Iterator[tuple[DataFrame, list[Any]]]:
    """Yield a staged copy of ``rows``, deleted on exit, and aggregates observed while writing."""
    with temporary_folder(rows.sparkSession) as location:
        yield _materialize_with_totals(rows, location, *totals)


def _materialize_with_totals(
    rows: DataFrame, location: str, *totals: Column
) -> tuple[DataFrame, list[Any]]:
    observation = Observation()
    metrics = [total.alias(f"total_{index}") for index, total in enumerate(totals)]
    (rows.observe(observation, *metrics) if totals else rows).write.parquet(location)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(location)
    )
    return materialized_df, [
        observation.get[f"total_{index}"] for index in range(len(totals))
    ]


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebell-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/closebell-{sc.applicationId}"
