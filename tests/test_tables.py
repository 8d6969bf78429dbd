"""Tests for warehouse tables: atomic commits, IDs, defaults, partitioning and load modes."""

import json
from concurrent.futures import ThreadPoolExecutor, wait
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from closebell.operators.constraints import ConstraintViolation, whole_or_refused
from closebell.operators.loading import (
    LoadCounts,
    load,
    merge_into,
    quarantine_table_spec,
)
from closebell.plans.layers import create_layers, import_raw_history
from closebell.schemas import CORE_TABLES, RAW_PRICES
from closebell.sources.folders import Folder
from closebell.sources.tables import Warehouse
from tests.builders import day, make_df, make_price, make_price_series, sorted_tuples


def offered(spark, rows):
    """Build a DataFrame of price bars to load, with `id` renamed to `line_id` for ordering."""
    return make_df(spark, "daily_prices", rows).withColumnRenamed("id", "line_id")


def test_create_layers_is_idempotent_and_reimport_is_rejected(spark, warehouse):
    create_layers(warehouse)
    import_raw_history(
        warehouse, make_df(spark, "daily_prices", make_price_series("AAA", [1, 2]))
    )
    initial_versions = [warehouse.table(spec).version for spec in CORE_TABLES]
    create_layers(warehouse)
    assert (
        [warehouse.table(spec).version for spec in CORE_TABLES]
        == initial_versions
        == [2, 1, 1]
    )
    with pytest.raises(ValueError, match="holds rows already"):
        import_raw_history(
            warehouse, make_df(spark, "daily_prices", make_price_series("BBB", [1]))
        )


def test_reopened_table_keeps_original_partitioning(spark, tmp_path):
    Warehouse(spark, tmp_path, period="day").table(RAW_PRICES).create()
    table = Warehouse(spark, tmp_path).table(RAW_PRICES)
    table.append(offered(spark, make_price_series("AAA", [1, 2])))
    assert table.partitions() == ["2024-03-01", "2024-03-02"]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.table(RAW_PRICES).append(offered(spark, make_price_series("AAA", [1])))
    failing_expr = F.when(
        F.col("close_cents") == 3, F.raise_error("disk lost")
    ).otherwise(1)
    df = (
        offered(spark, make_price_series("BBB", [2, 3]))
        .repartition(2)
        .withColumn("volume", failing_expr)
    )
    with pytest.raises(Exception, match="disk lost"):
        getattr(warehouse.table(RAW_PRICES), write)(df)
    assert sorted_tuples(warehouse.table(RAW_PRICES).read(), "ticker") == [("AAA",)]


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(RAW_PRICES)
    second_writer = warehouse.table(RAW_PRICES)
    first_writer.append(offered(spark, make_price_series("AAA", [1])))
    with pytest.raises(FileExistsError):
        second_writer.append(offered(spark, make_price_series("BBB", [1])))
    assert sorted_tuples(warehouse.table(RAW_PRICES).read(), "ticker") == [("AAA",)]


def test_reads_are_snapshot_isolated_and_ids_are_never_reused(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "odd [name] {x}").table(RAW_PRICES)
    table.append(offered(spark, make_price_series("AAA", range(40))))
    original_df = table.read()
    table.replace(offered(spark, make_price_series("BBB", range(40))))
    assert sorted_tuples(table.read().select("ticker").distinct()) == [("BBB",)]
    assert (
        original_df.union(table.read()).select("id").dropna().distinct().count() == 80
    )


def test_defaults_fill_omitted_columns_but_not_nulls(spark, warehouse):
    table = warehouse.table(RAW_PRICES)
    table.append(
        offered(spark, make_price_series("AAA", [1])).drop("dividends", "ingested_at")
    )
    row = table.read().first()
    assert (row.dividends, row.stock_splits) == (
        0,
        None,
    ) and row.ingested_at.year > 2024


def test_load_is_first_write_wins_and_idempotent(spark, warehouse):
    table = warehouse.table(RAW_PRICES)
    table.append(offered(spark, make_price_series("AAA", [1])))
    batch_df = offered(
        spark,
        [
            make_price("AAA", day(1), 9),
            make_price("AAA", day(2), 8, close_cents=None),
            make_price("AAA", day(2), 2),
            make_price("AAA", day(2), 7),
            make_price("A" * 21, day(1), 1),
        ],
    )
    for inserted in (1, 0):
        counts = load(warehouse, table, batch_df, F.lit("monday.csv"), ["line_id"])
        assert counts == LoadCounts(offered=5, set_aside=2, inserted=inserted)
    assert sorted_tuples(table.read(), "close_cents") == [(1,), (2,)]
    quarantine_df = warehouse.table(quarantine_table_spec(RAW_PRICES)).read()
    rejected_by_rule = {
        row.broken_rule: json.loads(row.row_json) for row in quarantine_df.collect()
    }
    assert quarantine_df.count() == 2
    assert rejected_by_rule["null_value"]["close_cents"] is None
    assert rejected_by_rule["too_long"]["ticker"] == "A" * 21

    load(
        warehouse,
        table,
        offered(spark, make_price_series("AAA", [1])),
        F.lit("monday.csv"),
        ["line_id"],
    )
    assert warehouse.table(quarantine_table_spec(RAW_PRICES)).read().isEmpty()


def test_decimal_overflow_is_checked_after_rounding(spark):
    def validate_and_count(close):
        df = offered(spark, make_price_series("AAA", [1])).withColumn(
            "close_cents", F.lit(Decimal(close))
        )
        with whole_or_refused(df, RAW_PRICES) as (_, row_count):
            return row_count

    assert validate_and_count("9999999999.994") == 1
    with pytest.raises(ConstraintViolation, match="overflow: 1"):
        validate_and_count("9999999999.995")


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(RAW_PRICES)
    table.append(offered(spark, make_price_series("AAA", [1, 2, 3], first_day=31)))
    march, april = table.partitions()
    march_files = table.read([march]).inputFiles()
    merge_into(table, offered(spark, make_price_series("AAA", [4, 5], first_day=33)))
    assert sorted_tuples(table.read(), "close_cents") == [(1,), (2,), (4,), (5,)]
    assert table.read([march]).inputFiles() == march_files
    assert table.partitions(after_version=1) == [april]


def test_compaction_preserves_rows_without_marking_partitions_changed(spark, warehouse):
    table = warehouse.table(RAW_PRICES)
    for day_no in (1, 2, 3, 40):
        table.append(offered(spark, [make_price("AAA", day(day_no), 1)]))
    initial_rows = sorted_tuples(table.read())
    initial_files = set(table.read().inputFiles())
    table.compact(max_folders=2)
    table = warehouse.table(RAW_PRICES)
    assert (
        sorted_tuples(table.read()) == initial_rows
        and len(table.read().inputFiles()) == 2
    )
    assert table.version == 5 and table.partitions(after_version=4) == []
    superseded_files = initial_files - set(table.read().inputFiles())
    assert {f"file://{path}" for path in table.superseded_folders()} == {
        file.rpartition("/")[0] for file in superseded_files
    }


def test_folder_discards_only_its_own_staging_paths(spark, tmp_path):
    Path(tmp_path, "precious").write_text("keep")
    with pytest.raises(KeyError):
        Folder(spark, tmp_path).discard("precious")
    assert Path(tmp_path, "precious").exists()


def test_concurrent_recovery_does_not_interfere_with_publish(spark, tmp_path):
    Path(tmp_path, "report").write_text("old")
    Path(tmp_path, "draft").write_text("new")
    folder = Folder(spark, tmp_path)
    recovery_futures = []

    def rename_with_concurrent_recovery(source, target):
        Folder._rename(folder, source, target)
        if source == "report":
            recovery_futures.append(pool.submit(Folder(spark, tmp_path).recover))
            wait(recovery_futures, timeout=1)

    with (
        ThreadPoolExecutor(1) as pool,
        mock.patch.object(folder, "_rename", rename_with_concurrent_recovery),
    ):
        folder.publish("draft", "report")
    recovery_futures[0].result()
    assert Path(tmp_path, "report").read_text() == "new"
