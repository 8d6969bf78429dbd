"""Tests for the daily run and maintenance jobs: outputs, failure recovery and idempotency."""

import datetime as dt
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from closebell.listings.notices import QUARANTINED_NOTICES, apply_company_notices
from closebell.operators.constraints import ConstraintViolation
from closebell.operators.indicators import build_company_rows
from closebell.operators.loading import LoadCounts, quarantine_table_spec
from closebell.operators.recent import history_to_restate
from closebell.plans import aggregate, export, rebuild
from closebell.plans.corrections import upsert_price_corrections
from closebell.plans.daily import STAGES, DailyRun
from closebell.plans.layers import import_raw_history
from closebell.schemas import BAR_KEY, COMPANY_DAILY, RAW_PRICES, SECTOR_DAILY
from closebell.sources.folders import Folder
from closebell.sources.inputs import Inputs
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.tables import Table
from tests.builders import (
    timestamp_at,
    company,
    day,
    make_delivery,
    make_df,
    make_price,
    make_price_series,
    stop_at_call,
    sorted_tuples,
)


@pytest.fixture
def companies(spark):
    return make_df(
        spark, "companies", [company("AAA"), company("BBB"), company("CCC", "Beta")]
    )


@pytest.fixture
def add_company_rows(spark, companies, warehouse):
    def append_rows(prices):
        company_daily_df = build_company_rows(
            make_df(spark, "daily_prices", prices), companies
        )
        warehouse.table(COMPANY_DAILY).append(company_daily_df)

    return append_rows


def test_out_of_order_stage_does_not_cause_full_run_to_skip_stages(
    spark, companies, warehouse, add_company_rows
):
    add_company_rows(make_price_series("AAA", [100]))
    feed = make_df(spark, "price_feed", [make_delivery("AAA", day(2), 1.0)])
    run = DailyRun(feed, companies, warehouse, day(2))
    assert not run.run(["aggregate"])[0].is_empty and run.remaining_stages() == STAGES
    run.run(["ingest", "aggregate"])
    assert tuple(record.stage for record in run.run()) == STAGES[1:]
    assert sorted_tuples(warehouse.table(SECTOR_DAILY).read(), "trade_date") == [
        (day(1),),
        (day(2),),
    ]
    run.run(["aggregate"])
    assert run.remaining_stages() == STAGES


def test_daily_run_preserves_special_character_tickers_and_large_volumes(
    spark, warehouse
):
    tickers = ['B"B', "C,C", " D\nD ", "", "\0", "#F"]
    feed = [
        make_delivery(ticker, day(1), 100.0, 10**15, dividends=1e300)
        for ticker in tickers
    ]
    companies = make_df(
        spark, "companies", [company(name, company_name=name) for name in tickers]
    )
    DailyRun(make_df(spark, "price_feed", feed), companies, warehouse, day(1)).run(
        STAGES[:-1]
    )
    stored_rows = sorted_tuples(
        warehouse.table(COMPANY_DAILY).read(), "ticker", "company_name"
    )
    assert set(stored_rows) == {(name, name) for name in tickers}
    assert sorted_tuples(warehouse.table(SECTOR_DAILY).read(), "total_volume") == [
        (6 * 10**15,)
    ]
    quarantine_df = warehouse.table(quarantine_table_spec(RAW_PRICES)).read()
    assert sorted_tuples(quarantine_df, "broken_rule") == [("overflow",)] * 6


def test_empty_stage_skips_downstream_stages(spark, companies, warehouse):
    run = DailyRun(make_df(spark, "price_feed", []), companies, warehouse, day(1))
    assert [(record.stage, record.is_empty) for record in run.run()] == [
        ("ingest", True)
    ]
    assert run.remaining_stages() == STAGES and warehouse.table(RAW_PRICES).version == 0


def test_refresh_writes_nothing_on_constraint_violation(spark, companies, warehouse):
    prices = make_df(
        spark,
        "daily_prices",
        make_price_series("AAA", [1]) + make_price_series("CCC", [1]),
    )
    company_daily_df = build_company_rows(prices, companies)
    warehouse.table(COMPANY_DAILY).append(
        company_daily_df.replace("Beta", "s" * 51, "sector")
    )
    with pytest.raises(ConstraintViolation, match="too_long: 1"):
        aggregate.refresh_sector_daily(warehouse)
    assert warehouse.table(SECTOR_DAILY).read().isEmpty()


def test_rebuild_overwrites_both_tables_and_reconciles_row_counts(
    spark, companies, warehouse, add_company_rows
):
    add_company_rows(make_price_series("CCC", [5]))
    aggregate.rebuild_sector_daily(warehouse)
    prices = make_df(
        spark,
        "daily_prices",
        make_price_series("AAA", [1, 500, 500]) + make_price_series("ZZZ", [1, 1]),
    )
    with stop_at_call(Table, "_commit", 1):
        rebuild.rebuild_company_daily(prices, companies, warehouse)
    assert sorted_tuples(warehouse.table(COMPANY_DAILY).read(), "ticker") == [("CCC",)]

    for _ in range(2):
        assert rebuild.rebuild_company_daily(
            prices, companies, warehouse
        ) == LoadCounts(3, 1, 2)
    aggregate.rebuild_sector_daily(warehouse)
    assert (
        sorted_tuples(warehouse.table(SECTOR_DAILY).read(), "sector")
        == [("Alpha",)] * 2
    )
    assert sorted_tuples(warehouse.table(rebuild.UNMAPPED_TICKERS).read()) == [
        ("ZZZ", 2)
    ]
    quarantine_df = warehouse.table(quarantine_table_spec(COMPANY_DAILY)).read()
    assert sorted_tuples(quarantine_df, "broken_rule") == [("overflow",)]


def test_restatement_matches_full_rebuild(
    spark, companies, warehouse, add_company_rows
):
    # BBB resumes after a long trading halt, so its lookback rows are much older. CCC's
    # late-arriving row makes the next day's return overflow its column.
    existing_rows = make_price_series(
        "AAA", range(100, 200), first_day=101
    ) + make_price_series("BBB", range(500, 540))
    existing_rows += [
        make_price("CCC", day(198), 900),
        make_price("CCC", day(200), 900),
    ]
    new_rows = [
        existing_rows.pop(90),
        make_price("BBB", day(201), 600),
        make_price("CCC", day(199), 1),
    ]
    add_company_rows(existing_rows)
    original_ids = set(
        sorted_tuples(warehouse.table(COMPANY_DAILY).read(), *BAR_KEY, "id")
    )
    prices, new_prices = (
        make_df(spark, "daily_prices", rows)
        for rows in (existing_rows + new_rows, new_rows)
    )

    changes_df = rebuild.restate_company_daily(
        prices, new_prices, companies, warehouse, "late rows"
    )
    change_counts = dict(changes_df.groupBy("change_kind").count().collect())
    assert (
        change_counts["inserted"] == 3
        and change_counts["deleted"] == 1
        and change_counts["updated"] >= 1
    )
    stored_df = warehouse.table(COMPANY_DAILY).read()
    assert sorted_tuples(stored_df.drop("id")) == sorted_tuples(
        build_company_rows(prices, companies)
    )
    assert [
        key[:2] for key in original_ids - set(sorted_tuples(stored_df, *BAR_KEY, "id"))
    ] == [("CCC", day(200))]
    rerun_changes_df = rebuild.restate_company_daily(
        prices, new_prices, companies, warehouse, "late rows"
    )
    assert rerun_changes_df.isEmpty()


def test_late_row_adds_only_its_surrounding_window_to_restatement(spark):
    rows = [bar for ticker in "ABC" for bar in make_price_series(ticker, range(1, 301))]
    latest_rows = [bar for bar in rows if bar["trade_date"] == day(300)]
    prices, new_prices = (
        make_df(spark, "daily_prices", records)
        for records in (rows, [*latest_rows, rows[99]])
    )
    with history_to_restate(prices, new_prices) as restatement:
        required_df = restatement.needed(restatement.nearby)
        assert sorted_tuples(required_df.groupBy("ticker").count()) == [
            ("A", 30 + 59),
            ("B", 30),
            ("C", 30),
        ]
        assert required_df.filter("is_restated").count() == 3 + 30
        assert restatement.nearby.filter("ticker = 'B'").count() == 61


def test_upsert_corrections_preserves_ids_and_ignores_stale_versions(spark, warehouse):
    history = make_price_series("AAA", [1, 2])
    import_raw_history(warehouse, make_df(spark, "daily_prices", history))

    def upsert(*deliveries):
        changes_df = upsert_price_corrections(
            make_df(spark, "price_feed", deliveries), warehouse
        )
        return sorted_tuples(changes_df, "trade_date", "outcome", "old_close_cents")

    feed = [
        make_delivery("AAA", day(1), 5.0, fetched_at=timestamp_at(day(9))),
        make_delivery("AAA", day(2), 6.0, fetched_at=timestamp_at(day(2), 18)),
        make_delivery("AAA", day(3), 7.0),
    ]
    assert upsert(*feed) == [(day(1), "updated", 1), (day(3), "inserted", None)]
    assert (
        upsert(*feed)
        == upsert(make_delivery("AAA", day(1), 4.0, fetched_at=timestamp_at(day(8))))
        == []
    )
    stored_rows = warehouse.table(RAW_PRICES).read().orderBy("trade_date").collect()
    assert [row.close_cents for row in stored_rows] == [5, 2, 7]
    assert [row.id for row in stored_rows[:2]] == [row["id"] for row in history]
    assert stored_rows[2].id > stored_rows[1].id


def test_overwriting_archived_month_leaves_other_partitions_unchanged(spark, tmp_path):
    def get_file_mtimes(month):
        partition_dir = Path(tmp_path, f"month_start={month}")
        return {path: path.stat().st_mtime_ns for path in partition_dir.iterdir()}

    march = dt.date(2024, 3, 1)
    april = dt.date(2024, 4, 1)
    prices = make_df(
        spark, "daily_prices", make_price_series("AAA", [1, 2], first_day=31)
    )
    assert export.archive_months(prices, str(tmp_path)) == [march, april]
    original_mtimes = get_file_mtimes(march)
    corrected_prices = prices.withColumn("volume", F.lit(7).cast("bigint"))
    export.archive_months(corrected_prices, str(tmp_path), [april])
    assert get_file_mtimes(march) == original_mtimes
    archive_df = export.read_archive(spark, str(tmp_path))
    assert sorted_tuples(archive_df, "month_start", "volume") == [
        (march, 100),
        (april, 7),
    ]


@pytest.mark.parametrize("cleans_up", [True, False])
@pytest.mark.parametrize("rename_no", [1, 2])
def test_data_stays_readable_after_interrupted_publish(
    spark, tmp_path, rename_no, cleans_up
):
    prices = make_df(spark, "daily_prices", make_price_series("AAA", [1]))
    archive_path = str(tmp_path / "archive")
    snapshots = SnapshotFolder(spark, tmp_path / "snapshots")
    export.archive_months(prices, archive_path)
    snapshots.write("a.csv", prices)
    # Disabling recovery simulates a node failure, where no cleanup code runs.
    with mock.patch.object(
        Folder, "recover", Folder.recover if cleans_up else lambda folder: folder
    ):
        with stop_at_call(Folder, "_rename", rename_no):
            export.archive_months(prices, archive_path)
        with stop_at_call(Folder, "_rename", 1 + rename_no):
            snapshots.write("a.csv", prices)
    assert export.read_archive(spark, archive_path).count() == 1
    assert sorted_tuples(snapshots.read_csv("a.csv", {"ticker": "string"})) == [
        ("AAA",)
    ]


def test_apply_company_notices_is_idempotent(spark, odd, warehouse):
    companies = Inputs(spark, odd).companies()
    notices = Inputs(spark, odd).company_notices()
    first_run_df = apply_company_notices(companies, notices, warehouse).read()
    assert sorted_tuples(
        apply_company_notices(first_run_df, notices, warehouse).read()
    ) == sorted_tuples(first_run_df)
    invalid_ids = {
        notice.notice_id
        for notice in notices.collect()
        if None in (notice.ticker, notice.effective_date)
        or notice.notice_kind not in ("set", "drop")
    }
    quarantined_ids = [
        row.notice_id for row in warehouse.table(QUARANTINED_NOTICES).read().collect()
    ]
    assert sorted(quarantined_ids) == sorted(invalid_ids)
