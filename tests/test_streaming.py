"""Tests that streaming jobs match batch results regardless of batching, replays or restarts."""

import os
import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell.operators.loading import quarantine_table_spec
from closebell.schemas import RAW_PRICES
from closebell.sources import scratch
from closebell.sources.inputs import Inputs
from closebell.sources.snapshot_folder import SnapshotFolder
from closebell.sources.tables import Table
from closebell.streaming.indicators import LiveIndicators, LiveSectors
from closebell.streaming.monitoring import CoverageSpells, FeedHealth, PriceRevisions
from closebell.streaming.quotes import LatestQuotes, VolumeAlerts
from closebell.streaming.snapshots import SnapshotLoad
from tests.builders import (
    TABLES,
    timestamp_at,
    company,
    day,
    make_delivery,
    make_df,
    make_snapshot_line,
    stop_at_call,
    sorted_tuples,
    write_snapshot,
)
from tests.compare import assert_matches_sql

JOBS = {
    "stream_latest_quotes": lambda warehouse, inputs: LatestQuotes(warehouse),
    "stream_indicators": lambda warehouse, inputs: LiveIndicators(
        warehouse, inputs.companies()
    ),
    "stream_sector_daily": lambda warehouse, inputs: LiveSectors(
        warehouse, inputs.companies()
    ),
    "stream_volume_alerts": lambda warehouse, inputs: VolumeAlerts(
        warehouse, inputs.daily_prices
    ),
    "stream_price_revisions": lambda warehouse, inputs: PriceRevisions(warehouse),
    "stream_feed_health": lambda warehouse, inputs: FeedHealth(warehouse),
    "stream_coverage_spells": lambda warehouse, inputs: CoverageSpells(warehouse),
}


def write_landing_file(
    landing_dir: Path, file_index: int, deliveries: list[dict]
) -> None:
    path = landing_dir / "price_feed.parquet" / f"{file_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(deliveries, TABLES["price_feed"]), path)
    # Backdate each file to 30 days before the previous one; the stream must still pick it up.
    os.utime(path, (1_700_000_000 - file_index * 30 * 86400,) * 2)


def test_late_delivery_merges_two_coverage_periods(spark, warehouse):
    job = CoverageSpells(warehouse)

    def merge_and_read_periods(*hours):
        rows = [
            make_delivery("AAA", day(1), 1.0, fetched_at=timestamp_at(day(1), hour))
            for hour in hours
        ]
        for _ in range(2):
            job.merge(job.prepare(make_df(spark, "price_feed", rows)), 0)
        return sorted_tuples(job.read(), "spell_end", "delivery_count")

    assert merge_and_read_periods(0, 96, 192.001) == [
        (timestamp_at(day(5)), 2),
        (timestamp_at(day(1), 192.001), 1),
    ]
    assert merge_and_read_periods(97) == [(timestamp_at(day(1), 192.001), 4)]


def test_correction_rewrites_only_affected_weekly_partitions(spark, warehouse):
    job = LiveIndicators(warehouse, make_df(spark, "companies", [company("AAA")]))
    history = [make_delivery("AAA", day(day_no), 1000.0) for day_no in range(4, 74)]
    correction = [
        make_delivery("AAA", day(11), 9000.0, fetched_at=timestamp_at(day(80)))
    ]
    for batch_id, rows in enumerate([history, correction, correction]):
        job.merge(job.prepare(make_df(spark, "price_feed", rows)), batch_id)
    table = warehouse.table(job.result)
    assert table.version == 2
    assert table.partitions(after_version=1) == [
        str(day(day_no)) for day_no in range(11, 41, 7)
    ]


def test_folder_stream_loads_snapshots_exactly_once(spark, tmp_path, warehouse):
    raw = SnapshotFolder(spark, tmp_path / "raw")

    def catch_up():
        return SnapshotLoad(warehouse, raw).catch_up(raw.arrivals(files_per_batch=1))

    write_snapshot(
        tmp_path / "raw/prices_b.csv", [make_snapshot_line("AAA", day(2), 1), "junk"], 1
    )
    write_snapshot(
        tmp_path / "raw/prices_c.csv.tmp", [make_snapshot_line("AAA", day(9), 9)], 1
    )
    with stop_at_call(Table, "append", 1):
        catch_up()
    write_snapshot(
        tmp_path / "raw/prices_a.csv/part-0",
        [make_snapshot_line("AAA", day(2), 2), "junk"],
        2,
    )
    write_snapshot(
        tmp_path / "raw/prices_a.csv/part-1",
        [make_snapshot_line("AAA", day(-400), 3), "junk"],
        3,
    )
    write_snapshot(
        tmp_path / "raw/prices_a.csv/_reports/any/part-0",
        [make_snapshot_line("AAA", day(8), 8)],
        3,
    )
    assert sorted_tuples(catch_up(), "close_cents") == [(1,), (3,)]
    assert warehouse.table(quarantine_table_spec(RAW_PRICES)).read().count() == 3


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_snapshot_load_ignores_part_file_completion_order(
    spark, tmp_path, warehouse, files_per_batch
):
    raw = SnapshotFolder(spark, tmp_path / "raw")
    part_mtimes = {
        "a.csv/part-0": 4,
        "a.csv/part-1": 2,
        "b.csv/part-0": 1,
        "b.csv/part-1": 5,
    }
    for close, (name, mtime) in enumerate(part_mtimes.items(), start=1):
        lines = [
            make_snapshot_line("AAA", day(day_no), close)
            for day_no in range(1, close + 1)
        ]
        write_snapshot(tmp_path / "raw" / name, lines, mtime)
    loaded_df = SnapshotLoad(warehouse, raw).catch_up(raw.arrivals(files_per_batch))
    assert sorted_tuples(loaded_df, "trade_date", "close_cents") == [
        (day(day_no), day_no) for day_no in range(1, 5)
    ]


def test_out_of_order_snapshots_match_batch_result(spark, tmp_path, warehouse, odd):
    raw = Inputs(spark, odd).snapshots()
    files = pq.read_table(f"{odd}/snapshot_files.parquet")
    (tmp_path / "snapshot_files.parquet").mkdir()
    for file_index, row_index in enumerate(
        random.Random(2).sample(range(len(files)), len(files))
    ):
        path = tmp_path / "snapshot_files.parquet" / f"{file_index}.parquet"
        pq.write_table(files.slice(row_index, 1), path)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
    arrivals = Inputs(spark, tmp_path).snapshot_arrivals(files_per_batch=1)
    assert_matches_sql(
        SnapshotLoad(warehouse, raw).catch_up(arrivals), "stream_snapshot_load", odd
    )


@pytest.mark.parametrize("kind", [LatestQuotes, CoverageSpells])
def test_single_ticker_batch_rewrites_one_bucket(spark, warehouse, kind):
    job = kind(warehouse)
    for batch_id, tickers in enumerate(["ABCDEFGH", "A"], start=1):
        rows = [make_delivery(ticker, day(batch_id), 100.0) for ticker in tickers]
        previous_version = warehouse.table(job.result).version
        job.merge(job.prepare(make_df(spark, "price_feed", rows)), batch_id)
    table = warehouse.table(job.result)
    assert (
        len(table.partitions(after_version=previous_version))
        == 1
        < len(table.partitions())
    )
    assert job.read().count() == 8


def test_merging_bars_cleans_up_scratch_files(spark, tmp_path, warehouse):
    job = LiveIndicators(warehouse, make_df(spark, "companies", [company("AAA")]))
    with mock.patch.object(
        scratch, "_scratch_root", return_value=str(tmp_path / "scratch")
    ):
        for batch_id in (1, 200):
            batch_df = make_df(
                spark, "price_feed", [make_delivery("AAA", day(batch_id), 100.0)]
            )
            job.merge(job.prepare(batch_df), batch_id)
    assert job.read().count() == 2 and not list((tmp_path / "scratch").glob("*/*"))
