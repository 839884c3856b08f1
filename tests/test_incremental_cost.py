"""I/O for upserts, ingests and streams scales with the batch size, not the table size."""

from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazecast import schemas
from hazecast.history.master import UpsertMode, master_table, write_hours
from hazecast.history.merge import HourlyFeeds, ingest_windows
from hazecast.storage import periods
from hazecast.storage.periods import build_city_filter
from hazecast.storage.table import compact_table, read_table
from tests.support import hour, collect_sorted_rows, table, write_inputs


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_city_filter_uses_range_predicate_for_many_cities(spark, monkeypatch):
    monkeypatch.setattr(periods, "LISTED_CITIES", 2)
    cities = spark.range(3, 6).toDF("city_id")
    assert [build_city_filter(df) for df in (cities, cities.limit(0))] == [
        "city_id BETWEEN 3L AND 5L",
        "false",
    ]


def test_readers_merge_deltas_in_order_before_and_after_compaction(spark, tmp_path):
    def make_hourly_df(*records):
        return table(
            spark,
            "hourly_master",
            [{"city_id": 1, "ts": hour(0)} | record for record in records],
        )

    master = master_table(spark, str(tmp_path / "master"))
    master.overwrite(
        make_hourly_df(
            {"pm25": 1, "co": 1},
            {"city_id": 0, "pm25": 7},
            {"ts": hour(5000), "pm25": 8},
        )
    )
    write_hours(master, make_hourly_df({"pm25": 2, "o3": 2}), UpsertMode.ROW)
    write_hours(master, make_hourly_df({"o3": 3}), UpsertMode.COLUMN)
    assert count_parquet_rows(tmp_path) == 5
    branch = master_table(spark, str(tmp_path / "branch"), seed=master.path)
    write_hours(branch, make_hourly_df({"o3": 4}), UpsertMode.COLUMN)
    assert collect_sorted_rows(branch.read().where("o3 > 0"), "pm25", "o3") == [(2, 4)]
    for _ in range(2):
        merged = collect_sorted_rows(
            read_table(spark, master.path, "pm25 double, co double, o3 double")
        )
        assert merged == [(2, None, 3), (7, None, None), (8, None, None)]
        compact_table(spark, master.path)
    assert (
        not master.version().unmerged and count_parquet_rows(tmp_path / "master") == 7
    )
    for file in read_table(spark, master.path, schemas.HOURLY_SCHEMA).inputFiles():
        assert (
            pq.read_table(file.removeprefix("file://"))["city_id"]
            .to_pandas()
            .is_monotonic_increasing
        )


def test_ingest_window_is_pushed_down_and_handles_utc_offsets_at_boundaries(
    spark, tmp_path, capsys
):
    boundary_cases = {-168.001: -18, -168: -18, 0.999: 18, 1: 18}
    timestamps = [
        hour(h).astimezone(timezone(timedelta(hours=utc_offset))).isoformat()
        for h, utc_offset in boundary_cases.items()
    ]
    records = [
        {
            "city_id": 1,
            "period": {"datetime_from": {"utc": ts}},
            "value": 1,
            "param_name": "co",
        }
        for ts in timestamps
    ]
    responses = [
        {"city_id": 2, "entries": [{"dt": int(hour(h).timestamp())}]}
        for h in boundary_cases
    ]
    data_dir = write_inputs(tmp_path, sensor_readings=records, grid_responses=responses)
    merged = HourlyFeeds.read(
        spark, data_dir, windows=ingest_windows(hour(0), 7)
    ).merged()
    assert collect_sorted_rows(merged, "city_id", "ts") == [
        (city, hour(h)) for city in (1, 2) for h in (-168, 0)
    ]
    merged.explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert any(
        "GreaterThanOrEqual(period.datetime_from.utc,2025-01-24)" in line
        for line in pushed_filters
    )
