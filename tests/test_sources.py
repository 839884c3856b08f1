import json
from pathlib import Path

import pytest

from hazecast.errors import MissingInputError
from hazecast.history.master import normalize_measures
from hazecast.history.merge import HourlyFeeds
from hazecast.settings import HOUR_KEY, MEASURES
from hazecast.sources import landing, sensors
from hazecast.sources.inputs import read_input
from hazecast.sources.master_csv import read_master_csv, write_master_csv
from hazecast.storage.table import read_table
from tests.support import assert_same_table, hour, collect_sorted_rows, table


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="hourly_master"):
        read_input(spark, str(tmp_path), "hourly_master")


@pytest.mark.parametrize("names", [(), ("weather",), ("daily", "grid")])
def test_merging_any_feed_subset_returns_all_columns(spark, awkward_tables, names):
    merged = HourlyFeeds.read(spark, awkward_tables, names).merged()
    assert merged.columns == [*HOUR_KEY, *MEASURES, "pm25_source"]
    assert merged.isEmpty() == (not names)


def test_csv_round_trip_with_multiple_files_and_input_splits(
    spark, awkward_tables, tmp_path
):
    master = read_input(spark, awkward_tables, "hourly_master")
    write_master_csv(master, str(tmp_path / "csv"), file_rows=200)
    headers = [
        path.read_text().splitlines()[0] for path in Path(tmp_path).rglob("*.csv")
    ]
    assert len(headers) > len(set(headers)) and "city_id,timestamp" in headers
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    imported = read_master_csv(session, str(tmp_path / "csv"))
    assert_same_table(
        imported.drop("file_measures").toArrow(), normalize_measures(master).toArrow()
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"note, Humidity,timestamp,city_id\r\nx,55,2025-02-01 06:30:00+06:30,1\r\n\r\n"
    )
    (tmp_path / "b.csv").write_text(
        "city_id,timestamp,pm25,humidity\n2,2025-02-01T01:00:00,NaN\n"
    )
    imported = read_master_csv(spark, str(tmp_path))
    assert collect_sorted_rows(
        imported, *HOUR_KEY, "pm25", "humidity", "file_measures"
    ) == [
        (1, hour(0), None, 55, 1),
        (2, hour(1), None, None, 2),
    ]


def test_single_city_csv_does_not_require_city_column(spark, tmp_path):
    (tmp_path / "city.csv").write_text(
        "timestamp,pm25\n2025-02-01 00:00:00+00:00,4.5\n"
    )
    assert collect_sorted_rows(
        read_master_csv(spark, str(tmp_path), city_id=7), *HOUR_KEY, "pm25"
    ) == [(7, hour(0), 4.5)]


def test_csv_import_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="folder"):
        read_master_csv(spark, str(tmp_path / "absent"))
    (tmp_path / "a.csv").write_text("city_id,timestamp\n1,yesterday\n")
    with pytest.raises(Exception, match="no valid timestamp"):
        read_master_csv(spark, str(tmp_path)).collect()
    (tmp_path / "b.csv").write_text("city_id,pm25\n1,2\n")
    with pytest.raises(MissingInputError, match="b.csv has no timestamp column"):
        read_master_csv(spark, str(tmp_path))


def test_csv_import_parses_quoted_fields_and_rejects_non_numeric_values(
    spark, tmp_path
):
    header = '"city_id",note,"timestamp","pm10",pm25\n'
    (tmp_path / "a.csv").write_text(
        f'{header}"1","a, ""b""","2025-02-01 00:00:00+00:00","12.5",""\n'
    )
    assert collect_sorted_rows(
        read_master_csv(spark, str(tmp_path)), "city_id", "ts", "pm10", "pm25"
    ) == [(1, hour(0), 12.5, None)]
    (tmp_path / "b.csv").write_text(f"{header}1,,2025-02-01 01:00:00,twelve,\n")
    with pytest.raises(Exception, match="no valid pm10"):
        read_master_csv(spark, str(tmp_path)).collect()
