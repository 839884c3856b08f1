"""Test the sensor page archive with synthetic pages, some of them deliberately corrupt."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import datasource

from hazecast.errors import MissingInputError
from hazecast.jobs.pull import run_page_archiving, run_sensor_pull
from hazecast.operators.frames import records_to_df
from hazecast.sources.page_archive import FORMAT, SensorPagesDataSource
from tests.support import hour, collect_sorted_rows

HOURS_PER_WEEK = 168


def make_page(sensor_id, times, value=1):
    timestamps = (
        time if isinstance(time, str) else hour(time).isoformat() for time in times
    )
    results = [
        {"period": {"datetime_from": {"utc": ts}}, "value": value} for ts in timestamps
    ]
    return json.dumps(
        {
            "city_id": 0,
            "sensor_id": sensor_id,
            "pulled_at": hour(999).isoformat(),
            "results": results,
        }
    )


@pytest.fixture
def archive(spark, tmp_path):
    pages = [
        make_page(sensor, [week * HOURS_PER_WEEK, week * HOURS_PER_WEEK + 100])
        for sensor in range(1, 6)
        for week in range(4)
    ]
    pages += [
        make_page(1, [HOURS_PER_WEEK, HOURS_PER_WEEK, "never"], 2),
        make_page(1, ["never"]),
        make_page(1, [HOURS_PER_WEEK + 1], None),
        make_page(1, []),
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "pages.json").write_text("\n".join(pages))
    run_page_archiving(spark, str(tmp_path / "landing"), str(tmp_path / "archive"))
    return tmp_path / "archive"


def selection(spark, *pairs):
    return records_to_df(
        spark,
        [{"city_id": city, "sensor_id": sensor} for city, sensor in pairs],
        "city_id long, sensor_id long",
    )


def test_filter_pushdown_prunes_files_and_archiving_is_idempotent(spark, archive):
    run_page_archiving(spark, str(archive.with_name("landing")), str(archive))
    pages_df = spark.read.format(FORMAT).load(str(archive))
    assert pages_df.count() == 24
    reader = SensorPagesDataSource(
        {"path": str(archive), "partitionBytes": "1"}
    ).reader(pages_df.schema)
    start, end = (
        int(hour(h).timestamp()) for h in (HOURS_PER_WEEK, 2 * HOURS_PER_WEEK)
    )
    time_filters = [
        datasource.GreaterThanOrEqual(("last_second",), start),
        datasource.LessThan(("first_second",), end),
    ]
    reader.pushFilters(
        [
            datasource.In(("sensor_id",), (1, 2, 99)),
            datasource.EqualTo(("sensor_id",), 1),
            *time_filters,
        ]
    )
    planned_pages = [
        [(page.sensor_id, page.first_second) for page in partition.pages]
        for partition in reader.partitions()
    ]
    assert sorted(planned_pages) == [[(1, start)], [(1, start)], [(1, start + 3600)]]
    filtered_df = spark.read.format(FORMAT).load(str(archive), partitionBytes=1)
    filtered_df = filtered_df.where(
        f"sensor_id = 1 AND last_second >= {start} AND first_second < {end}"
    )
    assert filtered_df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize(
    "pushed_sensors", [10, 1], ids=["pushed down", "listed by tasks"]
)
def test_pull_reports_corrupt_pages_without_failing_and_skips_unrelated_pages(
    spark, archive, pushed_sensors, caplog
):
    def corrupt_page(sensor, week, content):
        (path,) = Path(archive, f"sensor={sensor}").glob(
            f"{int(hour(week * HOURS_PER_WEEK).timestamp())}_*"
        )
        path.write_bytes(content)

    corrupt_page(2, 1, b'{"results": [{"value": 1}, {"val')
    corrupt_page(3, 1, b"\xff\xfe")
    # These pages (another week, another sensor) must be pruned; reading them would report failures.
    corrupt_page(1, 3, b"?")
    corrupt_page(4, 1, b"?")
    selected_sensors = selection(
        spark, (7, 1), (8, 1), (7, 2), (7, 3), (7, 99), (7, None)
    )
    pull = run_sensor_pull(
        str(archive),
        selected_sensors,
        hour(HOURS_PER_WEEK),
        hour(2 * HOURS_PER_WEEK),
        pushed_sensors,
    )
    sensor_1_readings = [
        (HOURS_PER_WEEK, 1),
        (HOURS_PER_WEEK, 2),
        (HOURS_PER_WEEK, 2),
        (HOURS_PER_WEEK + 100, 1),
        (2 * HOURS_PER_WEEK, 1),
    ]
    expected = [
        (city, 1, hour(h), value) for city in (7, 8) for h, value in sensor_1_readings
    ]
    expected += [(7, sensor, hour(2 * HOURS_PER_WEEK), 1) for sensor in (2, 3)]
    assert (
        collect_sorted_rows(pull.readings)
        == sorted((*row, hour(999)) for row in expected)
        and pull.records == 12
    )
    assert (
        collect_sorted_rows(pull.failures, "sensor_id", "unread_pages")
        == [(2, 1), (3, 1)]
        and "sensor 2 has" in caplog.text
    )


def test_pull_accepts_empty_selection_and_raises_on_missing_archive(spark, archive):
    assert (
        run_sensor_pull(str(archive), selection(spark), hour(0), hour(1)).records == 0
    )
    with pytest.raises(MissingInputError):
        run_sensor_pull(str(archive / "absent"), selection(spark), hour(0), hour(1))


def test_archiving_compresses_losslessly_and_keeps_uncompressed_pages_without_duplicates(
    spark, tmp_path
):
    content = make_page(1, range(500))
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    landing_dir.mkdir()
    (landing_dir / "pages.json.gz").write_bytes(gzip.compress(content.encode()))
    run_page_archiving(spark, str(landing_dir), str(archive_dir))
    (archived_file,) = archive_dir.glob("sensor=1/*")
    assert archived_file.stat().st_size < len(content) / 5
    assert collect_sorted_rows(
        spark.read.format(FORMAT).load(str(archive_dir)), "content"
    ) == [(content,)]

    uncompressed_dir = tmp_path / "plain"
    (uncompressed_dir / "sensor=1").mkdir(parents=True)
    (uncompressed_dir / "sensor=1" / archived_file.stem).write_text(content)
    run_page_archiving(spark, str(landing_dir), str(uncompressed_dir))
    assert collect_sorted_rows(
        spark.read.format(FORMAT).load(str(uncompressed_dir)), "content"
    ) == [(content,)]
