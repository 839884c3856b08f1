"""Properties that must hold between the feature tables and serving."""

import pytest
from hazecast.features.by_rows import (
    chunk_cleaned,
    chunk_master,
    leak_free_features,
    shifted_features,
)
from hazecast.history.cleaning import clean, fill_short_gaps
from hazecast.settings import MEASURES
from hazecast.sources.inputs import read_input
from tests.support import assert_same_table, hour, collect_sorted_rows, table


@pytest.fixture(scope="module")
def counting(spark):
    """Return a gapless history in which PM2.5 equals the hour offset."""
    defaults = dict.fromkeys(MEASURES, 50.0) | {"pressure": 1000.0}
    return table(
        spark,
        "hourly_master",
        [defaults | {"city_id": 1, "ts": hour(h), "pm25": h} for h in range(200)],
    )


def test_only_shifted_features_leak_future_values(counting):
    columns = ("ts", "pm25_lag_1h", "pm25_lag_72h", "pm25_roll_6h_max")
    assert (hour(100), 99, 28, 99, 124) in collect_sorted_rows(
        leak_free_features(chunk_master(counting)), *columns, "target"
    )
    assert (hour(100), 123, 52, 123, 124) in collect_sorted_rows(
        shifted_features(chunk_master(counting)), *columns, "pm25"
    )


@pytest.mark.parametrize("build", [leak_free_features, shifted_features])
def test_inline_cleaning_matches_precleaned_input(spark, awkward_tables, build):
    master = read_input(spark, awkward_tables, "hourly_master")
    assert_same_table(
        build(chunk_master(master)).toArrow(),
        build(chunk_cleaned(clean(master))).toArrow(),
    )
    assert (
        build(chunk_master(master), keep_incomplete=True).count()
        == clean(master).count()
    )


def test_forward_fill_strategies_differ_on_long_gaps(spark):
    humidity = [1, None, None, None, 2, None, None, None, None, 3]
    records = [
        {"city_id": 1, "ts": hour(h), "pm25": 5, "humidity": value}
        for h, value in enumerate(humidity)
    ]
    master = table(spark, "hourly_master", records)
    assert [row[1] for row in collect_sorted_rows(clean(master), "ts", "humidity")] == [
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        None,
        3,
    ]
    assert [
        row[1] for row in collect_sorted_rows(fill_short_gaps(master), "ts", "humidity")
    ] == [1, 1, 1, 1, 2, *[None] * 4, 3]
