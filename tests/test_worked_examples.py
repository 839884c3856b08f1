"""Tests for named queries on small inputs with hand-computed results, mostly covering boundary conditions."""

import math
from datetime import date

import pytest

from hazecast.jobs import serve
from hazecast.plans.catalog import QUERIES
from hazecast.sources.inputs import input_path
from hazecast.storage.table import read_table
from tests.support import hour, collect_sorted_rows, write_inputs

CITY = {"city_id": 1, "name": "One", "latitude": 0.0, "longitude": 0.0}
DEGREES_PER_KM = 180 / math.pi / 6371
# Midnight on 30 March, the logical run time of the weekly queries.
RUN_HOUR = 57 * 24


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables and return the selected columns of matching rows, with doubles rounded."""

    def run_query(query_name, columns, condition="true", **tables):
        rows = collect_sorted_rows(
            QUERIES[query_name](spark, write_inputs(tmp_path, **tables)).where(
                condition
            ),
            *columns.split(),
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def hours(city_id=1, **measures):
    """Build hourly master rows. Each measure is a list of values or a dict keyed by hour offset."""
    columns = {
        name: values if isinstance(values, dict) else dict(enumerate(values))
        for name, values in measures.items()
    }
    return [
        {"city_id": city_id, "ts": hour(offset)}
        | {name: values.get(offset) for name, values in columns.items()}
        for offset in sorted(set().union(*columns.values()))
    ]


def make_reading(offset, value, **fields):
    period = {"datetime_from": {"utc": hour(offset).isoformat()}}
    return {
        "city_id": 1,
        "sensor_id": 1,
        "period": period,
        "value": value,
        "param_name": "pm25",
    } | fields


def make_station(station_id, km_north, *pollutants):
    sensors = [{"id": station_id, "parameter": {"name": name}} for name in pollutants]
    return {
        "station_id": station_id,
        "coordinates": {"latitude": km_north * DEGREES_PER_KM, "longitude": 0.0},
        "sensors": sensors,
    }


def run(run_id, fold_rmses=(), params=None, **fields):
    metrics = {f"cv_fold_{k}_rmse": score for k, score in enumerate(fold_rmses, 1)} | {
        "test_rmse": fields.get("rmse")
    }
    array_fields = {
        field: [{"name": name, "value": value} for name, value in values.items()]
        for field, values in (("metrics", metrics), ("params", params or {}))
    }
    return (
        {"run_id": run_id, "session_id": 1, "seq": 0, "status": "FINISHED"}
        | array_fields
        | fields
    )


def make_registry_tables(*models):
    """Build model version and training run rows from (city ID, version, alias, test RMSE) tuples."""
    versions = [
        {"city_id": c, "version": v, "run_id": f"{c}-{v}", "alias": alias}
        for c, v, alias, _ in models
    ]
    return {
        "model_versions": versions,
        "training_runs": [run(f"{c}-{v}", rmse=rmse) for c, v, _, rmse in models],
    }


def make_forecast_log(*forecasts):
    """Build forecast log rows from (city ID, target hour offset, predicted value) tuples."""
    return [
        {
            "forecast_id": forecast_id,
            "city_id": city_id,
            "forecast_time": hour(offset),
            "pm25_predicted": value,
        }
        for forecast_id, (city_id, offset, value) in enumerate(forecasts)
    ]


def make_requests(*timestamp_texts):
    return [
        {"request_id": n, "city_id": 1, "received_at": hour(0.5), "timestamp_text": t}
        for n, t in enumerate(timestamp_texts)
    ]


def test_promotes_at_exactly_four_percent_improvement_and_orders_versions_numerically(
    ask,
):
    tables = make_registry_tables(
        (1, "10", None, 24),
        (2, "10", None, 24.001),
        *((city_id, "9", "champion", 25) for city_id in (1, 2)),
    )
    decisions = ask("promote_champion", "city_id new_version decision", **tables)
    assert decisions == [(1, "10", "improved"), (2, "10", "kept")]
    assert ask(
        "registry_alias_update",
        "city_id version alias_after",
        "alias_after IS NOT NULL",
    ) == [(1, "10", "champion"), (1, "9", "challenger"), (2, "9", "champion")]
    assert ask(
        "promotion_history_replay",
        "city_id promoted champion_after challenger_after",
        "version = '10'",
    ) == [(1, True, "10", "9"), (2, False, "9", None)]


def test_rollback_uses_only_latest_day_and_is_idempotent(spark, ask, tmp_path):
    challengers = [
        (1, "8", "challenger", 1),
        (1, "10", "challenger", 1),
        (2, "1", "challenger", 1),
    ]
    tables = make_registry_tables(
        *challengers, *((city_id, "11", "champion", 20) for city_id in (1, 2, 3, 4))
    )
    forecast_log = make_forecast_log((1, 0, 40), (2, 0, 90), (2, 240, 33), (3, 0, 40))
    master_rows = [
        row for city_id in (1, 2, 3) for row in hours(city_id, pm25={0: 10, 240: 10})
    ]
    tables |= {"forecast_log": forecast_log, "hourly_master": master_rows}
    assert ask("champion_rollback", "city_id decision champion_after", **tables) == [
        (1, "rolled_back", "10"),
        (2, "healthy", "11"),
        (3, "no_challenger", "11"),
        (4, "unmonitored", "11"),
    ]
    version_table = serve.version_table(
        spark, str(tmp_path / "versions"), input_path(tmp_path, "model_versions")
    )
    for _ in range(2):
        serve.run_rollback(version_table, str(tmp_path))
        aliases = dict(
            collect_sorted_rows(
                version_table.read().where("city_id = 1"), "version", "alias"
            )
        )
        assert aliases == {"8": None, "10": "champion", "11": None}


def test_sensor_selection_limits_to_ten_ranked_and_fifty_candidate_stations(ask):
    stations_with_sensors = [
        make_station(n, 1, "so2" if n < 10 else "PM25") for n in range(1, 12)
    ]
    selected = ask(
        "sensor_selection",
        "station_id pollutant station_rank",
        cities=[CITY],
        stations=stations_with_sensors,
    )
    assert selected == [(10, "pm25", 10)]
    mostly_sensorless_stations = [
        make_station(n, 1, *["pm25"] * (n >= 50)) for n in range(1, 52)
    ]
    assert ask(
        "sensor_selection",
        "station_id station_rank",
        stations=mostly_sensorless_stations * 2,
    ) == [(50, 1)]


def test_nearby_ingest_filters_by_radius_and_includes_duplicate_readings(ask):
    readings = [
        make_reading(0, value, station_id=station_id, city_id=7)
        for station_id, value in ((1, 1), (1, 1), (2, 7), (3, 99))
    ]
    tables = {
        "cities": [CITY],
        "stations": [
            make_station(1, 0),
            make_station(2, 24.999),
            make_station(3, 25.001),
        ]
        * 2,
    }
    nearby = ask("stations_within_radius", "station_id distance_m", **tables)
    assert [(station_id, round(distance_m)) for station_id, distance_m in nearby] == [
        (1, 0),
        (2, 24_999),
    ]
    assert ask(
        "ingest_nearby_sensors", "city_id pm25 station_count", sensor_readings=readings
    ) == [(1, 3, 2)]


def test_aggregates_raw_readings_by_hour_and_day_and_tracks_corrections(ask):
    readings = [
        make_reading(0, 9, pulled_at=hour(50)),
        make_reading(0, 1, pulled_at=hour(60)),
        make_reading(24, 2),
        make_reading(48.5, -1),
    ]
    hourly_means = ask("ingest_sensor_hourly", "ts pm25", sensor_readings=readings)
    assert hourly_means == [(hour(0), 5), (hour(24), 2), (hour(48), -1)]
    assert ask("stream_sensor_hourly", "reading_count mean_value") == [
        (1, -1),
        (1, 2),
        (2, 5),
    ]
    assert ask("reading_rolling_stats", "reading_count roll_mean roll_max") == [
        (0, None, None),
        (2, 5, 9),
    ]
    assert ask("stream_reading_corrections", "value deliveries", "corrected") == [
        (1, 2)
    ]
    assert [
        valid_hours
        for _, valid_hours in ask("stream_missing_alert", "utc_date valid_hours")
    ] == [1, 1, 0]


def test_ingests_and_merges_all_four_feeds_for_one_day(ask):
    weather = {"time": ["2025-02-01T00:00"], "wind_speed_10m": [36]}
    entries = [
        {"dt": int(hour(offset).timestamp()), "components": {"co": offset}}
        for offset in (0, 0.5)
    ]
    csv_content = "Date, PM25\n2/1/2025,50\n2/1/2025,0\n2/2/2025,50.5"
    base_response = {"response_id": 1, "city_id": 1, "pulled_at": hour(99)}
    tables = {
        "cities": [CITY],
        "daily_index_files": [{"file_id": 1, "city_id": 1, "content": csv_content}],
        "sensor_readings": [
            make_reading(0, 9),
            make_reading(1, 15),
            make_reading(2, 1001),
        ],
        "weather_responses": [base_response | {"wind_unit": "km/h", "hourly": weather}],
        "grid_responses": [base_response | {"entries": entries}],
    }
    assert ask(
        "daily_index_file_check", "status data_lines unconvertible usable", **tables
    ) == [("ok", 3, 1, 2)]
    assert ask("daily_index_concentration", "pm25 line_count") == [(6, 2)]
    assert sum(pm25 for (pm25,) in ask("ingest_daily_index", "pm25")) == pytest.approx(
        24 * 6, abs=0.012
    )
    assert ask("ingest_weather_hourly", "wind_speed") + ask(
        "ingest_grid_hourly", "owm_co"
    ) == [(10,), (0.25,)]
    assert ask("merge_sources", "pm25 pm25_source wind_speed", "owm_co = 0.25") == [
        (9, "sensor", 10)
    ]
    assert ask("source_coverage", "source hour_count") == [
        ("daily", 24),
        ("grid", 1),
        ("sensor", 3),
        ("weather", 1),
    ]
    comparison = ask(
        "daily_index_vs_sensors",
        "hour_count day_count sensor_mean flat_rmse category_hits",
    )
    assert comparison == [(2, 1, 12, round(math.sqrt(45), 6), 1)]


def test_cleaning_forward_fills_up_to_three_rows_and_reports_remaining_nulls(ask):
    master_rows = hours(
        pm25=[1, 1, 1, 1000.1, 1, 1, 1, 1000],
        humidity={0: 100, 1: 101, 7: 5},
        pressure={4: 900, 7: 900},
    )
    humidity_filter = "measure = 'humidity'"
    assert [
        h for _, h in ask("clean_master", "ts humidity", hourly_master=master_rows)
    ] == [100] * 4 + [None] * 2 + [5]
    assert ask(
        "cleaning_report", "rows_dropped blanked filled nulls_left", humidity_filter
    ) == [(1, 1, 3, 2)]
    assert ask("impossible_values", "measure value side") == [
        ("humidity", 101, "high"),
        ("pm25", 1000.1, "high"),
    ]
    assert ask(
        "weather_gap_runs", "measure first_ts row_count place", "place != 'whole'"
    ) == [("humidity", hour(5), 2, "inside"), ("pressure", hour(0), 3, "start")]
    partial_measures = ask(
        "completeness_report",
        "measure complete_rows sole_cause_rows",
        "state = 'partial'",
    )
    assert partial_measures == [("humidity", 2, 2), ("pressure", 2, 3)]
    assert ask("fill_short_weather_gaps", "ts humidity", "filled_cells = 1") == [
        (hour(5), None),
        (hour(6), None),
    ]
    assert ask("column_profile", "stage null_count max_value", humidity_filter) == [
        ("clean", 2, 100),
        ("raw", 5, 101),
    ]


def test_summary_statistics_and_aqi_categories(ask):
    master_rows = hours(
        pm25={-1: 0, 0: 3, 1: 4, 24: 5, 8760: 12.05}, owm_pm25={0: 1, 1: 8}
    )
    assert (
        ask(
            "iqr_outliers",
            "q1 q3 outlier_count",
            "measure = 'pm25'",
            hourly_master=master_rows,
        )
        == [(3, 5, 1)] * 2
    )
    monthly_coverage = ask(
        "seasonal_coverage", "month day_count year_count share", "hour_count > 0"
    )
    assert monthly_coverage == [(1, 1, 1, 0.2), (2, 3, 2, 0.8)]
    assert ask("sensor_grid_delta", "row_count pair_count delta_mean delta_min") == [
        (5, 2, -1, -4)
    ]
    assert ask("aqi_labels", "aqi_category banded_category", "pm25 > 12") == [
        ("Hazardous", "Moderate")
    ]
    category_counts = ask(
        "aqi_category_distribution",
        "aqi_numeric hour_count banded_hour_count",
        "aqi_numeric IN (0, 1, 5)",
    )
    assert category_counts == [(0, 4, 4), (1, 0, 1), (5, 1, 0)]


def test_daily_alert_triggers_at_five_missing_hours(ask):
    master_rows = hours(pm25=dict.fromkeys([*range(20), *range(48, 67)], 1))
    assert [
        row[1:]
        for row in ask(
            "daily_missing_alert",
            "utc_date missing_hours alert",
            hourly_master=master_rows,
        )
    ] == [(4, False), (24, True), (5, True)]


def test_features_and_splits_on_linear_series(ask):
    """PM2.5 equals the hour offset, so each value identifies its source hour."""
    first_row_filter = f"ts = '{hour(72)}'"
    master_rows = hours(pm25=range(121))
    assert ask(
        "build_features_leak_free",
        "pm25 target pm25_lag_1h",
        first_row_filter,
        hourly_master=master_rows,
    ) == [(72, 96, 71)]
    assert ask(
        "build_features", "pm25 pm25_lag_1h pm25_roll_6h_mean", first_row_filter
    ) == [(96, 95, 92.5)]
    skew = ask(
        "train_serve_skew",
        "variant value_mismatches mean_abs_diff",
        "feature = 'pm25_lag_1h'",
    )
    assert skew == [("leak_free", 0, None), ("shifted", 25, 24)]
    assert [
        row[1:] for row in ask("walk_forward_folds", "stage fit_rows scored_rows")
    ] == [(10, 2), (12, 2), (14, 2), (16, 2), (18, 2), (20, 5)]
    assert ask("training_matrix", "row_idx split fold", "row_idx IN (9, 10, 20)") == [
        (9, "train", None),
        (10, "train", 1),
        (20, "test", None),
    ]
    assert ask("rolling_origin_backtest", "chunk actual predicted", "step = 1") == [
        (1, 96, 36),
        (2, 120, 48),
    ]
