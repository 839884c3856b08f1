"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from hazecast.settings import MEASURES

MEASURE_FIELDS = ", ".join(f"{name} double" for name in MEASURES)
HOURLY_SCHEMA = f"city_id bigint, ts timestamp, {MEASURE_FIELDS}"

SENSOR_RECORD_FIELDS = """
    period struct<datetime_from: struct<utc: string, local: string>, datetime_to: struct<utc: string, local: string>>,
    value double, parameter struct<name: string>, param_name string"""

TABLES = {
    "cities": "city_id bigint, name string, latitude double, longitude double",
    "stations": """
        station_id bigint, name string, coordinates struct<latitude: double, longitude: double>,
        sensors array<struct<id: bigint, parameter: struct<name: string>>>""",
    "sensor_readings": f"""
        city_id bigint, station_id bigint, sensor_id bigint, pulled_at timestamp, page int, {SENSOR_RECORD_FIELDS}""",
    "weather_responses": """
        response_id bigint, city_id bigint, pulled_at timestamp, wind_unit string,
        hourly struct<time: array<string>, temperature_2m: array<double>, relative_humidity_2m: array<double>,
                      wind_speed_10m: array<double>, surface_pressure: array<double>>""",
    "grid_responses": """
        response_id bigint, city_id bigint, pulled_at timestamp,
        entries array<struct<dt: bigint,
                             components: struct<pm2_5: double, pm10: double, co: double, no2: double, o3: double>>>""",
    "daily_index_files": "file_id bigint, city_id bigint, content string",
    "hourly_master": HOURLY_SCHEMA,
    "hourly_batches": f"row_id bigint, city_id bigint, ts timestamp, ingested_at timestamp, {MEASURE_FIELDS}",
    "model_versions": """
        city_id bigint, version string, run_id string, alias string, created_at timestamp, base_score double,
        trees array<struct<feature: string, threshold: double, low: double, high: double, missing: double>>""",
    "training_runs": """
        run_id string, city_id bigint, experiment string, session_id bigint, seq int, run_name string,
        status string, started_at timestamp,
        params array<struct<name: string, value: string>>, metrics array<struct<name: string, value: double>>""",
    "forecast_requests": "request_id bigint, city_id bigint, received_at timestamp, timestamp_text string",
    "forecast_log": """
        forecast_id bigint, city_id bigint, model_version string, prediction_time timestamp,
        forecast_time timestamp, pm25_predicted double, served_at timestamp, latency_ms double""",
    "pretrained_models": "model_id bigint, weights array<double>, noise double",
}
