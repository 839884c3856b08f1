"""Domain-specific scalar and table-valued functions for Spark SQL."""

from pyspark.sql import SparkSession

from hazecast.functions import aqi, clock, daily_pattern, geo
from hazecast.functions.values import nan_as_null

SQL_FUNCTIONS = {
    "aqi_number(pm25 DOUBLE)": aqi.band_number("pm25"),
    "aqi_category(pm25 DOUBLE)": aqi.category("pm25"),
    "aqi_serving_category(pm25 DOUBLE)": aqi.serving_category("pm25"),
    "aqi_banded_category(pm25 DOUBLE)": aqi.gapless_category("pm25"),
    "aqi_to_concentration(aqi DOUBLE)": aqi.index_to_concentration("aqi"),
    "great_circle_m(lat_a DOUBLE, lon_a DOUBLE, lat_b DOUBLE, lon_b DOUBLE)": geo.great_circle_m(
        "lat_a", "lon_a", "lat_b", "lon_b"
    ),
}

_BAND_ROWS = ", ".join(
    f"({band}, '{name}', {index_range[0]}, {index_range[1]}, {low}D, {high}D)"
    for band, (name, index_range, (low, high)) in enumerate(aqi.BANDS)
)

# Use these directly in a FROM clause or in a lateral join: FROM days, LATERAL day_hours(utc_date, pm25).
SQL_TABLE_FUNCTIONS = {
    "day_hours(utc_date DATE, day_mean DOUBLE) RETURNS TABLE (ts TIMESTAMP, pm25 DOUBLE)": f"""
        SELECT {daily_pattern.hour_start("utc_date", "hour")},
               {daily_pattern.hour_value(nan_as_null("day_mean"), "weight")}
        FROM {daily_pattern.WEIGHTED_HOURS} AS pattern (hour, weight)""",
    "hours_between(first_ts TIMESTAMP, last_ts TIMESTAMP) RETURNS TABLE (ts TIMESTAMP)": f"""
        SELECT timestamp_seconds(hour * {clock.HOUR_SECONDS})
        FROM explode(if(first_ts <= last_ts, sequence({clock.epoch_hour("first_ts")}, {clock.epoch_hour("last_ts")}),
                        NULL)) AS hours (hour)""",
    """aqi_bands() RETURNS TABLE (
        aqi_number INT, aqi_category STRING, index_low INT, index_high INT, pm25_low DOUBLE, pm25_high DOUBLE)""": f"""
        SELECT * FROM VALUES {_BAND_ROWS}""",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions for this session. Spark inlines their bodies, so no Python runs per row."""
    for signature, body in (SQL_FUNCTIONS | SQL_TABLE_FUNCTIONS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
