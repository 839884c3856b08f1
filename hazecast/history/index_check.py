"""Reports on concentrations derived from the daily index, built on the registered SQL functions."""

from pyspark.sql import DataFrame

from hazecast.functions import clock, metrics
from hazecast.functions.catalog import register_sql_functions
from hazecast.functions.values import is_within_bounds
from hazecast.operators.frames import aggregate
from hazecast.settings import HOUR_KEY
from hazecast.sources.daily_index import (
    daily_concentrations,
    parse_lines,
    spread_over_hours,
)
from hazecast.sources.sensors import hourly_pollutants


def compare_index_with_sensors(
    index_files: DataFrame, sensor_records: DataFrame
) -> DataFrame:
    """Compare index and sensor PM2.5 per city over matching hours: means, RMSE with and without the diurnal profile,
    and category agreement. Conversion and categorisation use the same functions that are exposed to SQL users.
    """
    register_sql_functions(sensor_records.sparkSession)
    index_readings = parse_lines(index_files).selectExpr(
        "city_id", "utc_date", "aqi_to_concentration(aqi) AS pm25"
    )
    index_hourly = spread_over_hours(
        daily_concentrations(index_readings), "pm25 AS day_mean"
    )
    sensor_hourly = hourly_pollutants(sensor_records).selectExpr(
        *HOUR_KEY, "round(pm25, 6) AS sensor"
    )
    matched = index_hourly.join(
        sensor_hourly.where(is_within_bounds("pm25", "sensor")).hint("merge"),
        list(HOUR_KEY),
    )
    return aggregate(
        matched.selectExpr(
            "*", "aqi_banded_category(pm25) = aqi_banded_category(sensor) AS agrees"
        ),
        ["city_id"],
        "count(*) AS hour_count",
        f"count(DISTINCT {clock.utc_date('ts')}) AS day_count",
        "avg(pm25) AS index_mean",
        "avg(sensor) AS sensor_mean",
        "try_divide(avg(pm25), avg(sensor)) AS scale_ratio",
        f"{metrics.rmse('pm25', 'sensor')} AS pattern_rmse",
        f"{metrics.rmse('day_mean', 'sensor')} AS flat_rmse",
        "count_if(agrees) AS category_hits",
    )


def summarise_category_hours(index_files: DataFrame) -> DataFrame:
    """Apply the diurnal profile and return the hour count, first hour and peak PM2.5 per city, date and category."""
    register_sql_functions(index_files.sparkSession)
    query = """
        SELECT city_id, utc_date, aqi_category, count(*) AS hour_count, min(ts) AS first_ts, max(pm25) AS peak_pm25
        FROM (SELECT city_id, utc_date, hours.*, aqi_banded_category(hours.pm25) AS aqi_category
              FROM {days} AS days, LATERAL day_hours(days.utc_date, days.pm25) AS hours)
        GROUP BY ALL"""
    return index_files.sparkSession.sql(
        query, days=daily_concentrations(parse_lines(index_files))
    )
