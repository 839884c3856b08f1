"""Queries over the raw feeds and the station catalogue."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions.values import is_within_bounds
from hazecast.history.index_check import (
    summarise_category_hours,
    compare_index_with_sensors,
)
from hazecast.history.merge import HourlyFeeds
from hazecast.jobs.reports import log_counts
from hazecast.operators.outliers import approximate_outliers
from hazecast.operators.trailing import trailing_stats
from hazecast.settings import POLLUTANTS
from hazecast.sources import daily_index, grid, sensors, stations, weather
from hazecast.sources.inputs import read_input, read_inputs


def ingest_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw sensor records to the mean of each pollutant per city and hour."""
    return sensors.hourly_pollutants(read_input(spark, data_dir, "sensor_readings"))


def ingest_nearby_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pollutant means over the stations near each city, and log the count of cities with none."""
    cities, catalogue, records = read_inputs(
        spark, data_dir, "cities", "stations", "sensor_readings"
    )
    nearby = stations.stations_near(cities, catalogue)
    unmatched = stations.cities_without_station(cities, nearby)
    log_counts(
        "cities without a station",
        unmatched.selectExpr("count(*) AS cities", "min(city_id) AS first_city_id"),
    )
    return sensors.hourly_pollutants_nearby(records, nearby)


def ingest_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather per city and hour from the latest archive response, and log counts of invalid responses."""
    responses = read_input(spark, data_dir, "weather_responses")
    log_counts("weather archive", weather.response_faults(responses))
    return weather.hourly_weather(responses)


def ingest_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gridded pollution estimates per city and hour from the latest response, and log invalid entry counts."""
    responses = read_input(spark, data_dir, "grid_responses")
    log_counts("gridded model", grid.entry_faults(responses))
    return grid.hourly_grid(responses)


def ingest_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly PM2.5 from the daily index files, and log counts of skipped files and lines."""
    lines = _read_index_lines(spark, data_dir)
    log_counts("daily index", daily_index.load_faults(lines))
    return daily_index.spread_over_hours(daily_index.daily_concentrations(lines))


def daily_index_vs_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's converted daily index with its sensor readings by scale, diurnal pattern and category."""
    return compare_index_with_sensors(
        *read_inputs(spark, data_dir, "daily_index_files", "sensor_readings")
    )


def daily_index_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per AQI category for each day in the index, using the SQL table function ``day_hours``."""
    return summarise_category_hours(read_input(spark, data_dir, "daily_index_files"))


def daily_index_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily index file can be parsed, and the reasons for any dropped lines."""
    return daily_index.check_files(_read_index_lines(spark, data_dir))


def daily_index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily index to one mean PM2.5 concentration per city and date."""
    return daily_index.daily_concentrations(_read_index_lines(spark, data_dir))


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations within 25 km of each city's centre."""
    nearby = stations.stations_near(*read_inputs(spark, data_dir, "cities", "stations"))
    return nearby.select(
        "city_id", "station_id", "station_name", "distance_m", "sensor_count"
    )


def sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensors to ingest per city: those for tracked pollutants at its first ten stations with sensors."""
    return stations.sensors_to_pull(
        stations.stations_near(*read_inputs(spark, data_dir, "cities", "stations"))
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four feeds by city and hour. Sensor PM2.5 takes precedence over the daily index."""
    return HourlyFeeds.read(spark, data_dir).merged()


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds have data for each city, with their hour counts and time ranges."""
    return HourlyFeeds.read(spark, data_dir).coverage(
        read_input(spark, data_dir, "cities")
    )


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR outliers per pollutant over all raw readings."""
    values = sensors.pollutant_values(read_input(spark, data_dir, "sensor_readings"))
    return approximate_outliers(values, "pollutant", POLLUTANTS)


def reading_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics of each city's raw PM2.5 readings over the 24 hours before each timestamp."""
    readings = sensors.flatten_records(
        read_input(spark, data_dir, "sensor_readings"), "pm25"
    )
    return trailing_stats(
        readings.where(f"ts IS NOT NULL AND {is_within_bounds('pm25', 'value')}"),
        ["city_id"],
        hours=24,
    )


def _read_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_index.parse_lines(read_input(spark, data_dir, "daily_index_files"))
