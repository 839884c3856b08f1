"""Queries that clean and profile the stored history."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.history import cleaning, quality, statistics, summaries
from hazecast.jobs.prepare import run_cleaning
from hazecast.operators.outliers import compute_iqr_outliers
from hazecast.settings import MEASURES
from hazecast.sources.inputs import input_path, read_input
from hazecast.storage.scratch import scratch_path
from hazecast.storage.table import write_table


def clean_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove out-of-bounds values and hours without PM2.5 from the history, and forward-fill short weather gaps."""
    cleaned, _ = run_cleaning(
        spark, input_path(data_dir, "hourly_master"), scratch_path(spark, "cleaned")
    )
    return cleaned


def cleaning_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a cleaning run's changes and before/after statistics per measure, all observed during the write."""
    _, report = run_cleaning(
        spark, input_path(data_dir, "hourly_master"), scratch_path(spark, "cleaned")
    )
    return report.per_measure(spark)


def fill_short_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill weather gaps of up to three elapsed hours, leaving longer gaps entirely unfilled."""
    return cleaning.fill_short_gaps(_read_master(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cleaning per city and measure: rows dropped, values nulled, values filled and nulls remaining."""
    return quality.summarise_cleaning_effects(_read_master(spark, data_dir))


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all physically impossible values in the history to a quarantine table and return it."""
    return write_table(
        quality.find_out_of_bounds_values(_read_master(spark, data_dir)),
        scratch_path(spark, "impossible-values"),
    )


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's all-null measures, and the partially null measures that make its rows incomplete."""
    return quality.compute_completeness(_read_master(spark, data_dir))


def daily_missing_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city and day, flagged if more than 20% of its hours have no valid PM2.5."""
    return quality.count_daily_missing_hours(_read_master(spark, data_dir))


def weather_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each weather gap that remains after cleaning."""
    return quality.find_unfilled_weather_gaps(_read_master(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each city's measures before and after cleaning: row count, time range, nulls, min, max and mean."""
    return statistics.profile_measures(_before_and_after_cleaning(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outliers per city and measure, before and after cleaning."""
    return compute_iqr_outliers(
        _before_and_after_cleaning(spark, data_dir),
        statistics.STAGE_KEY,
        MEASURES,
        spread_by="ts",
    )


def span_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and outlier fences per city, measure and calendar period from stored monthly summaries only."""
    table = summaries.summary_table(spark, scratch_path(spark, "summaries"))
    summaries.refresh_summaries(table, _read_master(spark, data_dir))
    return summaries.compute_calendar_fences(table.read())


def seasonal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's coverage per calendar month, to reveal seasons missing from the training data."""
    return statistics.month_coverage(_read_master(spark, data_dir))


def aqi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored hour with its AQI category under the training rule, the serving rule and contiguous bands."""
    return statistics.label_hours(_read_master(spark, data_dir))


def aqi_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours per city and AQI category."""
    return statistics.category_distribution(_read_master(spark, data_dir))


def sensor_grid_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between each city's sensor PM2.5 and the gridded estimate."""
    return statistics.compare_sensors_with_grid(_read_master(spark, data_dir))


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hourly_master")


def _before_and_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _read_master(spark, data_dir)
    return statistics.union_raw_and_cleaned(master, cleaning.clean(master))
