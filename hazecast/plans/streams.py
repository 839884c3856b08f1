"""Queries that read an input table as a stream, process all available data, and return the output table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.inputs import input_path
from hazecast.storage.scratch import scratch_path
from hazecast.streaming import wiring
from hazecast.streaming.feed import Feed, StreamJob
from hazecast.streaming.replay import replay

StreamJobBuilder = Callable[[SparkSession, str, str], StreamJob]


def stream_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly pollutant means per city from the sensor stream, including late records."""
    return _drain_stream(spark, data_dir, wiring.hourly_means)


def stream_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each sensor reading as duplicate and corrected records arrive."""
    return _drain_stream(spark, data_dir, wiring.current_readings)


def stream_missing_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per PM2.5 sensor and day, flagged if more than 20% of its hours are missing from the stream."""
    return _drain_stream(spark, data_dir, wiring.daily_coverage)


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed batches into the master table. The result is independent of arrival order."""
    return _drain_stream(spark, data_dir, wiring.master)


def stream_score_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a day-ahead forecast from each streamed hour, updating it when late or corrected data arrives."""
    return _drain_stream(spark, data_dir, wiring.hourly_forecasts)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one result per streamed request: a forecast or a failure reason."""
    return _drain_stream(spark, data_dir, wiring.request_answers)


def stream_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each city's seven-day forecast error and drift alert from the forecast log."""
    return _drain_stream(spark, data_dir, wiring.drift)


def stream_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each forecast's outcome and drift alert, updating both as actuals arrive."""
    arrivals = {
        "forecast_log": "served_at",
        "hourly_master": "ts",
        "hourly_batches": "ingested_at",
    }
    return _replay_stream(spark, data_dir, wiring.live_monitor, arrivals)


def stream_settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final row per forecast from a stream-stream join: matched to its actual, or unmatched after two days."""
    return _replay_stream(
        spark,
        data_dir,
        wiring.settlement,
        {"forecast_log": "prediction_time", "hourly_master": "ts"},
    )


def stream_score_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final forecast per streamed hour as soon as it closes, and count rows that arrive too late."""
    return _replay_stream(
        spark, data_dir, wiring.closed_hours, {"hourly_batches": "ingested_at"}
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    build: StreamJobBuilder,
    arrivals: Mapping[str, str],
) -> DataFrame:
    workspace = scratch_path(spark, "stream")
    return replay(
        build(spark, data_dir, workspace), data_dir, f"{workspace}/replay", arrivals
    )


def _drain_stream(
    spark: SparkSession, data_dir: str, build: StreamJobBuilder
) -> DataFrame:
    workspace = scratch_path(spark, "stream")
    job = build(spark, data_dir, workspace)
    job.follow(
        Feed(input_path(data_dir, job.source), f"{workspace}/checkpoint")
    ).awaitTermination()
    return job.read()
