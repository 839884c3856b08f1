"""Jobs that use the per-city model registry: promotion, rollback, batch forecasting and drift detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.functions import clock
from hazecast.monitoring.accuracy import matched_forecasts
from hazecast.monitoring.drift import champion_baselines, rolling_drift
from hazecast.serving.forecasts import (
    answered_requests,
    city_forecasts,
    responses,
    unanswerable_requests,
)
from hazecast.settings import DRIFT_LIMIT, PROMOTION_THRESHOLD
from hazecast.sources.inputs import read_inputs
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.scratch import materialize
from hazecast.storage.table import Table, write_table
from hazecast.tracking.aliases import apply_promotions, evaluate_promotions
from hazecast.tracking.rollback import evaluate_rollbacks, rolled_back

FORECAST_PERIODS = PeriodPartitioning("prediction_time", days=1)


def version_table(spark: SparkSession, path: str, seed: str | None = None) -> Table:
    """Open the per-city model registry at ``path``. Until the first write, it reads the Parquet data at ``seed``."""
    return Table(spark, path, schemas.TABLES["model_versions"], seed=seed)


def run_promotion(
    registry: Table, runs: DataFrame, threshold: float = PROMOTION_THRESHOLD
) -> DataFrame:
    """Evaluate model promotion for every city, update all aliases in a single write and return the decisions."""
    current_versions = registry.read()
    decisions = evaluate_promotions(current_versions, runs, threshold)
    registry.overwrite(apply_promotions(current_versions, decisions))
    return decisions


def run_rollback(
    registry: Table, data_dir: str, threshold: float = DRIFT_LIMIT
) -> DataFrame:
    """Roll back cities with drift to their challenger, update aliases in a single write and return the decisions."""
    forecast_log, master, runs = read_inputs(
        registry.spark, data_dir, "forecast_log", "hourly_master", "training_runs"
    )
    current_versions = registry.read()
    drift = rolling_drift(
        matched_forecasts(forecast_log, master),
        champion_baselines(current_versions, runs),
        threshold,
    )
    decisions = materialize(
        evaluate_rollbacks(current_versions, drift, threshold), "rollback"
    )
    registry.overwrite(rolled_back(current_versions, decisions))
    return decisions


def run_request_scoring(
    spark: SparkSession, data_dir: str, forecasts_path: str, quarantine_path: str
) -> DataFrame:
    """Score forecast requests, quarantining those that are invalid or whose city has no champion model."""
    requests, master, versions, runs, cities = read_inputs(
        spark,
        data_dir,
        "forecast_requests",
        "hourly_master",
        "model_versions",
        "training_runs",
        "cities",
    )
    write_table(unanswerable_requests(requests, versions), quarantine_path)
    return write_table(
        responses(
            answered_requests(requests, master, versions), cities, versions, runs
        ),
        forecasts_path,
    )


def run_city_forecasts(
    spark: SparkSession,
    data_dir: str,
    forecasts_path: str,
    now: datetime | str | None = None,
) -> DataFrame:
    """Write and return forecasts for every city as of ``now``, truncated to the hour. Naive times are treated as UTC.

    Existing forecasts made at that hour are overwritten; those from other hours are preserved.
    """
    hour = clock.as_utc(now or datetime.now(UTC)).replace(
        minute=0, second=0, microsecond=0
    )
    forecasts = city_forecasts(
        *read_inputs(spark, data_dir, "cities", "hourly_master", "model_versions"), hour
    )
    table = Table(spark, forecasts_path, forecasts.schema, FORECAST_PERIODS)
    hour_filter = f"prediction_time = {clock.instant(hour)}"
    table.rewrite(
        [hour.date()],
        lambda stored: stored.where(f"NOT {hour_filter}").unionByName(forecasts),
    )
    return table.read([hour.date()]).where(hour_filter)


def run_drift_check(
    spark: SparkSession, data_dir: str, alerts_path: str, threshold: float = DRIFT_LIMIT
) -> DataFrame:
    """Compute each city's rolling forecast error, write the days that trigger an alert and return all days."""
    forecast_log, master, versions, runs = read_inputs(
        spark,
        data_dir,
        "forecast_log",
        "hourly_master",
        "model_versions",
        "training_runs",
    )
    drift = rolling_drift(
        matched_forecasts(forecast_log, master),
        champion_baselines(versions, runs),
        threshold,
    )
    drift = materialize(drift, "drift")
    write_table(drift.where("alert"), alerts_path)
    return drift
