"""Incrementally update the drift table from the stream of served forecasts."""

from pyspark.sql import DataFrame

from hazecast.monitoring.accuracy import matched_forecasts
from hazecast.monitoring.drift import DRIFT_SCHEMA, rolling_drift
from hazecast.operators.joins import salted_join
from hazecast.settings import DRIFT_WINDOW_DAYS
from hazecast.storage.periods import PeriodPartitioning, build_city_filter
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming.feed import MicroBatch, StreamJob


class DriftMonitor(StreamJob):
    """Maintains matched forecasts, deduplicated with no time limit, and their rolling weekly error metrics.

    Each partition of both tables spans one drift window, so a forecast affects only its own partition and the next.
    """

    source = "forecast_log"

    def __init__(
        self, errors_path: str, drift_path: str, master: DataFrame, baselines: DataFrame
    ):
        super().__init__(master.sparkSession)
        self.master = master
        self.baselines = baselines
        self.errors = Table(
            self.spark,
            errors_path,
            "forecast_id bigint, city_id bigint, forecast_time timestamp, error double",
            PeriodPartitioning("forecast_time", DRIFT_WINDOW_DAYS),
        )
        self.drift = Table(
            self.spark,
            drift_path,
            DRIFT_SCHEMA,
            PeriodPartitioning("utc_date", DRIFT_WINDOW_DAYS, is_date=True),
        )

    def apply(self, batch: MicroBatch) -> None:
        partitioning = self.errors.periods
        batch_periods = partitioning.of(batch.rows)
        city_filter = build_city_filter(batch.rows)
        actuals = self.master.where(
            PeriodPartitioning("ts", partitioning.days).among(batch_periods)
        ).where(city_filter)
        batch.upsert_into(
            self.errors,
            matched_forecasts(batch.rows, actuals),
            MergeSpec(["city_id", "forecast_id"]),
        )
        affected_periods = batch_periods | partitioning.shifted(batch_periods, 1)
        errors = self.errors.read(
            affected_periods | partitioning.shifted(batch_periods, -1)
        ).where(city_filter)
        batch_city_errors = salted_join(
            errors, batch.rows.select("city_id").distinct(), ["city_id"], "forecast_id"
        )
        drift = rolling_drift(batch_city_errors, self.baselines).where(
            self.drift.periods.among(affected_periods)
        )
        batch.upsert_into(self.drift, drift, MergeSpec(["city_id", "utc_date"]))

    def read(self) -> DataFrame:
        return self.drift.read()
