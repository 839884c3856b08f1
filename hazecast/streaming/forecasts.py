"""Streaming jobs that generate forecasts for incoming hourly data and forecast requests."""

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from hazecast.features.closings import (
    CLOSING_KEY,
    CLOSING_SCHEMA,
    closings_of,
    history_for,
)
from hazecast.functions import clock
from hazecast.history.master import MASTER_PERIODS
from hazecast.operators.frames import aggregate
from hazecast.operators.joins import salted_join
from hazecast.serving.forecasts import (
    FORECAST_COLUMNS,
    answered_requests,
    forecast_at,
    unanswerable_requests,
)
from hazecast.serving.requests import accepted_requests
from hazecast.settings import HORIZON_HOURS, HOUR_KEY
from hazecast.storage.periods import PeriodPartitioning, build_city_filter
from hazecast.storage.scratch import materialize
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming.feed import MicroBatch, StreamJob
from hazecast.streaming.master import StreamingMasterTable

_FORECAST_FIELDS = "pm25_predicted double, aqi_category string, model_version string"


class HourlyForecasts(StreamJob):
    """Maintains the champion model's day-ahead forecast for every streamed hour, recomputed when earlier hours change."""

    source = "hourly_batches"

    def __init__(
        self,
        path: str,
        closings_path: str,
        master: StreamingMasterTable,
        versions: DataFrame,
    ):
        super().__init__(master.spark)
        self.master = master
        self.versions = versions
        schema = f"city_id bigint, prediction_time timestamp, forecast_time timestamp, {_FORECAST_FIELDS}"
        self.table = Table(
            self.spark, path, schema, PeriodPartitioning("prediction_time", days=7)
        )
        self.closings = Table(
            self.spark,
            closings_path,
            CLOSING_SCHEMA,
            PeriodPartitioning("period", days=364, is_date=True),
        )

    def apply(self, batch: MicroBatch) -> None:
        """Upsert the batch, then recompute forecasts for its hours and all later hours in the same cities.

        Condition features have an unbounded lookback, so a changed hour can affect any later forecast.
        """
        self.master.apply(batch)
        partitioning = PeriodPartitioning("ts", self.table.periods.days)
        if not batch.is_new_to(self.table) or not (
            batch_periods := partitioning.of(batch.rows)
        ):
            return
        min_ts_by_city = aggregate(batch.rows, ["city_id"], "min(ts) AS earliest")
        city_filter = build_city_filter(batch.rows)

        def read_master_periods(period_starts: Collection[date]) -> DataFrame:
            return self.master.read(period_starts).where(city_filter)

        if self.closings.version().number:
            affected_rows = salted_join(
                read_master_periods(MASTER_PERIODS.of(batch.rows)),
                min_ts_by_city,
                ["city_id"],
                "ts",
            )
            batch.upsert_into(
                self.closings, closings_of(affected_rows), MergeSpec(CLOSING_KEY)
            )
        else:
            self.closings.overwrite(closings_of(self.master.read()), batch.receipt)
        recent_forecasts = self.table.read().where(
            f"{city_filter} AND prediction_time >= {clock.instant(min(batch_periods))}"
        )
        existing_keys = recent_forecasts.selectExpr("city_id", "prediction_time AS ts")
        stale_keys = (
            salted_join(existing_keys, min_ts_by_city, ["city_id"], "ts")
            .where("ts >= earliest")
            .drop("earliest")
        )
        prediction_keys = materialize(
            stale_keys.unionByName(batch.rows.select(*HOUR_KEY)).distinct(), "anchors"
        )
        history = history_for(
            prediction_keys,
            read_master_periods,
            self.closings.read().where(city_filter),
        )
        forecasts = forecast_at(prediction_keys, history, self.versions).selectExpr(
            "city_id",
            "ts AS prediction_time",
            f"{clock.plus_hours('ts', HORIZON_HOURS)} AS forecast_time",
            *FORECAST_COLUMNS,
        )
        batch.upsert_into(
            self.table, forecasts, MergeSpec(["city_id", "prediction_time"])
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ForecastRequestProcessor(StreamJob):
    """Writes exactly one row per streamed request, to either the forecasts table or the quarantine table."""

    source = "forecast_requests"

    def __init__(
        self,
        forecasts_path: str,
        quarantine_path: str,
        master: DataFrame,
        versions: DataFrame,
    ):
        super().__init__(master.sparkSession)
        self.master = master
        self.versions = versions
        request_fields = "request_id bigint, city_id bigint, status string, prediction_time timestamp"
        self.forecasts = Table(
            self.spark, forecasts_path, f"{request_fields}, {_FORECAST_FIELDS}"
        )
        self.quarantine = Table(
            self.spark,
            quarantine_path,
            f"{request_fields}, received_at timestamp, timestamp_text string",
        )

    def apply(self, batch: MicroBatch) -> None:
        prediction_times = accepted_requests(batch.rows).selectExpr(
            "prediction_time AS ts"
        )
        responses = answered_requests(
            batch.rows,
            history_for(prediction_times, self._periods, self._closings),
            self.versions,
        )
        batch.append_to(self.forecasts, responses.selectExpr("*", "'ok' AS status"))
        batch.append_to(
            self.quarantine, unanswerable_requests(batch.rows, self.versions)
        )

    def read(self) -> DataFrame:
        """Return all processed requests. The forecast columns are null unless the status is 'ok'."""
        quarantined_df = self.quarantine.read().drop("received_at", "timestamp_text")
        return self.forecasts.read().unionByName(
            quarantined_df, allowMissingColumns=True
        )

    def _periods(self, period_starts: Collection[date]) -> DataFrame:
        return self.master.where(MASTER_PERIODS.among(period_starts))

    @cached_property
    def _closings(self) -> DataFrame:
        """Materialize period closing values. The master table is static while this job runs, so one full scan is enough."""
        return materialize(closings_of(self.master), "closings")
