"""Monitor live forecasts, whose actuals arrive a day later and may be corrected afterwards."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.functions.values import nans_as_nulls
from hazecast.history.master import ARRIVAL_ORDER, MASTER_PERIODS
from hazecast.monitoring.accuracy import OUTCOME_SCHEMA, match_actuals
from hazecast.monitoring.drift import DRIFT_SCHEMA, rolling_drift
from hazecast.operators.frames import lookup_join, union_all
from hazecast.settings import DRIFT_LIMIT, DRIFT_WINDOW_DAYS, HOUR_KEY
from hazecast.storage.periods import PeriodPartitioning, build_city_filter
from hazecast.storage.scratch import materialize
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming.feed import MicroBatch, StreamJob

_FORECAST_COLUMNS = (
    "forecast_id",
    "city_id",
    "model_version",
    "forecast_time",
    "pm25_predicted",
)
_READING_SCHEMA = (
    "city_id bigint, ts timestamp, ingested_at timestamp, row_id bigint, pm25 double"
)
_DAY_KEY = ["city_id", "utc_date"]


class LiveMonitor(StreamJob):
    """Maintains three tables under ``folder``: the latest reading per hour, one outcome per forecast, and drift metrics.

    An outcome is complete once the forecast and its reading have arrived, in either order. A correction updates it and the
    seven windows that contain it. There is no lateness cutoff. Each batch reads only the affected cities and partitions.
    """

    sources = ("forecast_log", "hourly_master", "hourly_batches")

    def __init__(self, folder: str, baselines: DataFrame, limit: float = DRIFT_LIMIT):
        super().__init__(baselines.sparkSession)
        self.baselines, self.limit = baselines, limit
        weekly_by_time = PeriodPartitioning("forecast_time", DRIFT_WINDOW_DAYS)
        weekly_by_date = PeriodPartitioning("utc_date", DRIFT_WINDOW_DAYS, True)
        self.readings = Table(
            self.spark, f"{folder}/readings", _READING_SCHEMA, MASTER_PERIODS
        )
        self.outcomes = Table(
            self.spark, f"{folder}/outcomes", OUTCOME_SCHEMA, weekly_by_time
        )
        self.drift = Table(self.spark, f"{folder}/drift", DRIFT_SCHEMA, weekly_by_date)

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Union the three source streams. Master rows have no arrival time, so any batch row takes precedence."""
        forecast_log, hourly_master, hourly_batches = streams
        readings = union_all([hourly_master, hourly_batches]).selectExpr(
            *HOUR_KEY, *ARRIVAL_ORDER, *nans_as_nulls(["pm25"])
        )
        return union_all(
            [
                forecast_log.selectExpr(*_FORECAST_COLUMNS, "forecast_time AS ts"),
                readings.where("pm25 IS NOT NULL"),
            ]
        )

    def apply(self, batch: MicroBatch) -> None:
        """Upsert all three tables. Each step reads the previous step's table, so a retried batch can resume at any step."""
        if not batch.is_new_to(self.drift):
            return
        city_filter = build_city_filter(batch.rows)
        latest_expr = f"max(struct({', '.join(ARRIVAL_ORDER)}, pm25))"
        merge_spec = MergeSpec(
            HOUR_KEY,
            [f"{latest_expr}.{name} AS {name}" for name in (*ARRIVAL_ORDER, "pm25")],
        )
        batch.upsert_into(
            self.readings, batch.rows.where("forecast_id IS NULL"), merge_spec
        )

        affected_df = materialize(
            self._affected_forecasts(batch.rows, city_filter), "affected"
        )
        readings = self.readings.read(
            PeriodPartitioning("forecast_time", MASTER_PERIODS.days).of(affected_df)
        ).where(city_filter)
        batch.upsert_into(
            self.outcomes,
            match_actuals(affected_df, readings),
            MergeSpec(["city_id", "forecast_id"]),
        )
        drift_updates = self._revised_days(
            affected_df, self.outcomes.periods.of(affected_df), city_filter
        )
        batch.upsert_into(self.drift, drift_updates, MergeSpec(_DAY_KEY))

    def read(self) -> DataFrame:
        """Return every forecast with its current outcome, plus the seven-day RMSE and alert flag for its city and date."""
        outcomes = self.outcomes.read().selectExpr(
            "*", f"{clock.utc_date('forecast_time')} AS utc_date"
        )
        return lookup_join(outcomes, self.drift.read(), _DAY_KEY, "left").selectExpr(
            *outcomes.drop("model_version", "utc_date").columns,
            "pair_count",
            "rmse_7d",
            "coalesce(alert, false) AS alert",
        )

    def alerts(self) -> DataFrame:
        return self.drift.read().where("alert")

    def _affected_forecasts(self, batch_df: DataFrame, city_filter: str) -> DataFrame:
        """Return the forecasts in the batch, plus stored forecasts whose city and hour match a reading in the batch."""
        reading_keys = batch_df.where("forecast_id IS NULL").selectExpr(
            "city_id", "ts AS forecast_time"
        )
        existing_df = self.outcomes.read(self.outcomes.periods.of(reading_keys)).where(
            city_filter
        )
        matched_df = existing_df.join(
            reading_keys.distinct(), reading_keys.columns, "left_semi"
        )
        return (
            batch_df.where("forecast_id IS NOT NULL")
            .select(*_FORECAST_COLUMNS)
            .union(matched_df.select(*_FORECAST_COLUMNS))
        )

    def _revised_days(
        self, affected_df: DataFrame, week_starts: Collection[date], city_filter: str
    ) -> DataFrame:
        """Recompute drift for each window containing an affected forecast. Metrics are null for days with no matches left."""
        date_expr = clock.utc_date("forecast_time")
        partitioning = self.outcomes.periods
        affected_days = affected_df.selectExpr(
            "city_id", f"{date_expr} AS day"
        ).distinct()
        windows = affected_days.selectExpr(
            "*", f"explode(sequence(0, {DRIFT_WINDOW_DAYS - 1})) AS age"
        )
        outcomes = self.outcomes.read(
            {
                *partitioning.shifted(week_starts, -1),
                *week_starts,
                *partitioning.shifted(week_starts, 1),
            }
        )
        drift = rolling_drift(
            outcomes.where(f"{city_filter} AND error IS NOT NULL"),
            self.baselines,
            self.limit,
        )
        return (
            windows.selectExpr("city_id", "date_add(day, age) AS utc_date")
            .distinct()
            .join(drift, _DAY_KEY, "left")
        )
