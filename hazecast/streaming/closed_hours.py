"""Emit one final forecast per streamed hour when the hour closes, using per-city state managed by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from hazecast import schemas
from hazecast.features.definitions import MAX_LOOKBACK_HOURS
from hazecast.features.point_in_time import CONDITION_GROUPS
from hazecast.functions import clock
from hazecast.history.master import ARRIVAL_ORDER, normalize_measures
from hazecast.operators.frames import aggregate, union_all
from hazecast.operators.joins import salted_join
from hazecast.serving.forecasts import FORECAST_COLUMNS, forecast_at
from hazecast.settings import HORIZON_HOURS, HOUR_KEY, MEASURES
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming import city_state
from hazecast.streaming.city_state import update_city_state
from hazecast.streaming.feed import MicroBatch, StreamJob

CLOSING_DELAY_HOURS = 6

_HOUR_FIELDS = "city_id bigint, ts timestamp"


class ClosedHourForecasts(StreamJob):
    """Maintains three tables under ``folder``: on-time hours, their final forecasts, and late rows.

    A city's hour closes once the city has a row at least ``delay_hours`` later. Rows that arrive for a closed hour go to
    the late table, so forecasts are never revised. Input must arrive in ``ingested_at`` order, with ties delivered together.

    An idle city would leave its last hours open. If ``silence_hours`` is set, an event-time timeout closes them
    once the global watermark has advanced that far past the city's last arrival.

    ``master`` is read once, to seed the state on the first run. After that, each batch uses only its own rows and at most
    ``delay_hours`` + 74 hours of state per city, regardless of the length of the history.
    """

    source = "hourly_batches"

    def __init__(
        self,
        folder: str,
        master: DataFrame,
        versions: DataFrame,
        delay_hours: int = CLOSING_DELAY_HOURS,
        silence_hours: int | None = None,
    ):
        super().__init__(master.sparkSession)
        self.master, self.versions = master, versions
        self.delay_hours = delay_hours
        self.silence_hours = silence_hours
        forecast_fields = (
            "pm25_predicted double, aqi_category string, model_version string"
        )
        weekly = PeriodPartitioning("ts", days=7)
        self.opening = Table(
            self.spark, f"{folder}/opening_state", schemas.HOURLY_SCHEMA
        )
        self.opened = Table(self.spark, f"{folder}/opened_hours", _HOUR_FIELDS)
        self.forecasts = Table(
            self.spark,
            f"{folder}/forecasts",
            f"{_HOUR_FIELDS}, {forecast_fields}",
            weekly,
        )
        self.late = Table(
            self.spark, f"{folder}/late_rows", schemas.TABLES[self.source], weekly
        )

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of per-city events. Recent history seeds the state as a second stream that never grows."""
        if not self.opening.version().number:
            self.opening.overwrite(_get_rows_to_retain(self.master, self.delay_hours))
        (seed_folder,) = self.opening.version().folders
        seed_stream = self.spark.readStream.schema(self.opening.schema).parquet(
            seed_folder.below(self.opening.path)
        )
        hourly_df = normalize_measures(
            union_all([*streams, seed_stream]), *ARRIVAL_ORDER
        )
        delay_hours = self.delay_hours
        timeout_hours = self.silence_hours
        state_input_df = (
            hourly_df
            if timeout_hours is None
            else hourly_df.withWatermark("ingested_at", "1 second")
        ).selectExpr(
            *("city_id", "ingested_at", *MEASURES),
            f"{clock.epoch_hour('ts')} AS hour",
            f"coalesce(unix_micros(ingested_at), {city_state.MIN_HOUR_SENTINEL}L) AS arrival",
            "coalesce(row_id, 0) AS row_id",
        )
        return state_input_df.groupBy("city_id").applyInPandasWithState(
            lambda key, pdf_iter, state: update_city_state(
                key, pdf_iter, state, delay_hours, timeout_hours
            ),
            city_state.EVENT_SCHEMA,
            city_state.STATE_SCHEMA,
            "append",
            (
                GroupStateTimeout.NoTimeout
                if timeout_hours is None
                else GroupStateTimeout.EventTimeTimeout
            ),
        )

    def apply(self, batch: MicroBatch) -> None:
        timestamp_exprs = (
            f"timestamp_seconds(hour * {clock.HOUR_SECONDS}) AS ts",
            "timestamp_micros(arrival) AS ingested_at",
        )
        events = batch.pinned().selectExpr("*", *timestamp_exprs)

        def filter_events(kind: str) -> DataFrame:
            return events.where(f"kind = '{kind}'")

        closed_hours = filter_events(city_state.CLOSED).select(*HOUR_KEY)
        forecasts = forecast_at(
            closed_hours, filter_events(city_state.HISTORY), self.versions
        )
        batch.append_to(self.opened, filter_events(city_state.OPENED))
        batch.upsert_into(
            self.late,
            filter_events(city_state.LATE).distinct(),
            MergeSpec(["city_id", "row_id"]),
        )
        batch.append_to(
            self.forecasts, closed_hours.join(forecasts, list(HOUR_KEY), "left")
        )

    def read(self) -> DataFrame:
        """Return every streamed hour with its late row count and a ``status``: 'ok' or the reason it has no forecast."""
        event_dfs = [
            self.opened.read().selectExpr("*", "true AS opened"),
            self.forecasts.read().selectExpr("*", "true AS closed"),
            self.late.read().select(*HOUR_KEY, "row_id"),
        ]
        hourly_status = aggregate(
            union_all(event_dfs),
            ["city_id", "ts AS prediction_time"],
            """CASE WHEN count(opened) = 0 THEN 'late' WHEN count(closed) = 0 THEN 'open'
                    WHEN count(model_version) = 0 THEN 'no_champion' ELSE 'ok' END AS status""",
            "count(row_id) AS late_rows",
            *(f"max({name}) AS {name}" for name in FORECAST_COLUMNS),
        )
        forecast_time_expr = (
            f"{clock.plus_hours('prediction_time', HORIZON_HOURS)} AS forecast_time"
        )
        return hourly_status.selectExpr(
            "city_id",
            "prediction_time",
            forecast_time_expr,
            "status",
            "late_rows",
            *FORECAST_COLUMNS,
        )


def _get_rows_to_retain(master: DataFrame, delay_hours: int) -> DataFrame:
    """Return master rows in the lookback window of an open hour, plus the latest older row with data per condition group."""
    cutoffs = aggregate(
        master,
        ["city_id"],
        f"{clock.plus_hours('max(ts)', -delay_hours - MAX_LOOKBACK_HOURS)} AS horizon",
    )
    hourly_df = salted_join(
        normalize_measures(master), cutoffs, ["city_id"], "ts", "left"
    )
    row_struct = f"struct(ts, {', '.join(city_state.TRACKED_COLUMNS)})"
    predicates = (
        f"coalesce({', '.join(columns)}) IS NOT NULL"
        for columns in CONDITION_GROUPS.values()
    )
    latest_exprs = (
        f"max({row_struct}) FILTER (WHERE {predicate})" for predicate in predicates
    )
    last_known = aggregate(
        hourly_df.where("ts <= horizon"),
        ["city_id"],
        f"array_compact(array({', '.join(latest_exprs)})) AS lasts",
    )
    return union_all(
        [
            hourly_df.where("ts > horizon"),
            last_known.selectExpr("city_id", "inline(lasts)"),
        ]
    )
