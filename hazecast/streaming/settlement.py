"""Produce one final outcome per forecast using a stream-stream outer join of forecasts and hourly readings.

Unlike the live monitor, which updates rows indefinitely, this job writes each row once, as audit trails and downstream
consumers require. The trade-off is a lateness cutoff, after which Spark evicts both sides, so state stays bounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazecast.functions.values import is_within_bounds, nans_as_nulls
from hazecast.monitoring.accuracy import OUTCOME_COLUMNS, OUTCOME_SCHEMA
from hazecast.settings import HOUR_KEY
from hazecast.storage.periods import PeriodPartitioning, build_city_filter
from hazecast.storage.table import Table
from hazecast.streaming.feed import MicroBatch, StreamJob

MAX_WAIT_HOURS = 48


def join_forecasts_with_readings(
    forecast_log: DataFrame, hourly_df: DataFrame, patience_hours: int = MAX_WAIT_HOURS
) -> DataFrame:
    """Left join the two streams, emitting a forecast with its valid reading as soon as both arrive, in either order.

    Once the readings' event time is ``patience_hours`` past its hour, an unmatched forecast is emitted as 'no_actual',
    as is one that only arrives after that. Readings are deduplicated to the first valid one per city and hour. Those
    behind the watermark are dropped; Spark reports them in the query progress as ``numRowsDroppedByWatermark``.

    Only the readings have a watermark; it evicts state on both sides because the event time is a join key. Watermarking
    the forecasts too would drop late forecasts and, after a restart, stall reconciliation until both streams advanced.
    """
    forecasts = forecast_log.selectExpr(
        "forecast_id",
        "city_id",
        "model_version",
        "forecast_time",
        *nans_as_nulls(["pm25_predicted"]),
    )
    readings = (
        hourly_df.where(is_within_bounds("pm25"))
        .select(*HOUR_KEY, "pm25")
        .withWatermark("ts", f"{patience_hours} hours")
        .dropDuplicates(list(HOUR_KEY))
        .selectExpr("city_id AS measured_city", "ts", "pm25 AS actual")
    )
    joined_df = forecasts.join(
        readings, expr("city_id = measured_city AND forecast_time = ts"), "left"
    )
    return joined_df.selectExpr(*forecasts.columns, *OUTCOME_COLUMNS)


class ForecastReconciliation(StreamJob):
    """Appends reconciled forecasts to a table. Pending forecasts remain in the stream's checkpointed state."""

    sources = ("forecast_log", "hourly_master")

    def __init__(
        self, spark: SparkSession, path: str, patience_hours: int = MAX_WAIT_HOURS
    ):
        super().__init__(spark)
        self.patience_hours = patience_hours
        self.table = Table(
            spark, path, OUTCOME_SCHEMA, PeriodPartitioning("forecast_time", days=7)
        )

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        return join_forecasts_with_readings(*streams, self.patience_hours)

    def apply(self, batch: MicroBatch) -> None:
        """Append outcomes for new forecast IDs only, so a forecast that is logged again keeps its existing outcome."""
        reconciled_df = batch.pinned()
        existing_df = self.table.read(self.table.periods.of(reconciled_df)).where(
            build_city_filter(reconciled_df)
        )
        batch.append_to(
            self.table,
            reconciled_df.distinct().join(
                existing_df.select("forecast_id"), "forecast_id", "left_anti"
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()
