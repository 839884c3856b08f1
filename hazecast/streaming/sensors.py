"""Aggregate tables updated incrementally from the stream of raw sensor records."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.functions.values import is_within_bounds
from hazecast.history.quality import missing_hours_alert
from hazecast.operators.calendar import fill_missing_dates
from hazecast.operators.frames import aggregate
from hazecast.sources.sensors import flatten_records, get_valid_readings
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.table import MergeSpec, Table
from hazecast.streaming.feed import MicroBatch, StreamJob


class SensorSummary(StreamJob):
    """Base class for tables of mergeable aggregates, which do not depend on arrival order or batch boundaries."""

    source = "sensor_readings"
    schema: str
    periods: PeriodPartitioning
    key: tuple[str, ...]
    combiners: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.table = Table(spark, path, self.schema, self.periods)

    @abstractmethod
    def summarise(self, records: DataFrame) -> DataFrame:
        """Convert each record to a single-record partial aggregate."""

    def apply(self, batch: MicroBatch) -> None:
        batch.upsert_into(
            self.table, self.summarise(batch.rows), MergeSpec(self.key, self.combiners)
        )


class HourlyMeans(SensorSummary):
    """Maintains the count and mean of the readings per city, hour and pollutant."""

    schema = "city_id bigint, ts timestamp, pollutant string, reading_count bigint, value_sum double"
    periods = PeriodPartitioning("ts", days=7)
    key = ("city_id", "ts", "pollutant")
    combiners = ("sum(reading_count) AS reading_count", "sum(value_sum) AS value_sum")

    def summarise(self, records: DataFrame) -> DataFrame:
        return get_valid_readings(records).selectExpr(
            "city_id",
            f"{clock.hour_start('ts')} AS ts",
            "pollutant",
            "1L AS reading_count",
            "value AS value_sum",
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "* EXCEPT (value_sum)", "value_sum / reading_count AS mean_value"
        )


class CurrentReadings(SensorSummary):
    """Maintains the latest version of each reading, its delivery count, and whether its value ever changed."""

    schema = """
        city_id bigint, sensor_id bigint, pollutant string, ts timestamp, value double, pulled_at timestamp,
        deliveries bigint, lowest double, highest double"""
    periods = PeriodPartitioning("ts", days=7)
    key = ("city_id", "sensor_id", "pollutant", "ts")
    combiners = (
        "max(struct(pulled_at, value)).value AS value",
        "max(pulled_at) AS pulled_at",
        "sum(deliveries) AS deliveries",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )

    def summarise(self, records: DataFrame) -> DataFrame:
        return get_valid_readings(records).selectExpr(
            "*", "1L AS deliveries", "value AS lowest", "value AS highest"
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "* EXCEPT (lowest, highest)", "lowest < highest AS corrected"
        )


class DailyCoverage(SensorSummary):
    """Maintains a daily bitmask of the hours in which each PM2.5 sensor reported an in-range value."""

    schema = "city_id bigint, sensor_id bigint, utc_date date, hour_bits int"
    periods = PeriodPartitioning("utc_date", days=28, is_date=True)
    key = ("city_id", "sensor_id", "utc_date")
    combiners = ("bit_or(hour_bits) AS hour_bits",)

    def summarise(self, records: DataFrame) -> DataFrame:
        timestamped_readings = flatten_records(records, "pm25").where("ts IS NOT NULL")
        return timestamped_readings.selectExpr(
            "*",
            f"{clock.utc_date('ts')} AS utc_date",
            f"if({is_within_bounds('pm25', 'value')}, shiftleft(1, {clock.hour_of_day('ts')}), 0) AS hour_bits",
        )

    def read(self) -> DataFrame:
        """Return daily coverage and alerts from each sensor's first date through its last, including days with no data."""
        daily_df = fill_missing_dates(self.table.read(), ["city_id", "sensor_id"])
        return daily_df.selectExpr(
            *self.key, "coalesce(bit_count(hour_bits), 0) AS valid_hours"
        ).selectExpr("*", *missing_hours_alert("valid_hours"))


def aggregate_closed_hourly_means(
    records: DataFrame, watermark_delay: str = "6 hours"
) -> DataFrame:
    """Compute hourly means of a record stream for append-only sinks, which do not support updates.

    Each hour is emitted once, when event time has advanced ``watermark_delay`` past it. Records that arrive later are
    dropped; :class:`HourlyMeans` keeps all late data.
    """
    return aggregate(
        get_valid_readings(records).withWatermark("ts", watermark_delay),
        ["city_id", "window(ts, '1 hour')", "pollutant"],
        "count(*) AS reading_count",
        "avg(value) AS mean_value",
    ).selectExpr(
        "city_id", "window.start AS ts", "pollutant", "reading_count", "mean_value"
    )
