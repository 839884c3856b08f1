"""Parse the four source feeds into hourly rows, filter them to their ingest windows and merge them."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.functions import clock
from hazecast.functions.values import sql_string_list
from hazecast.operators.frames import aggregate, records_to_df, union_all
from hazecast.operators.sizing import spread, estimate_task_count
from hazecast.settings import (
    HOUR_KEY,
    MEASURES,
    SENSOR_BACKFILL_DAYS,
    WEATHER_ARCHIVE_LAG_DAYS,
)
from hazecast.sources import daily_index, grid, sensors, weather
from hazecast.sources.inputs import read_optional_input

# Feed name -> (raw table, parser, predicate builder for raw rows that may overlap a time window).
FEEDS = {
    "sensor": ("sensor_readings", sensors.hourly_pollutants, sensors.may_cover),
    "daily": ("daily_index_files", daily_index.hourly_from_index, None),
    "grid": ("grid_responses", grid.hourly_grid, grid.may_cover),
    "weather": ("weather_responses", weather.hourly_weather, weather.may_cover),
}

# Feed name -> inclusive (start, end) timestamps. Feeds without an entry are read in full.
Windows = Mapping[str, tuple[datetime, datetime]]


def ingest_windows(run_time: datetime | date | str, lookback_days: int) -> Windows:
    """Return each feed's ingest window for a run at ``run_time`` with the given lookback.

    Sensor lookback is capped at 90 days. The weather window covers full days and ends on the archive's last
    available date. The daily index is a static download and is always read in full.
    """
    run_time = clock.as_utc(run_time)
    last_weather_day = clock.as_utc(
        run_time.date() - timedelta(days=WEATHER_ARCHIVE_LAG_DAYS)
    )
    return {
        "sensor": (
            run_time - timedelta(days=min(lookback_days, SENSOR_BACKFILL_DAYS)),
            run_time,
        ),
        "grid": (run_time - timedelta(days=lookback_days), run_time),
        "weather": (
            last_weather_day - timedelta(days=lookback_days),
            last_weather_day + timedelta(days=1, microseconds=-1),
        ),
    }


@dataclass(frozen=True)
class HourlyFeeds:
    """The union of the feeds' hourly rows in the master schema, with the feed name in ``source``.

    ``tasks`` is the estimated number of tasks needed to merge them.
    """

    rows: DataFrame
    tasks: int = 0

    @classmethod
    def of(
        cls, spark: SparkSession, feed_dfs: Mapping[str, DataFrame]
    ) -> "HourlyFeeds":
        """Build from any subset of the feeds, keyed by name, each with one row per city and hour."""
        empty_df = records_to_df(spark, [], f"{schemas.HOURLY_SCHEMA}, source string")
        return cls(
            union_all(
                [
                    empty_df,
                    *(
                        df.selectExpr("*", f"'{name}' AS source")
                        for name, df in feed_dfs.items()
                    ),
                ]
            )
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        feed_names: Collection[str] = tuple(FEEDS),
        windows: Windows | None = None,
    ) -> "HourlyFeeds":
        """Read and parse the given feeds, skipping missing tables and pre-filtering raw rows by ingest window."""
        feed_dfs = {}
        windows = windows or {}
        num_tasks = 0
        for name in feed_names:
            table, parse, may_overlap = FEEDS[name]
            if (raw := read_optional_input(spark, data_dir, table)) is not None:
                feed_dfs[name] = parse(
                    raw.where(may_overlap(*windows[name])) if name in windows else raw
                )
                num_tasks += (
                    daily_index.tasks_by_days(raw)
                    if name == "daily"
                    else estimate_task_count(raw)
                )
        return replace(cls.of(spark, feed_dfs), tasks=num_tasks).within(windows)

    def within(self, windows: Windows) -> "HourlyFeeds":
        """Filter each feed to its ingest window."""
        df = self.rows
        for name, (start, end) in windows.items():
            df = df.where(
                f"source != '{name}' OR ts BETWEEN {clock.instant(start)} AND {clock.instant(end)}"
            )
        return replace(self, rows=df)

    def merged(self) -> DataFrame:
        """Merge the feeds into one row per city and hour. ``pm25_source`` records which feed supplied PM2.5.

        A single aggregation over the union replaces three outer joins. Each feed already has one row per key, so
        map-side aggregation would only waste memory; large feeds are repartitioned first to avoid it.
        """
        other_measures = [name for name in MEASURES if name != "pm25"]
        return aggregate(
            spread(self.rows, HOUR_KEY, self.tasks),
            HOUR_KEY,
            *(
                f"max(pm25) FILTER (WHERE source = '{name}') AS {name}_pm25"
                for name in ("sensor", "daily")
            ),
            *(f"max({name}) AS {name}" for name in other_measures),
        ).selectExpr(
            *HOUR_KEY,
            "coalesce(sensor_pm25, daily_pm25) AS pm25",
            *other_measures,
            """CASE WHEN sensor_pm25 IS NOT NULL THEN 'sensor'
                    WHEN daily_pm25 IS NOT NULL THEN 'daily' END AS pm25_source""",
        )

    def coverage(self, cities: DataFrame) -> DataFrame:
        """Report availability, hour count, all-null hour count and time range for every city and feed."""
        feed_stats = aggregate(
            self.rows,
            ["city_id", "source"],
            "count(*) AS hour_count",
            f"count_if(coalesce({', '.join(MEASURES)}) IS NULL) AS empty_hours",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
        expected = cities.selectExpr(
            "city_id", f"explode(array({sql_string_list(FEEDS)})) AS source"
        )
        return expected.join(feed_stats, ["city_id", "source"], "left").selectExpr(
            "city_id",
            "source",
            "coalesce(hour_count, 0) AS hour_count",
            "coalesce(empty_hours, 0) AS empty_hours",
            "first_ts",
            "last_ts",
            "hour_count IS NOT NULL AS available",
        )


def add_missing_measures(df: DataFrame) -> DataFrame:
    """Add any measure columns missing from ``df`` as nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        "*",
        *(
            f"double(NULL) AS {name}"
            for name in MEASURES
            if name not in existing_columns
        ),
    )
