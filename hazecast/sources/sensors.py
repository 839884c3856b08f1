"""Parse and aggregate nested sensor feed records, each a reading for one pollutant, sensor and timestamp."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.functions.values import nan_as_null, sql_string_list
from hazecast.operators.frames import aggregate, evaluate_once_sql
from hazecast.operators.joins import salted_join
from hazecast.settings import HOUR_KEY, POLLUTANTS

_POLLUTANT = """lower(CASE WHEN param_name != '' THEN param_name
                           WHEN parameter.name != '' THEN parameter.name ELSE 'unknown' END)"""
_IS_TRACKED = f"pollutant IN ({sql_string_list(POLLUTANTS)})"


def parse_record_time(column: str = "period.datetime_from.utc") -> str:
    """Build SQL to parse an ISO timestamp with optional fractional seconds and time zone. Invalid values become null."""
    return clock.parse_instant(column, clock.SECOND_PATTERN + r"(?:\.\d+)?")


def may_cover(first: datetime, last: datetime) -> str:
    """Build a coarse Parquet pushdown predicate that keeps all records in the hours from ``first`` through ``last``.

    The bounds are padded because a timestamp string starts with its local date, which is within a day of the UTC date.
    """
    start_date = first.date() - timedelta(days=1)
    end_date = last.date() + timedelta(days=2)
    return f"period.datetime_from.utc >= '{start_date}' AND period.datetime_from.utc < '{end_date}'"


def flatten_records(records: DataFrame, pollutant: str | None = None) -> DataFrame:
    """Flatten the nested fields into ``ts``, ``pollutant`` and ``value``, optionally filtering to one pollutant.

    Invalid timestamps and NaN values become null. The pollutant comes from the fetcher's ``param_name`` tag,
    falling back to the name reported by the sensor.
    """
    if pollutant:
        records = records.where(f"{_POLLUTANT} = {sql_string_list([pollutant])}")
    return records.selectExpr(
        "* EXCEPT (period, value, parameter, param_name)",
        evaluate_once_sql(
            ts=parse_record_time(), pollutant=_POLLUTANT, value=nan_as_null("value")
        ),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Flatten all records and add a ``status`` column containing 'ok' or the rejection reason."""
    return flatten_records(records).selectExpr(
        "*",
        f"""CASE WHEN ts IS NULL THEN 'no_time'
                 WHEN value IS NULL THEN 'no_value'
                 WHEN NOT {_IS_TRACKED} THEN 'other_pollutant'
                 ELSE 'ok' END AS status""",
    )


def get_valid_readings(records: DataFrame) -> DataFrame:
    """Return flattened records that have a timestamp, a value and a tracked pollutant. Duplicates are kept."""
    return flatten_records(records).where(
        f"ts IS NOT NULL AND value IS NOT NULL AND {_IS_TRACKED}"
    )


def pollutant_values(records: DataFrame) -> DataFrame:
    """Return ``pollutant`` and ``value`` for every record with a non-null value, regardless of its timestamp."""
    values = records.selectExpr(
        evaluate_once_sql(pollutant=_POLLUTANT, value=nan_as_null("value"))
    )
    return values.where("value IS NOT NULL")


def hourly_pollutants(records: DataFrame) -> DataFrame:
    """Compute the mean of each pollutant per city and hour, across all sensors and pulls."""
    return aggregate(
        get_valid_readings(records),
        ["city_id", f"{clock.hour_start('ts')} AS ts"],
        *(
            f"avg(value) FILTER (WHERE pollutant = '{name}') AS {name}"
            for name in POLLUTANTS
        ),
    )


def hourly_pollutants_nearby(
    records: DataFrame, station_cities: DataFrame
) -> DataFrame:
    """Compute hourly means for each city from its mapped stations, with the count of contributing stations.

    ``station_cities`` maps ``station_id`` to ``city_id``. Records are pre-aggregated per station and hour, so
    only the partial aggregates fan out to multiple cities in the join.
    """
    station_totals = aggregate(
        get_valid_readings(records),
        ["station_id", f"{clock.hour_start('ts')} AS ts"],
        *(
            f"{agg_func}(value) FILTER (WHERE pollutant = '{name}') AS {name}_{agg_func}"
            for name in POLLUTANTS
            for agg_func in ("sum", "count")
        ),
    )
    return aggregate(
        salted_join(
            station_totals,
            station_cities.select("station_id", "city_id"),
            ["station_id"],
            "ts",
        ),
        HOUR_KEY,
        *(
            f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
            for name in POLLUTANTS
        ),
        "count(*) AS station_count",
    )
