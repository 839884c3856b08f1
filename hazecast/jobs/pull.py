"""Jobs that archive sensor pages from the landing folder and extract readings by sensor and time range."""

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import clock
from hazecast.operators.frames import aggregate, evaluate_once_sql
from hazecast.operators.joins import salted_join
from hazecast.sources.page_archive import (
    FORMAT,
    read_pages_for_sensors,
    register_page_archive,
)
from hazecast.sources.sensor_pages import PAGE_SCHEMA
from hazecast.sources.sensors import flatten_records, parse_record_time
from hazecast.storage import files
from hazecast.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of sensor IDs to collect to the driver for filter pushdown.
MAX_PUSHDOWN_SENSORS = 10_000

_MAX_LOGGED_FAILURES = 20


@dataclass(frozen=True)
class PullResult:
    """Result of a sensor pull: the ``readings``, their row count and one row per sensor with unreadable pages."""

    readings: DataFrame
    records: int
    failures: DataFrame


def run_page_archiving(
    spark: SparkSession, landing_folder: str, archive_folder: str
) -> None:
    """Archive every page in the landing folder unchanged, keyed by sensor and time range. The job is idempotent."""
    files.require_path(spark, landing_folder, "landing folder")
    register_page_archive(spark)
    epoch_seconds = f"transform(page.results.period.datetime_from.utc, utc -> unix_seconds({parse_record_time('utc')}))"
    pages = (
        spark.read.text(landing_folder, recursiveFileLookup=True)
        .where("trim(value) != ''")
        .selectExpr(
            "value",
            evaluate_once_sql(
                page=f"from_json(value, '{PAGE_SCHEMA}', map('mode', 'FAILFAST'))"
            ),
        )
        .selectExpr(
            "value AS content",
            "page.sensor_id",
            evaluate_once_sql(seconds=epoch_seconds),
        )
        .selectExpr(
            "sensor_id",
            "array_min(seconds) AS first_second",
            "array_max(seconds) AS last_second",
            "content",
        )
    )
    pages.write.format(FORMAT).mode("append").save(
        files.qualify_path(spark, archive_folder)
    )


def run_sensor_pull(
    archive_folder: str,
    selection: DataFrame,
    start: datetime,
    end: datetime,
    pushdown_limit: int = MAX_PUSHDOWN_SENSORS,
) -> PullResult:
    """Join ``selection`` on ``sensor_id`` to the non-null archived readings from ``start`` to ``end``, inclusive.

    Adds ``ts``, ``value`` and ``pulled_at``; duplicate records are preserved. Only pages that may contain matching
    records are read, each once even if several rows select its sensor. Unreadable or malformed pages are reported
    as failures, and the remaining pages are still processed.
    """
    start = clock.as_utc(start)
    end = clock.as_utc(end)
    overlaps = f"last_second >= {math.floor(start.timestamp())}L AND first_second <= {math.floor(end.timestamp())}L"
    pages = _read_archived_pages(archive_folder, selection, overlaps, pushdown_limit)
    page_expr = f"from_json(content, '{PAGE_SCHEMA}, _corrupt_record string')"
    is_malformed = "page._corrupt_record IS NOT NULL OR page.results IS NULL"
    records = (
        pages.selectExpr(
            "sensor_id", "path", "problem", evaluate_once_sql(page=page_expr)
        )
        .selectExpr(
            "* EXCEPT (problem)",
            f"coalesce(problem, if({is_malformed}, 'not a JSON page', NULL)) AS problem",
        )
        .selectExpr(
            "sensor_id",
            "page.pulled_at",
            "concat(path, ': ', problem) AS problem",
            "inline_outer(if(problem IS NULL, page.results, NULL))",
        )
    )
    reading_filter = f"ts BETWEEN {clock.instant(start)} AND {clock.instant(end)} AND value IS NOT NULL"
    flattened = flatten_records(records).where(
        f"problem IS NOT NULL OR ({reading_filter})"
    )
    extracted = materialize(
        flattened.select("sensor_id", "ts", "value", "pulled_at", "problem"), "pulled"
    )

    failed_pages = extracted.where("problem IS NOT NULL")
    failures = aggregate(
        failed_pages,
        ["sensor_id"],
        "count(*) AS unread_pages",
        "min(problem) AS problem",
    )
    for failure in failures.orderBy("sensor_id").take(_MAX_LOGGED_FAILURES):
        log.warning("sensor %d has %d pages that cannot be read, such as %s", *failure)
    readings = salted_join(
        extracted.where("problem IS NULL"), selection, ["sensor_id"], "ts"
    )
    result = PullResult(
        readings.select(*selection.columns, "ts", "value", "pulled_at"),
        readings.count(),
        failures,
    )
    log.info("pulled %d records from %s through %s", result.records, start, end)
    return result


def _read_archived_pages(
    archive_folder: str, selection: DataFrame, condition: str, pushdown_limit: int
) -> DataFrame:
    spark = selection.sparkSession
    files.require_path(spark, archive_folder, "page archive")
    uri = files.qualify_path(spark, archive_folder)
    sensors = selection.select("sensor_id").dropna().distinct()
    if len(ids := sensors.take(pushdown_limit + 1)) > pushdown_limit:
        return read_pages_for_sensors(sensors, uri, condition)
    register_page_archive(spark)
    id_literals = ", ".join(f"{sensor_id}L" for (sensor_id,) in ids) or "NULL"
    return (
        spark.read.format(FORMAT)
        .load(uri)
        .where(f"sensor_id IN ({id_literals}) AND {condition}")
    )
