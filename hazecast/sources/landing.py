"""Read landing zone files into the raw table schemas.

Files are partitioned by ``city_id=<number>``. A file's ID is a hash of its path, and its modification
time is used as the download timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast import schemas
from hazecast.storage import files

_FILE_ID = "xxhash64(_metadata.file_path)"
_PULLED_AT = "_metadata.file_modification_time AS pulled_at"
_RESPONSE_COLUMNS = (
    f"{_FILE_ID} AS response_id",
    "bigint(city_id) AS city_id",
    _PULLED_AT,
)


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw sensor feed JSON pages, partitioned by ``city_id=…/station_id=…/sensor_id=…``."""
    time_type = "struct<utc: string, local: string>"
    record_fields = f"period: struct<datetimeFrom: {time_type}, datetimeTo: {time_type}>, value: double, parameter: struct<name: string>"
    pages = _read_json_documents(
        spark, folder, f"meta struct<page: int>, results array<struct<{record_fields}>>"
    )
    return pages.selectExpr("*", _PULLED_AT, "inline(results)").selectExpr(
        *(
            f"bigint({name}) AS {name}"
            for name in ("city_id", "station_id", "sensor_id")
        ),
        "pulled_at",
        "coalesce(meta.page, 1) AS page",
        "struct(period.datetimeFrom AS datetime_from, period.datetimeTo AS datetime_to) AS period",
        "value",
        "parameter",
        "string(NULL) AS param_name",
    )


def weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read weather archive JSON responses, which contain hourly arrays and their units."""
    schema = f"hourly {_get_column_type('weather_responses', 'hourly')}, hourly_units struct<wind_speed_10m: string>"
    return _read_json_documents(spark, folder, schema).selectExpr(
        *_RESPONSE_COLUMNS, "hourly_units.wind_speed_10m AS wind_unit", "hourly"
    )


def grid_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read gridded model JSON responses, whose entries are in the ``list`` field."""
    responses = _read_json_documents(
        spark, folder, f"list {_get_column_type('grid_responses', 'entries')}"
    )
    return responses.selectExpr(*_RESPONSE_COLUMNS, "list AS entries")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Read station catalogue JSON pages, exploding the stations in ``results`` into rows."""
    station_fields = ", ".join(
        f"{name}: {_get_column_type('stations', name)}"
        for name in ("name", "coordinates", "sensors")
    )
    pages = _read_json_documents(
        spark, folder, f"results array<struct<id: bigint, {station_fields}>>"
    )
    return (
        pages.selectExpr("inline(results)")
        .withColumnRenamed("id", "station_id")
        .where("station_id IS NOT NULL")
    )


def daily_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily index CSV files as one row per file, because each file has its own header."""
    files.require_path(spark, folder, "landing folder")
    raw_files = spark.read.text(folder, wholetext=True)
    return raw_files.selectExpr(
        f"{_FILE_ID} AS file_id", "bigint(city_id) AS city_id", "value AS content"
    )


READERS = {
    reader.__name__: reader
    for reader in (
        sensor_readings,
        weather_responses,
        grid_responses,
        stations,
        daily_index_files,
    )
}


def _get_column_type(table: str, column: str) -> str:
    return StructType.fromDDL(schemas.TABLES[table])[column].dataType.simpleString()


def _read_json_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    files.require_path(spark, folder, "landing folder")
    return spark.read.schema(schema).json(folder, multiLine=True, mode="FAILFAST")
