"""Reader for sensor feed JSON in the landing zone: one document per page, with records in a ``results`` array."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.storage import files

PAGE_KEY = ("city_id", "sensor_id", "pulled_at", "page")
PAGE_SCHEMA = f"""
    city_id bigint, sensor_id bigint, pulled_at timestamp, page int,
    results array<struct<station_id bigint, {schemas.SENSOR_RECORD_FIELDS}>>"""


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records from all landed pages. Malformed JSON fails the read instead of being silently dropped."""
    files.require_path(spark, folder, "landing folder")
    pages = spark.read.schema(PAGE_SCHEMA).json(
        folder, mode="FAILFAST", recursiveFileLookup=True
    )
    return pages.selectExpr(*PAGE_KEY, "inline(results)")
