"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.storage import files
from hazecast.storage.table import read_table

log = logging.getLogger(__name__)


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def existing_input_path(
    spark: SparkSession, data_dir: str, table_name: str
) -> str | None:
    path = input_path(data_dir, table_name)
    return path if files.exists(spark, path) else None


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return read_table(
        spark,
        input_path(data_dir, table_name),
        schemas.TABLES[table_name],
        f"table {table_name}",
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_optional_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Like :func:`read_input`, but log a warning and return ``None`` if the table is missing."""
    if existing_input_path(spark, data_dir, table_name):
        return read_input(spark, data_dir, table_name)
    log.warning("going on without %s: it is not in %s", table_name, data_dir)
    return None
