"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast import schemas
from hazecast.jobs.train import run_training
from hazecast.models.trees import TreeSettings
from hazecast.operators.frames import records_to_df
from hazecast.plans import sql
from hazecast.tracking.aliases import CHAMPION
from hazecast.tracking.registry import Registry

NAN = math.nan
START = datetime(2025, 2, 1, tzinfo=UTC)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``."""
    return START + timedelta(hours=offset)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Missing fields are null."""
    return records_to_df(spark, list(records), schemas.TABLES[name])


def write_records(path: Path, name: str, records: Iterable[Mapping]) -> str:
    """Write records as one Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)
    return str(path)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, records in tables.items():
        write_records(folder / f"{name}.parquet", name, records)
    return str(folder)


def register_small_champion(registry: Registry, features_path: str) -> None:
    """Train a small, fast model and register it under the champion alias."""
    training = run_training(
        features_path,
        registry,
        TreeSettings(2, learning_rate=0.5),
        cross_validate=False,
    )
    registry.set_alias(CHAMPION, training.version)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    df = df.select(*columns) if columns else df
    rows = [tuple(record.values()) for record in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in schemas.TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floating-point values may differ by ``tolerance``. NaN and null are treated as distinct.
    """
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    key_columns = [
        field.name
        for field in expected.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    actual, expected = (
        arrow_table.sort_by(
            [(name, "ascending") for name in key_columns + float_columns]
        )
        for arrow_table in (actual, expected)
    )
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if name in float_columns:
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = actual_col.equals(expected_col) or [
                a == b for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
            ]
        if not np.all(matches):
            mismatch_idx = int(np.argmin(matches))
            key = actual.select(key_columns).slice(mismatch_idx, 1).to_pylist()
            raise AssertionError(
                f"{name} is {actual_col[mismatch_idx]} instead of {expected_col[mismatch_idx]} at {key}"
            )


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(sql.render_statement(name)).df()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
