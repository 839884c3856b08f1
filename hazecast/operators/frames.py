"""Helpers for reshaping DataFrames with SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to a list of aliased select expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aggregate(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(aggregates)``, with both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def unpivot_sql(label: str, columns_by_label: Mapping[str, Mapping[str, str]]) -> str:
    """Return a SQL generator expression that unpivots several columns at once, producing one row per label."""
    structs = (
        f"struct('{name}' AS {label}, {', '.join(alias_expressions(columns))})"
        for name, columns in columns_by_label.items()
    )
    return f"inline(array({', '.join(structs)}))"


def evaluate_once_sql(**expressions: str) -> str:
    """Wrap the given columns in a single-row SQL generator expression to block predicate pushdown.

    Spark pushes a filter on a projected column below the projection and then evaluates its expression
    twice. Filters stay above a generator, so expensive parsing runs only once per row.
    """
    return f"inline(array(struct({', '.join(alias_expressions(expressions))})))"


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that lets Spark broadcast ``lookup_df`` if it is small, but never ``fact_df``.

    Spark estimates an aggregate to be as large as its input, so it may broadcast the fact rows instead
    and process them all in the aggregate's single task. Using a left join prevents this.
    """
    if how == "left":
        return fact_df.join(lookup_df, list(keys), "left")
    joined_df = fact_df.join(
        lookup_df.selectExpr("*", "true AS _found"), list(keys), "left"
    )
    return (
        joined_df.selectExpr("* EXCEPT (_found)", evaluate_once_sql(_kept="_found"))
        .where("_kept")
        .drop("_kept")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run summary. Uses Arrow, so no Python worker is needed."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
