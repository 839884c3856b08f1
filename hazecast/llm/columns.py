"""Shared operator helpers for preserving input columns and building SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Word separator characters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_column(name: str) -> Column:
    return col(name).cast("string")


def stash_columns(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Rename the caller's columns by position to avoid collisions with intermediate columns, and add ``inputs``."""
    stashed_names = (f"_input{position}" for position in range(len(rows.columns)))
    return rows.select("*", *inputs.values()).toDF(*stashed_names, *inputs)


def drop_stashed_column(df: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Drop the stashed column that an output will replace, so that it is not stored in intermediate results."""
    return df.drop(
        *(
            f"_input{position}"
            for position, column in enumerate(rows.columns)
            if column.lower() == name
        )
    )


def restore_columns(df: DataFrame, rows: DataFrame, *outputs: str) -> DataFrame:
    """Undo :func:`stash_columns` for ``rows``. Each output replaces the column of the same name, or is appended."""
    column_mapping = {
        name.lower() if name.lower() in outputs else f"_input{position}": name
        for position, name in enumerate(rows.columns)
    } | {name: name for name in outputs}
    return df.select(*column_mapping).toDF(*column_mapping.values())


def sql_let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once even if a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
