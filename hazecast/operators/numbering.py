"""Consecutive row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from hazecast.operators.frames import aggregate, lookup_join
from hazecast.operators.joins import salted_join
from hazecast.storage.scratch import materialize

# monotonically_increasing_id stores the row offset in this many lower bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_group_row_index(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Add ``row_idx`` (0-based within each group, in the given order) and ``group_rows`` (the group size).

    ``bucket_expr`` splits large groups into small buckets and must be non-decreasing in the sort order.
    Rows are ranked within each bucket, then offset by the row count of the preceding buckets.
    """
    partition_by = ", ".join(keys)
    bucketed_df = rows.selectExpr("*", f"{bucket_expr} AS _bucket")
    offsets_df = aggregate(
        bucketed_df, [*keys, "_bucket"], "count(*) AS _rows"
    ).selectExpr(
        *keys,
        "_bucket",
        f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _bucket) - _rows AS _offset",
        f"sum(_rows) OVER (PARTITION BY {partition_by}) AS group_rows",
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {partition_by}, _bucket ORDER BY {', '.join(order_by)})"
    return lookup_join(bucketed_df, offsets_df, [*keys, "_bucket"], "left").selectExpr(
        "* EXCEPT (_bucket, _offset)", f"_offset + {row_number_expr} - 1 AS row_idx"
    )


def number_all(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a global 0-based ``row_idx`` and also return the row count. ``order_by`` must uniquely identify a row.

    Rows are range-partitioned and materialized with their offset in the partition, which pins the sampled
    range bounds. Only one count per partition is collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id"), "numbered"
    )
    partition_id = f"int(shiftright(_id, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(
        aggregate(materialized_df, [partition_id], "count(*)").collect()
    )
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_idx = (
        f"array({offsets_sql})[{partition_id}] + (_id & {(1 << _ROW_OFFSET_BITS) - 1}L)"
    )
    return (
        materialized_df.selectExpr("* EXCEPT (_id)", f"{row_idx} AS row_idx"),
        offsets[-1],
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, a 1-based row number per group. Unlike :func:`with_group_row_index`, needs no bucket expression."""
    indexed_df, _ = number_all(rows, [*keys, *order_by])
    offsets_df = aggregate(indexed_df, keys, "min(row_idx) AS _first")
    return salted_join(indexed_df, offsets_df, keys, "row_idx", "left").selectExpr(
        *rows.columns, "int(row_idx - _first + 1) AS place"
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with ``input_col`` from the group's previous row, like ``lag`` but for groups of any size."""
    indexed_df, _ = number_all(rows, [*keys, *order_by])
    lagged_df = indexed_df.selectExpr(
        *keys, "row_idx + 1 AS row_idx", f"{input_col} AS {output_col}"
    )
    return indexed_df.join(
        lagged_df.hint("merge"), [*keys, "row_idx"], "left"
    ).selectExpr(*rows.columns, output_col)
