"""Maximal runs of consecutive nulls in chunked series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.operators.chunks import Chunks
from hazecast.operators.frames import aggregate, unpivot_sql


def find_null_runs(chunks: Chunks, columns: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive nulls in each column, with the column name in ``measure``.

    ``chunks`` must come from ``split_by_rows``. The result has ``first_ts``, ``last_ts``, ``row_count``, and the flags
    ``at_start`` and ``at_end`` for runs that include the series' first or last row. Runs are detected per chunk.
    Only those that touch a chunk boundary (at most two per chunk and column) are shuffled together for merging.
    """
    keys = list(chunks.keys)
    on_boundary = (
        f"lag(true, 1) {chunks.over()} IS NULL OR lead(true, 1) {chunks.over()} IS NULL"
    )
    with_counts = chunks.own_rows().selectExpr(
        "*",
        f"{on_boundary} AS on_edge",
        *(
            f"count({name}) {chunks.over('ROWS UNBOUNDED PRECEDING')} AS _seen_{name}"
            for name in columns
        ),
    )
    unpivoted = with_counts.selectExpr(
        "*",
        unpivot_sql(
            "measure",
            {
                name: {"is_null": f"{name} IS NULL", "seen": f"_seen_{name}"}
                for name in columns
            },
        ),
    )
    chunk_runs = aggregate(
        unpivoted.where("is_null"),
        [*keys, "_chunk", "measure", "seen"],
        "if(bool_or(on_edge), -1, _chunk) AS meeting",
        "min(_position) AS first_position",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "count(*) AS row_count",
        "bool_or(_position = _series_rows - 1) AS at_end",
    )
    running_count = f"sum(row_count) OVER (PARTITION BY {', '.join(keys)}, measure, meeting ORDER BY first_position)"
    return aggregate(
        chunk_runs.selectExpr(
            "*", f"first_position + row_count - {running_count} AS run"
        ),
        [*keys, "measure", "meeting", "run"],
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "sum(row_count) AS row_count",
        "min(first_position) = 0 AS at_start",
        "bool_or(at_end) AS at_end",
    ).drop("meeting", "run")
