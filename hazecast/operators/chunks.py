"""Skew-resistant window functions for time series of any length.

``PARTITION BY city_id`` sends a city's entire history to one task. This module splits each series into
bounded chunks and replicates the neighbouring rows that each chunk's windows need. Windows run per chunk
and the overlap rows are then dropped, giving the same result as a single window over the whole series::

    chunks = split_by_rows(hours, before=72)
    lagged = chunks.add(earlier=f"lag(pm25, 72) {chunks.over()}").own_rows()
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions import clock
from hazecast.operators.frames import aggregate, lookup_join
from hazecast.operators.sizing import spread

CHUNK_ROWS = 8192
CHUNK_HOURS = 4096
BLOCK_HOURS = 256


@dataclass(frozen=True)
class Chunks:
    """A DataFrame with a ``_chunk`` column, including overlap rows, and its window specification."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    is_own: str

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for a per-chunk window. All such windows share one shuffle and one sort."""
        return f"OVER (PARTITION BY {', '.join(self.keys)}, _chunk ORDER BY {self.order} {frame})"

    def add(self, **expressions: str) -> "Chunks":
        """Add or replace columns. Expressions are resolved against the columns as they were before this call."""
        return replace(
            self,
            rows=self.rows.withColumns(
                {name: F.expr(expr) for name, expr in expressions.items()}
            ),
        )

    def own_rows(self) -> DataFrame:
        """Drop the overlap rows, returning each input row exactly once."""
        return self.rows.where(self.is_own)


def split_by_rows(
    rows: DataFrame,
    before: int = 0,
    after: int = 0,
    keys: Sequence[str] = ("city_id",),
    totals: Mapping[str, tuple[str, str]] | None = None,
    step_hours: int = 1,
    counted: str | None = None,
) -> Chunks:
    """Chunk series for windows of ``before`` preceding and ``after`` following rows, regardless of time gaps.

    Each series must have at most one row per ``step_hours`` hours of ``ts``. Rows are counted per time block,
    and the cumulative counts determine which chunks need each block, so only the counts are sorted per
    series. Adds ``_position`` (0-based, in ``ts`` order) and ``_series_rows``.

    ``totals`` adds series-level aggregates at no extra cost, given as ``{name: (function, expression)}``.
    Each function must be able to merge its own partial results, like ``max``, ``sum`` or ``bit_and``.

    If the ``counted`` predicate is given, only matching rows advance the position and count toward the window size.
    Other rows are replicated to every chunk whose range spans them.
    """
    weight = f"if({counted}, 1L, 0L)" if counted else "1L"
    totals = {"_series_rows": ("sum", weight), **(totals or {})}
    series_window = f"PARTITION BY {', '.join(keys)} ORDER BY _block"
    unbounded_window = f"OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    bucketed_df = rows.selectExpr(
        "*", f"{clock.time_bucket('ts', BLOCK_HOURS * step_hours)} AS _block"
    )
    block_stats_df = aggregate(
        bucketed_df,
        [*keys, "_block"],
        f"sum({weight}) AS _block_rows",
        *(
            f"{function}({expression}) AS {name}"
            for name, (function, expression) in totals.items()
        ),
    ).selectExpr(
        *keys,
        "_block",
        f"sum(_block_rows) OVER ({series_window}) - _block_rows AS _block_first",
        f"sum(_block_rows) OVER ({series_window}) - 1 AS _block_last",
        *(
            f"{function}({name}) {unbounded_window} AS {name}"
            for name, (function, _) in totals.items()
        ),
    )
    first_chunk = f"greatest(_block_first - {after}, 0) DIV {CHUNK_ROWS}"
    last_chunk = f"least(_block_last + {before}, _series_rows - 1) DIV {CHUNK_ROWS}"
    replicated_df = lookup_join(
        bucketed_df, block_stats_df, [*keys, "_block"], "left"
    ).selectExpr(
        "* EXCEPT (_block, _block_last)",
        f"explode(sequence({first_chunk}, {last_chunk})) AS _chunk",
    )
    chunks = Chunks(
        spread(replicated_df, [*keys, "_chunk"]),
        tuple(keys),
        "ts",
        f"_position DIV {CHUNK_ROWS} = _chunk",
    )
    running_window = chunks.over("ROWS UNBOUNDED PRECEDING")
    row_number_expr = f"sum({weight})" if counted else "row_number()"
    return chunks.add(
        _position=f"min(_block_first) {running_window} + {row_number_expr} {running_window} - 1"
    )


def time_chunk(ts: str) -> str:
    """Return SQL for the :func:`split_by_time` chunk that a timestamp belongs to."""
    return clock.time_bucket(ts, CHUNK_HOURS)


def time_chunk_start(chunk: str) -> str:
    return f"timestamp_seconds({chunk} * {CHUNK_HOURS * clock.HOUR_SECONDS})"


def split_by_time(
    rows: DataFrame, before: int = 0, after: int = 0, keys: Sequence[str] = ("city_id",)
) -> Chunks:
    """Chunk series for ``RANGE`` windows covering ``before`` hours preceding and ``after`` hours following ``ts``.

    Windows are ordered by ``_second``, the Unix time in seconds; see :func:`hours_between`.
    """
    first_chunk = time_chunk(clock.plus_hours("ts", -after))
    last_chunk = time_chunk(clock.plus_hours("ts", before))
    replicated_df = rows.selectExpr(
        "*",
        "unix_seconds(ts) AS _second",
        f"explode(sequence({first_chunk}, {last_chunk})) AS _chunk",
    )
    return Chunks(replicated_df, tuple(keys), "_second", f"{time_chunk('ts')} = _chunk")


def hours_between(start: float, end: float) -> str:
    """Return an inclusive window frame from ``start`` to ``end`` hours after the current row; negative is earlier."""
    bounds = (round(hours * clock.HOUR_SECONDS) for hours in (start, end))
    lower, upper = (
        f"{abs(seconds)} {'PRECEDING' if seconds < 0 else 'FOLLOWING'}"
        for seconds in bounds
    )
    return f"RANGE BETWEEN {lower} AND {upper}"


def preceding_hours_frame(hours: int) -> str:
    """Return a window frame from ``hours`` hours earlier (inclusive) to the current row (exclusive)."""
    return f"RANGE BETWEEN {hours * clock.HOUR_SECONDS} PRECEDING AND 1 PRECEDING"


def preceding_rows_frame(count: int) -> str:
    """Return a window frame covering the ``count`` rows before the current row."""
    return f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING"
