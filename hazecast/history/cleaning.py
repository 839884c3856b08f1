"""Data cleaning: nullify out-of-bounds values, drop hours without PM2.5 and forward-fill short weather gaps."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.functions.values import is_within_bounds, null_mask, out_of_bounds_as_null
from hazecast.history.master import normalize_measures, usable_hours
from hazecast.operators.chunks import (
    Chunks,
    hours_between,
    split_by_rows,
    split_by_time,
    time_chunk,
)
from hazecast.operators.frames import aggregate, lookup_join, alias_expressions
from hazecast.settings import HOUR_KEY, MEASURES, WEATHER_FILL_LIMIT, WEATHER_MEASURES


def nullify_out_of_bounds(master: DataFrame) -> DataFrame:
    """Replace NaN and values outside their physical bounds with null, keeping all rows."""
    return master.selectExpr(
        *HOUR_KEY, *(f"{out_of_bounds_as_null(name)} AS {name}" for name in MEASURES)
    )


def chunk_history(df: DataFrame, lookback: int, lookahead: int = 0) -> Chunks:
    """Split an hourly table into row-based chunks. ``_empty_measures`` is a bitmask of the city's all-null measures."""
    return split_by_rows(
        df,
        lookback,
        lookahead,
        totals={"_empty_measures": ("bit_and", null_mask(MEASURES))},
    )


def clean_chunks(
    master: DataFrame,
    lookback: int = 0,
    lookahead: int = 0,
    fill_limit: int = WEATHER_FILL_LIMIT,
) -> Chunks:
    """Return the cleaned history as chunks, so PM2.5 window functions can reuse the forward fill's shuffle."""
    return _forward_fill_weather(
        chunk_history(
            nullify_out_of_bounds(usable_hours(master)),
            max(lookback, fill_limit),
            lookahead,
        ),
        fill_limit,
    )


def clean_chunks_with_raw_windows(
    master: DataFrame,
    lookback: int,
    lookahead: int,
    build_raw_exprs: Callable[[Chunks], Mapping[str, str]],
) -> Chunks:
    """Like :func:`clean_chunks`, but add window columns computed over raw PM2.5, including out-of-bounds readings.

    ``build_raw_exprs`` returns the column expressions, given chunks that are ordered by epoch second and include
    the preceding ``lookback`` hours.
    """
    is_valid = is_within_bounds("pm25")
    other_exprs = (f"{out_of_bounds_as_null(name)} AS {name}" for name in MEASURES[1:])
    readings = (
        normalize_measures(master)
        .where("pm25 IS NOT NULL")
        .selectExpr(*HOUR_KEY, "pm25", *other_exprs)
    )
    totals = {
        "_empty_measures": ("bit_and", f"if({is_valid}, {null_mask(MEASURES)}, NULL)")
    }
    chunks = split_by_rows(
        readings,
        max(lookback, WEATHER_FILL_LIMIT),
        lookahead,
        totals=totals,
        counted=is_valid,
    )
    time_ordered = replace(chunks.add(_second="unix_seconds(ts)"), order="_second")
    return _forward_fill_weather(
        replace(
            chunks,
            rows=time_ordered.add(**build_raw_exprs(time_ordered)).rows.where(is_valid),
        ),
        WEATHER_FILL_LIMIT,
    )


def _forward_fill_weather(chunks: Chunks, fill_limit: int) -> Chunks:
    return chunks.add(
        **{
            name: _forward_fill_expression(name, chunks, fill_limit)
            for name in WEATHER_MEASURES
        }
    )


def with_cleaned_values(
    master: DataFrame, fill_limit: int = WEATHER_FILL_LIMIT
) -> DataFrame:
    """Return every stored row with a ``kept`` flag and, for kept rows, a ``cleaned`` struct of its measures.

    Rows that cleaning would drop are partitioned separately, so they share the shuffle without affecting the fill.
    """
    flagged = normalize_measures(
        master, f"coalesce({is_within_bounds('pm25')}, false) AS kept"
    )
    chunks = split_by_rows(flagged, fill_limit, keys=("city_id", "kept"))
    cleaned_exprs = {name: out_of_bounds_as_null(name) for name in MEASURES}
    cleaned_exprs |= {
        name: _forward_fill_expression(cleaned_exprs[name], chunks, fill_limit)
        for name in WEATHER_MEASURES
    }
    annotated = chunks.add(
        cleaned=f"if(kept, struct({', '.join(alias_expressions(cleaned_exprs))}), NULL)"
    ).own_rows()
    return annotated.select(*flagged.columns, "cleaned")


def _forward_fill_expression(value: str, chunks: Chunks, fill_limit: int) -> str:
    lag_exprs = (
        f"lag({value}, {offset}) {chunks.over()}" for offset in range(1, fill_limit + 1)
    )
    return f"coalesce({', '.join([value, *lag_exprs])})"


def clean(master: DataFrame, fill_limit: int = WEATHER_FILL_LIMIT) -> DataFrame:
    """Return the cleaned history.

    Missing weather values are forward-filled from the preceding ``fill_limit`` valid rows. The limit is in rows,
    not hours, and long gaps are partially filled. See :func:`fill_short_gaps` for a strict limit on gap length.
    """
    return (
        clean_chunks(master, fill_limit=fill_limit)
        .own_rows()
        .selectExpr(*HOUR_KEY, *MEASURES)
    )


def fill_short_gaps(
    master: DataFrame, limit_hours: int = WEATHER_FILL_LIMIT
) -> DataFrame:
    """Return the weather for every stored hour, forward-filling only gaps of at most ``limit_hours`` hours.

    A gap ends before the next non-null value or at the city's last hour. Hours with no row count toward its length.
    ``filled_cells`` is the number of values filled in each row.
    """
    weather = nullify_out_of_bounds(master).selectExpr(*HOUR_KEY, *WEATHER_MEASURES)
    last_hours = aggregate(
        master, ["city_id", f"{time_chunk('ts')} AS _chunk"], "max(ts) AS ts"
    ).selectExpr(
        "city_id",
        "_chunk",
        "unix_seconds(max(ts) OVER (PARTITION BY city_id)) AS last_second",
    )
    chunks = split_by_time(weather, limit_hours, limit_hours)
    preceding_window = chunks.over("ROWS UNBOUNDED PRECEDING")
    following_window = chunks.over(hours_between(1, limit_hours))
    boundary_exprs, fill_exprs = {}, {}
    for name in WEATHER_MEASURES:
        reported_at = f"if({name} IS NULL, NULL, _second)"
        boundary_exprs[f"{name}_before"] = f"last({name}, true) {preceding_window}"
        boundary_exprs[f"{name}_since"] = f"max({reported_at}) {preceding_window}"
        boundary_exprs[f"{name}_until"] = (
            f"min({reported_at}) {following_window} - {clock.HOUR_SECONDS}"
        )
        is_short_gap = f"coalesce({name}_until, last_second) - {name}_since <= {limit_hours * clock.HOUR_SECONDS}"
        fill_exprs[name] = f"coalesce({name}, if({is_short_gap}, {name}_before, NULL))"
    filled_count = " + ".join(
        f"int({name} IS NULL AND {expr} IS NOT NULL)"
        for name, expr in fill_exprs.items()
    )
    joined = lookup_join(
        chunks.add(**boundary_exprs).own_rows(),
        last_hours,
        ["city_id", "_chunk"],
        "left",
    )
    return joined.selectExpr(
        *HOUR_KEY, *alias_expressions(fill_exprs), f"{filled_count} AS filled_cells"
    )
