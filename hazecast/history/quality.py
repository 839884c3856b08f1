"""Data quality reports on missing and invalid values in the history, and on the effects of cleaning."""

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.functions.values import is_within_bounds, null_mask, out_of_bounds_as_null
from hazecast.history.cleaning import clean, clean_chunks
from hazecast.history.master import normalize_measures
from hazecast.operators.calendar import fill_missing_dates
from hazecast.operators.chunks import time_chunk
from hazecast.operators.frames import aggregate, unpivot_sql
from hazecast.operators.numbering import with_group_row_index
from hazecast.operators.runs import find_null_runs
from hazecast.settings import (
    MEASURES,
    MISSING_SHARE_LIMIT,
    PHYSICAL_BOUNDS,
    WEATHER_MEASURES,
)

LOG_SAMPLE_SIZE = 5


def summarise_cleaning_effects(
    master: DataFrame, cleaned: DataFrame | None = None
) -> DataFrame:
    """Count dropped rows, nullified values, filled values and remaining nulls per city and bounded measure.

    Pass ``cleaned`` to reuse an existing cleaned table.
    """
    is_valid = is_within_bounds("pm25")
    raw_counts = aggregate(
        normalize_measures(master),
        ["city_id"],
        "count(*) AS rows_in",
        f"count_if({is_valid}) AS rows_kept",
        *(
            f"count_if(NOT {is_within_bounds(name)}) AS {name}_blanked"
            for name in PHYSICAL_BOUNDS
        ),
        *(
            f"count_if({is_valid} AND {out_of_bounds_as_null(name)} IS NULL) AS {name}_nulls"
            for name in PHYSICAL_BOUNDS
        ),
    )
    cleaned_counts = aggregate(
        clean(master) if cleaned is None else cleaned,
        ["city_id"],
        *(f"count_if({name} IS NULL) AS {name}_unfilled" for name in WEATHER_MEASURES),
    )

    def build_count_exprs(name: str) -> dict[str, str]:
        remaining_nulls = (
            f"coalesce({name}_unfilled, 0)"
            if name in WEATHER_MEASURES
            else f"{name}_nulls"
        )
        return {
            "blanked": f"{name}_blanked",
            "filled": f"{name}_nulls - {remaining_nulls}",
            "nulls_left": remaining_nulls,
        }

    per_measure = raw_counts.join(cleaned_counts, "city_id", "left").selectExpr(
        "*",
        unpivot_sql(
            "measure", {name: build_count_exprs(name) for name in PHYSICAL_BOUNDS}
        ),
    )
    return per_measure.selectExpr(
        "city_id",
        "measure",
        "rows_in",
        "rows_in - rows_kept AS rows_dropped",
        "(rows_in - rows_kept) / rows_in AS drop_share",
        "blanked",
        "filled",
        "nulls_left",
    )


def find_out_of_bounds_values(master: DataFrame) -> DataFrame:
    """Return one row per out-of-bounds value, numbered chronologically within each city and measure."""
    invalid_rows = normalize_measures(master).where(
        " OR ".join(f"NOT {is_within_bounds(name)}" for name in PHYSICAL_BOUNDS)
    )
    unpivot_exprs = {
        name: {
            "value": name,
            "side": f"CASE WHEN {name} < {low} THEN 'low' WHEN {name} > {high} THEN 'high' END",
        }
        for name, (low, high) in PHYSICAL_BOUNDS.items()
    }
    violations = invalid_rows.selectExpr(
        "city_id", "ts", unpivot_sql("measure", unpivot_exprs)
    ).where("side IS NOT NULL")
    return with_group_row_index(
        violations, ["city_id", "measure"], ["ts"], time_chunk("ts")
    ).selectExpr(
        *violations.columns,
        "row_idx + 1 AS occurrence",
        f"row_idx < {LOG_SAMPLE_SIZE} AS in_sample",
    )


def compute_completeness(master: DataFrame) -> DataFrame:
    """Report completeness after cleaning per city and measure, and the rows lost by requiring that measure.

    Rows are aggregated by null mask first, so only the few distinct masks need to be unpivoted.
    """
    null_patterns = aggregate(
        clean_chunks(master).own_rows(),
        ["city_id", "_empty_measures", f"{null_mask(MEASURES)} AS nulls"],
        "count(*) AS hours",
    )
    measure_bits = {
        name: {"bit": str(1 << bit)}
        for bit, name in enumerate(MEASURES)
        if name != "pm25"
    }
    counts = aggregate(
        null_patterns.selectExpr(
            "*", "nulls - _empty_measures AS gaps", unpivot_sql("measure", measure_bits)
        ),
        ["city_id", "measure"],
        "sum(hours) AS row_count",
        "sum(if((nulls & bit) != 0, hours, 0)) AS null_count",
        "sum(if(gaps = 0, hours, 0)) AS complete_rows",
        "sum(if(gaps = bit, hours, 0)) AS sole_cause_rows",
    )
    return counts.selectExpr(
        "* EXCEPT (complete_rows, sole_cause_rows)",
        "CASE null_count WHEN row_count THEN 'empty' WHEN 0 THEN 'full' ELSE 'partial' END AS state",
        "complete_rows",
        "sole_cause_rows",
    )


def missing_hours_alert(
    valid_hours: str, threshold: float = MISSING_SHARE_LIMIT
) -> list[str]:
    """Build the ``missing_share`` and ``alert`` expressions from a day's valid hour count."""
    missing_share = f"(24 - {valid_hours}) / 24"
    return [
        f"{missing_share} AS missing_share",
        f"{missing_share} > {threshold}D AS alert",
    ]


def count_daily_missing_hours(
    master: DataFrame, threshold: float = MISSING_SHARE_LIMIT
) -> DataFrame:
    """Count hours without valid PM2.5 per city and date, flagging days whose missing share exceeds ``threshold``."""
    daily_counts = aggregate(
        master,
        ["city_id", f"{clock.utc_date('ts')} AS utc_date"],
        f"int(count_if({is_within_bounds('pm25')})) AS valid_hours",
    )
    all_days = fill_missing_dates(daily_counts, ["city_id"]).fillna({"valid_hours": 0})
    return all_days.selectExpr(
        "*",
        "24 - valid_hours AS missing_hours",
        *missing_hours_alert("valid_hours", threshold),
    )


def find_unfilled_weather_gaps(master: DataFrame) -> DataFrame:
    """Find runs of consecutive null weather values left after cleaning, and label their position in the history."""
    return find_null_runs(clean_chunks(master), WEATHER_MEASURES).selectExpr(
        "* EXCEPT (at_start, at_end)",
        """CASE WHEN at_start AND at_end THEN 'whole' WHEN at_start THEN 'start' WHEN at_end THEN 'end'
                ELSE 'inside' END AS place""",
    )
