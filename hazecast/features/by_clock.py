"""A feature table whose lags and windows count clock hours, and its incremental refresh."""

from pyspark.sql import DataFrame

from hazecast.features.definitions import (
    HISTORY_FEATURES,
    MAX_LOOKBACK_HOURS,
    lag_features,
    rolling_features,
)
from hazecast.functions import clock
from hazecast.functions.values import is_within_bounds, out_of_bounds_as_null
from hazecast.history.master import UpsertMode, deduplicate_batches, usable_hours
from hazecast.operators.chunks import (
    Chunks,
    preceding_hours_frame,
    hours_between,
    split_by_time,
)
from hazecast.operators.upsert import replace_values
from hazecast.settings import HORIZON_HOURS, HOUR_KEY

CLOCK_VALUES = ("pm25", "target", *HISTORY_FEATURES)
CLOCK_SCHEMA = "city_id bigint, ts timestamp, " + ", ".join(
    f"{name} double" for name in CLOCK_VALUES
)


def build_time_based_features(master: DataFrame) -> DataFrame:
    """Compute the target, lags and rolling statistics per valid hour. Gaps yield nulls rather than wider windows."""
    chunks = split_by_time(
        usable_hours(master).select(*HOUR_KEY, "pm25"),
        MAX_LOOKBACK_HOURS,
        HORIZON_HOURS,
    )
    return (
        chunks.add(**_window_expressions(chunks))
        .own_rows()
        .selectExpr(*HOUR_KEY, *CLOCK_VALUES)
    )


def compute_feature_changes(master: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the feature table inserts, updates and deletes caused by a column-wise upsert of ``batches``.

    Windows read only the stored days within the lookback plus forecast horizon of an incoming row.
    """
    margin_hours = MAX_LOOKBACK_HOURS + HORIZON_HOURS
    first_day, last_day = (
        clock.time_bucket(clock.plus_hours("ts", hours), 24)
        for hours in (-margin_hours, margin_hours)
    )
    required_days = batches.selectExpr(
        "city_id", f"explode(sequence({first_day}, {last_day})) AS day"
    ).distinct()
    existing = master.selectExpr(
        *HOUR_KEY,
        "pm25",
        f"{is_within_bounds('pm25')} AS had_row",
        f"{clock.time_bucket('ts', 24)} AS day",
    ).join(required_days, ["city_id", "day"], "left_semi")
    incoming = deduplicate_batches(batches, UpsertMode.COLUMN).selectExpr(
        *HOUR_KEY, "pm25", "true AS arrived"
    )
    merged = replace_values(existing, incoming, HOUR_KEY).selectExpr(
        *HOUR_KEY, f"{out_of_bounds_as_null('pm25')} AS pm25", "had_row", "arrived"
    )
    chunks = split_by_time(merged, MAX_LOOKBACK_HOURS, HORIZON_HOURS)
    horizon_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {HORIZON_HOURS * clock.HOUR_SECONDS} FOLLOWING"
    latest_incoming_time = (
        f"max(if(arrived, _second, NULL)) {chunks.over(horizon_frame)}"
    )
    is_affected = (
        f"{latest_incoming_time} >= _second - {MAX_LOOKBACK_HOURS * clock.HOUR_SECONDS}"
    )
    features = chunks.add(
        affected=is_affected, **_window_expressions(chunks)
    ).own_rows()
    return features.where("affected AND (had_row OR pm25 IS NOT NULL)").selectExpr(
        *HOUR_KEY,
        "CASE WHEN pm25 IS NULL THEN 'delete' WHEN had_row THEN 'update' ELSE 'insert' END AS action",
        *(f"if(pm25 IS NULL, NULL, {name}) AS {name}" for name in CLOCK_VALUES),
    )


def apply_changes(features: DataFrame, changes: DataFrame) -> DataFrame:
    """The feature table after the changes. Applying them again changes nothing."""
    unchanged = features.join(changes.select(*HOUR_KEY), list(HOUR_KEY), "left_anti")
    return unchanged.unionByName(changes.where("action != 'delete'").drop("action"))


def _window_expressions(chunks: Chunks) -> dict[str, str]:
    def pm25_at_offset(hours: int) -> str:
        return f"max(pm25) {chunks.over(hours_between(hours, hours))}"

    return {
        "target": pm25_at_offset(HORIZON_HOURS),
        **lag_features(lambda hours: pm25_at_offset(-hours)),
        **rolling_features(lambda hours: chunks.over(preceding_hours_frame(hours))),
    }
