"""Feature tables with row-based lags and windows over the cleaned history.

Both variants take chunks from :func:`chunk_cleaned` or :func:`chunk_master` and pass through the columns listed
in ``extra``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.features.definitions import (
    CONDITION_FEATURES,
    DERIVED_FEATURES,
    FEATURE_FIELDS,
    FEATURES,
    HISTORY_FEATURES,
    LAG_FEATURES,
    MAX_LOOKBACK_HOURS,
    derived_features,
    lag_features,
    rolling_features,
)
from hazecast.functions import aqi
from hazecast.history.cleaning import chunk_history, clean_chunks
from hazecast.operators.chunks import Chunks, preceding_rows_frame
from hazecast.settings import HORIZON_HOURS, HOUR_KEY, LAG_HOURS, MEASURES

LEAK_FREE_SCHEMA = f"city_id bigint, ts timestamp, pm25 double, target double, target_category string, {FEATURE_FIELDS}"


def chunk_cleaned(cleaned: DataFrame) -> Chunks:
    """Chunk a cleaned table for the feature windows."""
    return chunk_history(cleaned, MAX_LOOKBACK_HOURS, HORIZON_HOURS)


def chunk_master(master: DataFrame) -> Chunks:
    """Clean the master table and chunk it for the feature windows in a single shuffle."""
    return clean_chunks(master, MAX_LOOKBACK_HOURS, HORIZON_HOURS)


def leak_free_features(
    chunks: Chunks, keep_incomplete: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Build training features without look-ahead leakage, with day-ahead PM2.5 as ``target``.

    A row is complete if it has the target and every feature, except condition features that its city never reports.
    """
    features = _add_features(chunks.add(target=_target_expression(chunks)))
    if not keep_incomplete:
        # Cleaned PM2.5 is never null, so a row's position alone determines whether its lags and target exist.
        has_lags_and_target = f"_position >= {MAX_LOOKBACK_HOURS} AND _position < _series_rows - {HORIZON_HOURS}"
        features = features.where(
            f"{has_lags_and_target} AND {_has_reported_measures(CONDITION_FEATURES)}"
        )
    return features.selectExpr(
        *HOUR_KEY,
        "pm25",
        "target",
        f"{aqi.gapless_category('target')} AS target_category",
        *FEATURES,
        *extra,
    )


def shifted_features(
    chunks: Chunks, keep_incomplete: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the legacy feature table, which replaces ``pm25`` with its day-ahead value before deriving features.

    Lags under 24 hours and all rolling statistics therefore leak future data. The table is retained for
    existing models and reports. A row is complete if its only nulls are in columns that are entirely null
    for its city.
    """
    features = _add_features(chunks.add(pm25=_target_expression(chunks)))
    if not keep_incomplete:
        # A shifted column is entirely null if and only if the series is no longer than its shift. The
        # columns not checked here are complete whenever the checked ones are.
        shifts = {"pm25": 0} | dict(zip(LAG_FEATURES, LAG_HOURS))
        completeness_checks = (
            f"({name} IS NOT NULL OR _series_rows <= {max(steps, HORIZON_HOURS)})"
            for name, steps in shifts.items()
        )
        features = features.where(
            " AND ".join([*completeness_checks, _has_reported_measures(MEASURES[1:])])
        )
    return features.selectExpr(
        *HOUR_KEY,
        *MEASURES,
        *HISTORY_FEATURES,
        *DERIVED_FEATURES,
        "pm25 - owm_pm25 AS pm25_owm_delta",
        f"{aqi.category('pm25')} AS aqi_category",
        f"{aqi.band_number('pm25')} AS aqi_numeric",
        *extra,
    )


def _target_expression(chunks: Chunks) -> str:
    return f"lead(pm25, {HORIZON_HOURS}) {chunks.over()}"


def _add_features(chunks: Chunks) -> DataFrame:
    return chunks.add(
        **lag_features(lambda steps: f"lag(pm25, {steps}) {chunks.over()}"),
        **rolling_features(lambda steps: chunks.over(preceding_rows_frame(steps))),
        **derived_features(),
    ).own_rows()


def _has_reported_measures(measures: Sequence[str]) -> str:
    return " AND ".join(
        f"({name} IS NOT NULL OR getbit(_empty_measures, {MEASURES.index(name)}) = 1)"
        for name in measures
    )
