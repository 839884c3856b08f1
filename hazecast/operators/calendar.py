"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hazecast.operators.frames import aggregate


def fill_missing_dates(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a null-filled row for each missing ``utc_date`` between a key's first and last date."""
    date_ranges_df = aggregate(
        daily_df, keys, "min(utc_date) AS first_date", "max(utc_date) AS last_date"
    )
    spine_df = date_ranges_df.selectExpr(
        *keys,
        "first_date",
        "explode(sequence(0, datediff(last_date, first_date))) AS elapsed"
    )
    return spine_df.selectExpr(*keys, "date_add(first_date, elapsed) AS utc_date").join(
        daily_df, [*keys, "utc_date"], "left"
    )
