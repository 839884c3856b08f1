"""Request volume and latency metrics for the forecast service."""

from pyspark.sql import DataFrame

from hazecast.functions import clock
from hazecast.functions.values import nans_as_nulls
from hazecast.operators.frames import aggregate
from hazecast.operators.quantiles import SKETCH_ACCURACY
from hazecast.settings import LATENCY_GOAL_MS


def daily_latency(
    forecast_log: DataFrame, goal_ms: float = LATENCY_GOAL_MS
) -> DataFrame:
    """Return daily forecast counts, approximate p50 and p99 latency, and whether p99 is below ``goal_ms``."""
    served_df = forecast_log.selectExpr(
        "forecast_id",
        f"{clock.utc_date('served_at')} AS utc_date",
        *nans_as_nulls(["latency_ms"]),
    ).distinct()
    return aggregate(
        served_df,
        ["utc_date"],
        "count(*) AS predictions_total",
        "count(latency_ms) AS timed_count",
        "max(latency_ms) AS max_ms",
        f"percentile_approx(latency_ms, array(0.5D, 0.99D), {SKETCH_ACCURACY}) AS quantiles",
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p99_ms",
        f"quantiles[1] < {goal_ms} AS goal_met",
    )
