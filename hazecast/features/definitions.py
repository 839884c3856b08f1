"""Feature names and SQL expressions shared by training and serving."""

from collections.abc import Callable

from hazecast.functions import clock
from hazecast.settings import GRID_MEASURES, LAG_HOURS, ROLLING_HOURS, WEATHER_MEASURES

_ROLLING_FUNCTIONS = {"mean": "avg", "std": "stddev_samp", "max": "max"}


def lag_features(lag_expr: Callable[[int], str]) -> dict[str, str]:
    """Return lag expressions by column name; ``lag_expr(n)`` is the expression for PM2.5 ``n`` steps earlier."""
    return {f"pm25_lag_{hours}h": lag_expr(hours) for hours in LAG_HOURS}


def rolling_features(
    window: Callable[[int], str], zero_single_std: bool = False
) -> dict[str, str]:
    """Return rolling expressions by column name; ``window(n)`` is the ``OVER`` clause for the preceding ``n`` steps.

    The standard deviation of a single value is null in feature tables, which drop such rows, and 0 in serving.
    """
    columns = {}
    for hours in ROLLING_HOURS:
        stats = {
            name: f"{function}(pm25) {window(hours)}"
            for name, function in _ROLLING_FUNCTIONS.items()
        }
        if zero_single_std:
            stats["std"] = (
                f"coalesce({stats['std']}, if({stats['max']} IS NULL, NULL, 0D))"
            )
        columns |= {f"pm25_roll_{hours}h_{name}": expr for name, expr in stats.items()}
    return columns


def derived_features(ts: str = "ts") -> dict[str, str]:
    """Return expressions for the UTC calendar features and the humidity-temperature interaction."""
    hour = clock.hour_of_day(ts)
    day = clock.utc_date(ts)
    hour_angle = f"2 * pi() * {hour} / 24"
    month_angle = f"2 * pi() * (month({day}) - 1) / 12"
    return {
        "hour_of_day": hour,
        "day_of_week": f"weekday({day})",
        "month": f"month({day})",
        "is_weekend": f"int(weekday({day}) >= 5)",
        "sin_hour": f"sin({hour_angle})",
        "cos_hour": f"cos({hour_angle})",
        "sin_month": f"sin({month_angle})",
        "cos_month": f"cos({month_angle})",
        "humidity_x_temp": "humidity * temperature",
    }


CONDITION_FEATURES = GRID_MEASURES + WEATHER_MEASURES
LAG_FEATURES = tuple(lag_features(str))
ROLLING_FEATURES = tuple(rolling_features(str))
HISTORY_FEATURES = LAG_FEATURES + ROLLING_FEATURES
DERIVED_FEATURES = tuple(derived_features())
FEATURES = CONDITION_FEATURES + HISTORY_FEATURES + DERIVED_FEATURES

# Longest lookback of any lag or rolling feature.
MAX_LOOKBACK_HOURS = max(*LAG_HOURS, *ROLLING_HOURS)

_INTEGER_FEATURES = ("hour_of_day", "day_of_week", "month", "is_weekend")
FEATURE_FIELDS = ", ".join(
    f"{name} {'int' if name in _INTEGER_FEATURES else 'double'}" for name in FEATURES
)
