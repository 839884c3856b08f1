"""Prediction intervals calibrated on held-out residuals (split conformal prediction)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazecast.operators.quantiles import SKETCH_ACCURACY

COVERAGE = 0.95

# Residuals grow with concentration, so they are normalized by the forecast plus a floor in µg/m³.
_ERROR_SCALE = "(greatest(pm25_predicted, 0) + 5)"


@dataclass(frozen=True)
class ErrorBand:
    """Lower and upper margins of a prediction interval, relative to the forecast's magnitude."""

    below: float
    above: float

    @classmethod
    def of(cls, forecasts_df: DataFrame, coverage: float = COVERAGE) -> "ErrorBand":
        """Calibrate a central interval with the given ``coverage`` on the ``target - pm25_predicted`` residuals."""
        probabilities = f"array({(1 - coverage) / 2}D, {(1 + coverage) / 2}D)"
        quantile_expr = f"percentile_approx((target - pm25_predicted) / {_ERROR_SCALE}, {probabilities}, {SKETCH_ACCURACY})"
        low, high = forecasts_df.selectExpr(quantile_expr).first()[0]
        return cls(max(-low, 0.0), max(high, 0.0))

    def around(self, forecasts_df: DataFrame) -> DataFrame:
        """Add ``lower_bound`` and ``upper_bound``. The lower bound is negative only if the forecast is negative."""
        return forecasts_df.selectExpr(
            "*",
            f"greatest(pm25_predicted - {self.below!r}D * {_ERROR_SCALE}, least(pm25_predicted, 0)) AS lower_bound",
            f"pm25_predicted + {self.above!r}D * {_ERROR_SCALE} AS upper_bound",
        )
