"""SQL aggregate expressions for forecast error metrics."""


def rmse(predicted: str, actual: str) -> str:
    return f"sqrt(avg(({predicted} - {actual}) * ({predicted} - {actual})))"


def mae(predicted: str, actual: str) -> str:
    return f"avg(abs({predicted} - {actual}))"


def bias(predicted: str, actual: str) -> str:
    return f"avg({predicted} - {actual})"


def r2(predicted: str, actual: str) -> str:
    """Return the coefficient of determination (R-squared), or null if the actual values are all equal."""
    return r2_of_rmse(rmse(predicted, actual), actual)


def r2_of_rmse(rmse_expr: str, actual: str) -> str:
    """Compute :func:`r2` from an existing RMSE expression."""
    unexplained_ratio = f"try_divide(pow({rmse_expr}, 2), var_pop({actual}))"
    return f"if(min({actual}) < max({actual}), 1 - {unexplained_ratio}, NULL)"


def error_metrics(predicted: str, actual: str) -> list[str]:
    """Return aggregate expressions for the ``rmse``, ``mae`` and ``r2`` columns."""
    return [
        f"{metric(predicted, actual)} AS {metric.__name__}"
        for metric in (rmse, mae, r2)
    ]
