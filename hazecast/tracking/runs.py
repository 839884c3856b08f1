"""Query the run log, which stores each run's parameters and metrics as arrays of name-value structs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hazecast.functions.values import nan_as_null, sql_string_list
from hazecast.operators.frames import evaluate_once_sql, alias_expressions
from hazecast.operators.numbering import with_row_number
from hazecast.settings import FOLD_COUNT


def entries_expr(expressions: Mapping[str, str]) -> str:
    """Build SQL for a run's parameter or metric array from a mapping of names to expressions."""
    struct_exprs = (
        f"struct({sql_string_list([name])} AS name, {expr} AS value)"
        for name, expr in expressions.items()
    )
    return f"array({', '.join(struct_exprs)})"


def _last_entry_expr(column: str, name: str) -> str:
    return f"try_element_at(filter({column}, entry -> entry.name = '{name}'), -1).value"


def metric_expr(name: str) -> str:
    """Build SQL for the last logged value of a run's metric; null if missing or NaN."""
    return nan_as_null(_last_entry_expr("metrics", name))


def param(name: str) -> str:
    """Build SQL for the last logged value of a run's parameter, as a string."""
    return _last_entry_expr("params", name)


def with_run_values(df: DataFrame, runs: DataFrame, **expressions: str) -> DataFrame:
    """Left-join columns computed from ``runs`` on ``run_id``; they are null if no run matches."""
    return df.join(
        runs.selectExpr("run_id", *alias_expressions(expressions)), "run_id", "left"
    )


def with_fold_scores(runs: DataFrame) -> DataFrame:
    """Add per-fold RMSEs as ``folds`` (null where missing), plus their count, mean and population stddev."""
    fold_metrics_sql = ", ".join(
        metric_expr(f"cv_fold_{fold}_rmse") for fold in range(1, FOLD_COUNT + 1)
    )
    score_exprs = [f"folds[{index}]" for index in range(FOLD_COUNT)]

    def mean_expr(terms: list[str]) -> str:
        return f"try_divide({' + '.join(f'coalesce({term}, 0)' for term in terms)}, fold_count)"

    return (
        runs.selectExpr("*", evaluate_once_sql(folds=f"array({fold_metrics_sql})"))
        .selectExpr("*", "size(array_compact(folds)) AS fold_count")
        .selectExpr("*", f"{mean_expr(score_exprs)} AS cv_mean_rmse")
        .selectExpr(
            "*",
            f"sqrt({mean_expr([f'pow({score} - cv_mean_rmse, 2)' for score in score_exprs])}) AS cv_std_rmse",
        )
    )


def summarize_folds(runs: DataFrame) -> DataFrame:
    """Summarize each cross-validated run's RMSE stability across time-based folds, alongside its test RMSE."""
    return (
        with_fold_scores(runs)
        .where("fold_count > 0")
        .selectExpr(
            "run_id",
            "city_id",
            "experiment",
            "fold_count",
            "cv_mean_rmse",
            "cv_std_rmse",
            "int(array_position(folds, array_max(folds))) AS worst_fold",
            f"{metric_expr('test_rmse')} AS test_rmse",
        )
    )


def build_leaderboards(runs: DataFrame) -> DataFrame:
    """Rank the finished runs of each comparison session by test RMSE."""
    metric_exprs = {
        name: metric_expr(name) for name in ("test_rmse", "test_mae", "test_r2")
    }
    finished_runs = runs.where(
        "experiment = 'comparison' AND status = 'FINISHED'"
    ).selectExpr("*", evaluate_once_sql(**metric_exprs))
    scored_runs = with_fold_scores(
        finished_runs.where("test_rmse IS NOT NULL")
    ).selectExpr(
        "session_id",
        "seq",
        "run_id",
        "city_id",
        "run_name AS model",
        *metric_exprs,
        "cv_mean_rmse",
        "cv_std_rmse",
    )
    ranked_runs = with_row_number(
        scored_runs, ["session_id"], ["test_rmse", "seq", "run_id"]
    )
    return ranked_runs.selectExpr(
        "session_id", "place", "* EXCEPT (session_id, seq, place)"
    )
