"""Jobs that fit the boosted forecaster and record the result in a registry."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import EmptyStageError
from hazecast.features.by_rows import LEAK_FREE_SCHEMA
from hazecast.functions.metrics import rmse
from hazecast.jobs.reports import log_counts
from hazecast.models.boosting import (
    UNUSED_SETTINGS,
    BoostedFit,
    fit_boosted,
    fit_stages,
)
from hazecast.models.evaluation import METRICS, boosted_stage_scores, logged_metrics
from hazecast.models.forecaster import Forecaster, split_importance
from hazecast.models.intervals import COVERAGE, ErrorBand
from hazecast.models.per_city import SETTINGS, fit_per_city
from hazecast.models.splits import Split, TrainingMatrix
from hazecast.models.trees import TreeSettings
from hazecast.operators.frames import records_to_df
from hazecast.storage import files
from hazecast.storage.scratch import materialize
from hazecast.storage.table import read_table
from hazecast.tracking.registry import Registry, Run, new_run_id, new_session_id
from hazecast.tracking.runs import entries_expr

log = logging.getLogger(__name__)

CALIBRATION_SHARE = 0.2

_STAGE_SCHEMA = """
    stage string, fit_rows bigint, scored_rows bigint, baseline_rmse double, rmse double, mae double, r2 double,
    trees int"""


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. ``version`` is None if the model was not registered."""

    run: Run
    version: str | None
    matrix: TrainingMatrix
    final: BoostedFit
    stages: dict[str, dict]

    @property
    def model(self) -> Forecaster:
        return self.final.model

    def stage_scores(self) -> DataFrame:
        """Return error metrics for each fold's model, and for the final model on the training and test sets."""
        records = [{**scores, "stage": stage} for stage, scores in self.stages.items()]
        return records_to_df(self.matrix.rows.sparkSession, records, _STAGE_SCHEMA)

    def learning_curve(self) -> DataFrame:
        """Return the final model's train and test RMSE for each boosting iteration, up to early stopping."""
        records = [
            {
                "iteration": iteration,
                "train_rmse": train,
                "test_rmse": test,
                "is_best": iteration == self.final.kept,
            }
            for iteration, (train, test) in enumerate(self.final.curve, start=1)
        ]
        schema = "iteration int, train_rmse double, test_rmse double, is_best boolean"
        return records_to_df(self.matrix.rows.sparkSession, records, schema)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LEAK_FREE_SCHEMA, "feature table")


def run_training(
    features_path: str,
    registry: Registry,
    settings: TreeSettings = TreeSettings(),
    cross_validate: bool = True,
    register: bool = True,
    run_id: str | None = None,
    split: Split = Split(),
    tail_share: float = 0.0,
) -> TrainingResult:
    """Train one forecaster across all cities, first on each fold and then on all rows before the holdout.

    Records the run, saves the final model and its feature importance report, and registers the model as the next
    version. Registry writes are idempotent for a given ``run_id``.

    By default, early stopping monitors the evaluation rows, so their metrics are slightly optimistic. Set
    ``tail_share`` to monitor that trailing fraction of the training rows instead.
    """
    matrix = TrainingMatrix.of(
        read_features(registry.spark, features_path), split
    ).require_rows()
    return record_training(
        fit_and_evaluate(matrix, settings, cross_validate, run_id, tail_share),
        registry,
        register,
    )


def fit_and_evaluate(
    matrix: TrainingMatrix,
    settings: TreeSettings,
    cross_validate: bool,
    run_id: str | None,
    tail_share: float = 0.0,
) -> TrainingResult:
    """Fit and score the models without writing to a registry. This is the first step of :func:`run_training`."""
    split = matrix.split
    segments = split.scored_segments if cross_validate else [split.test_segment]
    fits = fit_stages(matrix, matrix.usable(segments), settings, tail_share)
    stages = boosted_stage_scores(split, fits)
    final_fit = fits[split.test_segment]

    row_counts = {"train_rows": matrix.train_rows, "test_rows": matrix.test_rows}
    list_params = {
        "feature_cols": list(matrix.features),
        "unused_settings": list(UNUSED_SETTINGS),
    }
    params = asdict(settings) | asdict(split) | row_counts | list_params
    metrics = logged_metrics(stages) | {
        "best_iteration": final_fit.kept,
        "trees_grown": sum(final_fit.budgets),
    }
    run = Run("training", "boosted", params, metrics, run_id=run_id or new_run_id())

    skipped_stages = {
        split.names[segment]: {
            "fit_rows": 0,
            "scored_rows": matrix.scored_rows(segment),
            "trees": 0,
        }
        for segment in segments
        if matrix.scored_rows(segment) and not matrix.cuts[segment]
    }
    return TrainingResult(run, None, matrix, final_fit, skipped_stages | stages)


def record_training(
    training: TrainingResult, registry: Registry, register: bool = True
) -> TrainingResult:
    """Record the run, save its model and report, and register it. This is the second step of :func:`run_training`."""
    spark = registry.spark
    run = training.run
    model = training.model
    registry.record([run])
    registry.save(run.run_id, model)
    registry.save_pipeline(run.run_id, training.final.pipeline)
    path = registry.report_path(run.run_id, "feature_importance.csv")
    if not files.exists(spark, path):
        files.write_text_atomic(
            spark,
            path,
            split_importance(spark, model).toArrow().to_pandas().to_csv(index=False),
        )
    version = registry.register(run.run_id) if register else None
    log.info("run %s, version %s: %s", run.run_id, version, run.metrics)
    return replace(training, version=version)


def run_interval_training(
    features_path: str,
    registry: Registry,
    settings: TreeSettings = TreeSettings(),
    coverage: float = COVERAGE,
) -> DataFrame:
    """Fit and register a forecaster with prediction intervals, and return its holdout forecasts with their bounds.

    The last 20% of the training rows are reserved for early stopping and interval calibration. The holdout is used
    only for evaluation. Its coverage and mean interval width are logged and recorded with the run.
    """
    matrix = TrainingMatrix.of(read_features(registry.spark, features_path))
    calibration_rows = math.floor(CALIBRATION_SHARE * matrix.train_rows)
    if calibration_rows * (1 - coverage) < 2:
        raise EmptyStageError(
            f"{matrix.train_rows} training rows are too few to learn bounds that hold {coverage:.0%}"
        )
    fit_rows = matrix.train_rows - calibration_rows
    fit = fit_boosted(matrix.train, matrix.features, fit_rows, settings)

    def forecast(df: DataFrame) -> DataFrame:
        predictions = fit.pipeline.predict(df, ["city_id", "ts", "target"])
        return predictions.selectExpr(
            "* EXCEPT (predicted)", "round(predicted, 2) AS pm25_predicted"
        )

    band = ErrorBand.of(
        forecast(matrix.train.where(f"row_idx >= {fit_rows}")), coverage
    )
    intervals = band.around(forecast(matrix.test))
    holdout = materialize(
        intervals.selectExpr(
            "*", "target BETWEEN lower_bound AND upper_bound AS covered"
        ),
        "bounds",
    )
    report = holdout.selectExpr(
        f"{rmse('pm25_predicted', 'target')} AS test_rmse",
        "avg(int(covered)) AS test_coverage",
        "avg(upper_bound - lower_bound) AS test_mean_width",
    )
    params = asdict(settings) | {
        "coverage": coverage,
        "feature_cols": list(matrix.features),
    }
    run = Run(
        "training",
        "boosted_with_bounds",
        params,
        log_counts("bounds on the holdout", report),
    )
    registry.record([run])
    registry.save(run.run_id, fit.model)
    registry.save_pipeline(run.run_id, fit.pipeline)
    registry.save_band(run.run_id, band)
    registry.register(run.run_id)
    return holdout


def run_city_training(
    features_path: str, registry: Registry, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit, record, save and register one forecaster per city, and return their scores.

    A city whose fit fails is recorded as a failed run and has null scores.
    """
    fits = register_city_models(
        fit_per_city(read_features(registry.spark, features_path), settings), registry
    )
    return fits.selectExpr(
        "city_id",
        "fit_rows AS train_rows",
        "scored_rows AS test_rows",
        "size(features) AS feature_count",
        "baseline_rmse",
        "fit_rmse AS train_rmse",
        "rmse AS test_rmse",
        "mae AS test_mae",
        "array_size(trees) AS trees",
    )


def register_city_models(
    fits: DataFrame,
    registry: Registry,
    run_name: str = "boosted",
    extra_params: Sequence[str] = (),
) -> DataFrame:
    """Record a run per city, save and register the successful models, and return the materialized fits."""
    session_id = new_session_id()
    fits = materialize(
        fits.selectExpr("*", f"concat('{session_id:x}-', city_id) AS run_id"),
        "city-models",
    )
    params = {name: f"string({name})" for name in (*SETTINGS, *extra_params)} | {
        "feature_cols": r"concat('[\'', array_join(features, '\', \''), '\']')",
        # The per-city learner supports every setting.
        "unused_settings": "'[]'",
    }
    metrics = {f"train_{name}": f"fit_{name}" for name in METRICS} | {
        f"test_{name}": name for name in METRICS
    }
    metrics |= {
        "best_iteration": "double(array_size(trees))",
        "trees_grown": "double(trees_grown)",
    }
    registry.record(
        fits.selectExpr(
            "run_id",
            "city_id",
            "'training' AS experiment",
            f"{session_id}L AS session_id",
            "0 AS seq",
            f"'{run_name}' AS run_name",
            "if(base_score IS NULL, 'FAILED', 'FINISHED') AS status",
            "current_timestamp() AS started_at",
            f"{entries_expr(params)} AS params",
            f"{entries_expr(metrics)} AS metrics",
        )
    )
    successful_fits = fits.where("base_score IS NOT NULL")
    registry.save_all(successful_fits)
    registry.register_all(successful_fits)
    return fits
