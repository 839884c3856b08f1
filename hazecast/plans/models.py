"""Queries that train and evaluate forecasters on the stored history."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazecast.features.definitions import FEATURES
from hazecast.functions import clock
from hazecast.jobs.city_experiments import (
    run_city_comparison,
    run_city_tuning,
    run_tuned_retraining,
)
from hazecast.jobs.experiments import run_comparison, run_tuning
from hazecast.jobs.retrain import WeeklyRetrain
from hazecast.jobs.service import Service
from hazecast.jobs.train import (
    TrainingResult,
    read_features,
    run_city_training,
    run_interval_training,
    run_training,
)
from hazecast.models import changepoints, ridge, rolling_origin, seasonal
from hazecast.models.evaluation import score_series_models
from hazecast.models.forecaster import split_importance
from hazecast.models.search import SHORT_SEARCH, TRIAL_COUNT, SearchPlan
from hazecast.models.splits import TrainingMatrix
from hazecast.models.trees import TreeSettings
from hazecast.plans.master import RUN_DATE
from hazecast.plans.serving import FORECAST_NOW
from hazecast.plans.staging import stage_features
from hazecast.serving import trained
from hazecast.sources.inputs import (
    existing_input_path,
    input_path,
    read_input,
    read_inputs,
)
from hazecast.storage.scratch import scratch_path
from hazecast.storage.table import write_table
from hazecast.streaming import wiring
from hazecast.streaming.replay import replay
from hazecast.tracking.aliases import CHAMPION
from hazecast.tracking.registry import Registry

# Historical period over which the service is replayed.
SERVICE_START = datetime(2025, 2, 9, tzinfo=UTC)
SERVICE_DAYS = 14


def train_forecaster(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and register the boosted forecaster, and return its per-fold, training and holdout error metrics."""
    return run_training(
        stage_features(spark, data_dir), _create_scratch_registry(spark), settings
    ).stage_scores()


def early_stopping_curve(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return training and holdout error per boosting round, stopping after 30 rounds without improvement."""
    return _fit_final_model(spark, data_dir, settings).learning_curve()


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank features by their split count in the final model."""
    return split_importance(spark, _fit_final_model(spark, data_dir, settings).model)


def holdout_forecasts(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Forecast all holdout rows with the final model, after saving it and reloading it as the champion."""
    registry = _create_scratch_registry(spark)
    result = _train_champion(registry, data_dir, settings)
    return trained.forecast_rows(
        registry, result.matrix.test, ["city_id", "ts", "target"]
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Forecast all holdout rows with 95% prediction intervals, and flag whether each covers the actual value."""
    return run_interval_training(
        stage_features(spark, data_dir), _create_scratch_registry(spark), settings
    )


def pooled_request_forecasts(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a pooled champion and score all accepted requests, including those for cities without their own model."""
    service = Service(spark, data_dir, scratch_path(spark, "service"))
    _train_champion(service.registry, data_dir, settings)
    return service.answer(read_input(spark, data_dir, "forecast_requests")).drop(
        "forecast_id"
    )


def pipeline_city_forecasts(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Forecast each city from the current hour with a new champion's saved Spark ML pipeline, entirely in the JVM."""
    registry = _create_scratch_registry(spark)
    _train_champion(registry, data_dir, settings)
    master, cities = read_inputs(spark, data_dir, "hourly_master", "cities")
    requests = cities.selectExpr(
        "city_id", f"{clock.hour_start(clock.instant(FORECAST_NOW))} AS prediction_time"
    )
    return trained.respond(registry, requests, master, cities)


def stream_trained_requests(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score streamed requests with the current champion's saved pipeline, returning one result per request."""
    workspace = scratch_path(spark, "service")
    job = wiring.trained_answers(spark, data_dir, workspace)
    _train_champion(job.registry, data_dir, settings)
    return replay(
        job, data_dir, f"{workspace}/replay", {"forecast_requests": "received_at"}
    )


def train_serve_monitor(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and promote a model, then return two weeks of hourly forecasts per city with daily drift metrics."""
    return Service(spark, data_dir, scratch_path(spark, "service")).run(
        SERVICE_START, SERVICE_DAYS, settings
    )


def boosted_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register one boosted forecaster per city, and return its error metrics on that city's holdout."""
    return run_city_training(
        stage_features(spark, data_dir), _create_scratch_registry(spark)
    )


def tune_hyperparameters(
    spark: SparkSession, data_dir: str, trial_count: int = TRIAL_COUNT
) -> DataFrame:
    """Tune tree hyperparameters to minimise walk-forward error, and return every trial's result."""
    return run_tuning(
        stage_features(spark, data_dir),
        _create_scratch_registry(spark),
        SearchPlan(trial_count),
    )


def tune_small_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twelve tuning trials of up to thirty trees, four at a time, and return every trial's result."""
    return run_tuning(
        stage_features(spark, data_dir), _create_scratch_registry(spark), SHORT_SEARCH
    )


def tune_city_models(
    spark: SparkSession, data_dir: str, trial_count: int = 20
) -> DataFrame:
    """Tune all nine hyperparameters per city in batches of five trials, each batch informed by earlier results."""
    plan = SearchPlan(trial_count, concurrent=5)
    return run_city_tuning(
        stage_features(spark, data_dir), _create_scratch_registry(spark), plan
    )


def retrain_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each tuned city model with its best hyperparameters and early stopping, and return promotion decisions."""
    seed_paths = (
        input_path(data_dir, name) for name in ("training_runs", "model_versions")
    )
    registry = Registry(spark, scratch_path(spark, "registry"), *seed_paths)
    return run_tuned_retraining(stage_features(spark, data_dir), registry)


def compare_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank two boosted models and the ridge, seasonal and pretrained models per city on the same test rows."""
    pretrained = read_input(spark, data_dir, "pretrained_models")
    return run_city_comparison(
        stage_features(spark, data_dir), _create_scratch_registry(spark), pretrained
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five model types on the same rows and rank them by holdout error."""
    return run_comparison(
        stage_features(spark, data_dir), _create_scratch_registry(spark)
    )


def weekly_retrain(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Run the weekly pipeline from ingestion to promotion, and return its counts and metrics."""
    run_log = _build_weekly_retrain(spark, data_dir, RUN_DATE, settings).run()
    return run_log.select(run_log.columns[: run_log.columns.index("promoted") + 1])


def weekly_promotion_cycle(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Retrain for three consecutive weeks against one registry, and return each promotion decision with its reason."""
    job = replace(
        _build_weekly_retrain(spark, data_dir, RUN_DATE - timedelta(weeks=2), settings),
        cross_validate=False,
    )
    return job.run_through(RUN_DATE).selectExpr(
        *(
            "run_date",
            "train_rows",
            "test_rows",
            "baseline_rmse",
            "new_version",
            "test_rmse AS new_rmse",
        ),
        *("champion_version", "champion_rmse", "improvement", "decision", "promoted"),
        *("champion_after", "challenger_after"),
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge baseline on all cities' training rows, then save and return its scaling and coefficients."""
    matrix = TrainingMatrix.of(read_features(spark, stage_features(spark, data_dir)))
    model = ridge.fit_pooled(matrix, [matrix.split.test_segment])
    return write_table(
        ridge.coefficients(model, matrix.features), scratch_path(spark, "ridge")
    )


def ridge_city_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a ridge model per city, and return its error metrics on that city's folds and holdout."""
    return ridge.cross_validate_cities(
        read_features(spark, stage_features(spark, data_dir)), FEATURES
    )


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's holdout from its trend and seasonality, with 95% intervals."""
    return seasonal.forecast_holdouts(read_input(spark, data_dir, "hourly_master"))


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's PM2.5 trend changepoints and magnitudes, selected from 25 candidates by an L1 penalty."""
    return changepoints.trend_changes(read_input(spark, data_dir, "hourly_master"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's holdout 24 rows at a time, using the median of the same hour on recent days."""
    return rolling_origin.same_hour_median_backtest(
        read_input(spark, data_dir, "hourly_master")
    )


def pretrained_forecaster_backtest(
    spark: SparkSession, data_dir: str, model_id: int | None = None
) -> DataFrame:
    """Forecast each city's holdout 24 rows at a time, using the median of 20 sample paths from a pretrained model."""
    master, models = read_inputs(spark, data_dir, "hourly_master", "pretrained_models")
    return rolling_origin.pretrained_backtest(
        master, rolling_origin.load_pretrained(models, model_id)
    )


def series_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three univariate PM2.5 models by holdout error for each city."""
    master, models = read_inputs(spark, data_dir, "hourly_master", "pretrained_models")
    return score_series_models(master, rolling_origin.load_pretrained(models))


def _create_scratch_registry(spark: SparkSession) -> Registry:
    return Registry(spark, scratch_path(spark, "registry"))


def _fit_final_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> TrainingResult:
    features_path = stage_features(spark, data_dir)
    return run_training(
        features_path,
        _create_scratch_registry(spark),
        settings,
        cross_validate=False,
        register=False,
    )


def _train_champion(
    registry: Registry, data_dir: str, settings: TreeSettings
) -> TrainingResult:
    result = run_training(
        stage_features(registry.spark, data_dir),
        registry,
        settings,
        cross_validate=False,
    )
    registry.set_alias(CHAMPION, result.version)
    return result


def _build_weekly_retrain(
    spark: SparkSession, data_dir: str, run_date: date, settings: TreeSettings
) -> WeeklyRetrain:
    seed_path = existing_input_path(spark, data_dir, "hourly_master")
    return WeeklyRetrain(
        spark, data_dir, scratch_path(spark, "weekly"), run_date, seed_path, settings
    )
