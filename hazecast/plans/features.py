"""Queries that build feature tables and lay out their chronological splits."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.features.by_clock import build_time_based_features
from hazecast.features.skew import compute_feature_skew
from hazecast.history.master import usable_hours
from hazecast.jobs.prepare import (
    clock_feature_table,
    run_feature_build,
    run_feature_refresh,
)
from hazecast.jobs.train import read_features
from hazecast.models.splits import TrainingMatrix, approximate_cut_times, city_stages
from hazecast.plans.staging import history_features, stage_features
from hazecast.sources.inputs import input_path, read_input, read_inputs
from hazecast.storage.scratch import scratch_path


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older feature table, in which PM2.5 is moved a day ahead before lags and windows are taken."""
    return _build_features(spark, data_dir, "shifted")


def build_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table for training: features from the past alone, and PM2.5 a day ahead as the target."""
    return _build_features(spark, data_dir, "leak_free")


def features_true_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target, lags and rolling statistics by time offset, so gaps in the history do not widen windows."""
    return build_time_based_features(read_input(spark, data_dir, "hourly_master"))


def refresh_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the clock-hour feature table that the waiting batches insert, update or delete."""
    table = clock_feature_table(spark, scratch_path(spark, "clock-features"))
    return run_feature_refresh(
        *read_inputs(spark, data_dir, "hourly_master", "hourly_batches"), table
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the lag and rolling features of both training tables."""
    return compute_feature_skew(read_input(spark, data_dir, "hourly_master"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feature rows of all cities, numbered in time order and labelled with split and fold."""
    return TrainingMatrix.of(
        read_features(spark, stage_features(spark, data_dir))
    ).labelled()


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and evaluation periods of each city's five expanding-window folds and holdout."""
    return city_stages(history_features(spark, data_dir))


def time_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fold and holdout cutoff times across all cities, keeping each hour within a single split."""
    return approximate_cut_times(
        usable_hours(read_input(spark, data_dir, "hourly_master"))
    )


def _build_features(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    master_path = input_path(data_dir, "hourly_master")
    features, _ = run_feature_build(
        spark, master_path, scratch_path(spark, "features"), variant, clean_first=True
    )
    return features
