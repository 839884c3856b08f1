"""Queries over the logged experiments and the per-city model registry."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.serve import run_promotion, run_rollback, version_table
from hazecast.sources.inputs import input_path, read_input, read_inputs
from hazecast.storage.scratch import scratch_path
from hazecast.storage.table import write_table
from hazecast.tracking import aliases, runs


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of each run's fold scores, to show its stability over time."""
    return runs.summarize_folds(read_input(spark, data_dir, "training_runs"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished model runs in each logged comparison by test RMSE."""
    return runs.build_leaderboards(read_input(spark, data_dir, "training_runs"))


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each city's latest model replaces its champion, which requires a test RMSE at least 4% lower."""
    versions = version_table(
        spark,
        scratch_path(spark, "model-versions"),
        input_path(data_dir, "model_versions"),
    )
    return run_promotion(versions, read_input(spark, data_dir, "training_runs"))


def registry_alias_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's alias before and after promotions are written to the registry."""
    updated = aliases.with_updated_aliases(
        read_input(spark, data_dir, "model_versions"), promote_champion(spark, data_dir)
    )
    return updated.selectExpr(
        "city_id", "version", "run_id", "alias AS alias_before", "alias_after"
    )


def champion_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to roll back each city's drifting champion, and report cities with no previous champion."""
    versions = version_table(
        spark,
        scratch_path(spark, "model-versions"),
        input_path(data_dir, "model_versions"),
    )
    return run_rollback(versions, data_dir)


def promotion_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the version history under the 4% rule, and return the champion and challenger after each version."""
    return aliases.replay_promotions(
        *read_inputs(spark, data_dir, "model_versions", "training_runs")
    )
