"""The feature table that the training queries start from."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.features.by_rows import chunk_master, leak_free_features
from hazecast.sources.inputs import read_input
from hazecast.storage.scratch import scratch_path


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leak-free features from the stored history."""
    return leak_free_features(
        chunk_master(read_input(spark, data_dir, "hourly_master"))
    )


def stage_features(spark: SparkSession, data_dir: str) -> str:
    """Write the leak-free features to the shared scratch directory and return their path."""
    path = scratch_path(spark, "features")
    history_features(spark, data_dir).write.parquet(path)
    return path
