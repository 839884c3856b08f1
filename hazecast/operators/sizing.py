"""Shuffle partition sizing based on input size.

Adaptive query execution sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``. Hourly
rows are about twenty times larger in a sort or hash table than in Parquet, so their partitions grow until they spill.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from hazecast.storage import files

TASK_BYTES = 3 << 20
SCAN_BYTES = 8 << 20

_SIZE_SAMPLE_FILES = 32
_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"


def estimate_input_bytes(rows: DataFrame) -> float:
    """Estimate the total size of the input files of ``rows``, using an evenly spaced sample if there are many."""
    paths = sorted(rows.inputFiles())
    sample_paths = paths[:: len(paths) // _SIZE_SAMPLE_FILES + 1]
    return (
        len(paths) * fmean(files.size(rows.sparkSession, path) for path in sample_paths)
        if paths
        else 0
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks for ``rows``, at one per ``TASK_BYTES`` of input files."""
    return math.ceil(estimate_input_bytes(rows) / TASK_BYTES)


def spread(rows: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, by default one per ``TASK_BYTES`` of input files.

    The input is returned unchanged if the partition count does not exceed the default parallelism.
    """
    tasks = estimate_task_count(rows) if tasks is None else tasks
    return (
        rows.repartition(tasks, *keys)
        if tasks > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap scan partitions at ``SCAN_BYTES`` for actions in this context, unless the session already sets a size.

    A map task with many shuffle partitions sorts its output in memory. With nested records, a scan partition of
    Spark's default size would not fit.
    """
    if spark.conf.get(_SCAN_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SCAN_SETTING, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_SCAN_SETTING)
