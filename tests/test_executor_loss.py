"""Results are unchanged when shuffle output is lost mid-job, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from hazecast.models.trees import TreeSettings
from hazecast.plans.catalog import QUERIES
from tests.support import assert_same_table


def remove_map_outputs(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))


@contextmanager
def losing_shuffles(spark, every_jobs):
    """Unregister all map outputs every `every_jobs` jobs. Yield a live list of the job ID at each removal."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_shuffle_loss():
        while not stop_event.wait(0.02):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every_jobs
            ):
                remove_map_outputs(spark)
                affected_job_ids.append(job_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["training_matrix", "train_forecaster", "stream_sensor_hourly"]
)
def test_shuffle_loss_does_not_change_results(spark, small_tables, name):
    options = (
        {"settings": TreeSettings(n_estimators=2)} if name == "train_forecaster" else {}
    )
    expected = QUERIES[name](spark, small_tables, **options).toArrow()
    with losing_shuffles(spark, every_jobs=15 if options else 3) as affected_job_ids:
        actual = QUERIES[name](spark, small_tables, **options).toArrow()
    assert affected_job_ids
    assert_same_table(actual, expected)


def test_simulated_shuffle_loss_triggers_recomputation(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_partition_reads(batches):
        reads.add(1)
        yield from batches

    counts = (
        spark.range(10, numPartitions=2)
        .mapInArrow(count_partition_reads, "id bigint")
        .groupBy("id")
        .count()
    )
    expected = counts.collect()
    assert (counts.collect(), reads.value) == (expected, 2)
    remove_map_outputs(spark)
    assert (counts.collect(), reads.value) == (expected, 4)
