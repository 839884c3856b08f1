"""The partition count for history chunks scales with the input file size."""

from hazecast.operators import sizing
from hazecast.plans.staging import history_features
from tests.support import hour, collect_sorted_rows, write_inputs


def test_feature_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, tiny_chunks
):
    records = [
        {"city_id": city, "ts": hour(h), "pm25": h % 89 + city}
        for city in range(3)
        for h in range(300)
    ]
    data_dir = write_inputs(tmp_path, hourly_master=records)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    expected = collect_sorted_rows(history_features(spark, data_dir))
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        (tmp_path / "hourly_master.parquet").stat().st_size / (num_tasks - 0.5),
    )
    features = history_features(spark, data_dir)
    assert features.rdd.getNumPartitions() == num_tasks
    assert collect_sorted_rows(features) == expected and len(expected) == 3 * 204
