"""The partition count for merging a table's deltas scales with the input file size."""

from hazecast.history.master import UpsertMode, master_table, write_hours
from hazecast.operators import sizing
from tests.support import hour, collect_sorted_rows, table, write_records


def test_large_merge_scales_partition_count_without_changing_results(
    spark, tmp_path, monkeypatch
):
    seed_records = [
        {"city_id": city, "ts": hour(0), "pm25": 1, "co": 1}
        for city in (None, 1, 2, 2, 3)
    ]
    master = master_table(
        spark,
        str(tmp_path / "master"),
        write_records(tmp_path / "a seed", "hourly_master", seed_records),
    )
    for mode, city in (
        (UpsertMode.ROW, None),
        (UpsertMode.COLUMN, 1),
        (UpsertMode.ROW, 4),
    ):
        write_hours(
            master,
            table(
                spark, "hourly_master", [{"city_id": city, "ts": hour(0), "pm25": 5}]
            ),
            mode,
        )
    num_tasks = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.estimate_input_bytes(master.read()) / (num_tasks - 0.5),
    )
    assert master.read().rdd.getNumPartitions() >= num_tasks
    expected = [(None, 5, None), (1, 5, 1), (2, 1, 1), (3, 1, 1), (4, 5, None)]
    assert collect_sorted_rows(master.read(), "city_id", "pm25", "co") == expected
