"""Tests that the partition count scales with input size, bounding task size without changing results."""

import pytest

from hazecast.history.merge import FEEDS, HourlyFeeds
from hazecast.operators import sizing
from hazecast.sources.inputs import read_input
from tests.support import hour, collect_sorted_rows, table, write_inputs


@pytest.mark.parametrize("feed", ["weather", "grid"])
def test_parse_and_merge_scale_beyond_default_parallelism(
    spark, tmp_path, monkeypatch, feed
):
    hourly = {
        "time": [f"{hour(offset):%Y-%m-%dT%H:%M}" for offset in range(50)],
        "temperature_2m": list(range(50)),
    }
    entries = [
        {"dt": int(hour(offset).timestamp()), "components": {"pm2_5": offset}}
        for offset in range(50)
    ]
    responses = [
        {
            "response_id": n,
            "city_id": n % 2 or None,
            "hourly": hourly,
            "entries": entries,
        }
        for n in range(3)
    ]
    table_name, parse, _ = FEEDS[feed]
    data_dir = write_inputs(tmp_path, **{table_name: responses})
    num_partitions = spark.sparkContext.defaultParallelism + 9
    raw_df = read_input(spark, data_dir, table_name)
    expected = collect_sorted_rows(HourlyFeeds.read(spark, data_dir).merged())
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.estimate_input_bytes(raw_df) / (num_partitions - 0.5),
    )
    merged_df = HourlyFeeds.read(spark, data_dir).merged()
    assert (
        parse(raw_df).rdd.getNumPartitions()
        == merged_df.rdd.getNumPartitions()
        == num_partitions
    )
    assert collect_sorted_rows(merged_df) == expected and len(expected) == 100
