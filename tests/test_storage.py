import shutil
from datetime import date
from types import SimpleNamespace

import pytest

from hazecast.errors import ConcurrentWriteError, ConfigurationError, MissingInputError
from hazecast.operators.frames import records_to_df
from hazecast.storage import files
from hazecast.storage.periods import PeriodPartitioning
from hazecast.storage.scratch import materialize, shared_folder
from hazecast.storage.table import Table, read_table
from tests.support import hour, collect_sorted_rows

SCHEMA = "ts timestamp, x int"
DAILY_PERIODS = PeriodPartitioning("ts", days=1)


@pytest.fixture
def rows(spark):
    return lambda values: records_to_df(
        spark, [{"ts": hour(offset), "x": x} for offset, x in values.items()], SCHEMA
    )


def collect_values(df):
    return [x for _, x in collect_sorted_rows(df)]


def test_table_is_empty_until_written_then_readable_by_path(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), SCHEMA)
    assert table.read().isEmpty()
    with pytest.raises(MissingInputError, match="cleaned table"):
        read_table(spark, table.path, SCHEMA, "cleaned table")
    table.append(rows({0: 1}), {"first": 1})
    table.append(rows({1: 2}), {"second": 2})
    assert collect_values(read_table(spark, table.path, SCHEMA)) == [1, 2]
    assert table.version().notes == {"first": 1, "second": 2}


def test_reader_keeps_snapshot_after_overwrite(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, DAILY_PERIODS)
    table.overwrite(rows({0: 1, 30: 2}))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.where("x = 2"))
    assert (collect_values(snapshot_df), collect_values(table.read())) == ([1, 2], [2])


def test_merge_preserves_min_and_max_sentinel_timestamps(spark, tmp_path):
    def make_sentinel_df(x):
        timestamps_sql = "array(timestamp('0001-01-01T00:00:00Z'), timestamp('9999-12-31T23:00:00-05:00'))"
        return spark.sql(f"SELECT explode({timestamps_sql}) AS ts, {x} AS x")

    make_sentinel_df(1).write.parquet(str(tmp_path / "seed"))
    table = Table(
        spark,
        str(tmp_path / "t"),
        SCHEMA,
        PeriodPartitioning("ts", days=7),
        str(tmp_path / "seed"),
    )
    table.merge(
        make_sentinel_df(2),
        lambda existing_df, incoming_df: existing_df.union(incoming_df),
    )
    assert collect_sorted_rows(table.read(), "x") == [(1,), (1,), (2,), (2,)]


def test_rewrite_can_empty_a_partition(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, DAILY_PERIODS)
    table.overwrite(rows({0: 1, 24: 2}))
    table.rewrite([date(2025, 2, 1)], lambda existing_df: existing_df.where("false"))
    assert collect_values(table.read()) == [2]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, DAILY_PERIODS)
    table.overwrite(rows({0: 1, 24: 2}))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            table.read().selectExpr("ts", "if(x = 2, raise_error('stopped'), x) AS x")
        )
    assert collect_values(table.read()) == [1, 2]


def test_merge_fails_when_concurrent_writer_commits_first(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, DAILY_PERIODS)

    def merge_with_concurrent_append(existing_df, incoming_df):
        table.append(rows({0: 1}))
        return incoming_df

    with pytest.raises(ConcurrentWriteError):
        table.merge(rows({0: 2}), merge_with_concurrent_append)
    assert collect_values(table.read()) == [1]


def test_atomic_json_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "a" / "b.json")
    files.write_json_atomic(spark, path, {"name": "Città"})
    with pytest.raises(ConcurrentWriteError):
        files.write_json_atomic(spark, path, {})
    assert files.read_json(spark, path) == {"name": "Città"}
    assert files.list_names(spark, str(tmp_path / "a")) == ["b.json"]


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows({0: 1}), "check")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
