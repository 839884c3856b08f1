"""Approximate quantile queries: estimates are within the rank error bound, and all other values are exact."""

from itertools import pairwise

import numpy as np
import pytest

from hazecast.plans import features, feeds, sql
from hazecast.settings import POLLUTANTS
from tests.support import connect_duckdb, write_inputs


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_pollutant_quartiles_and_outliers(spark, data_dir):
    records = connect_duckdb(data_dir).sql(sql.render_statement("sensor_records")).df()
    result = feeds.iqr_outliers_approx(spark, data_dir).collect()
    assert sorted(row.pollutant for row in result) == sorted(POLLUTANTS)
    for row in result:
        values = records.value[records.pollutant == row.pollutant].dropna()
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert row.value_count == len(values)
        assert (
            row.upper_fence - row.q3
            == pytest.approx(1.5 * (row.q3 - row.q1))
            == row.q1 - row.lower_fence
        )
        assert (
            row.outlier_count
            == (~values.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_time_split_boundaries_and_row_counts(cluster_like, data_dir):
    times = connect_duckdb(data_dir).sql(sql.render_statement("usable_hours")).df().ts
    result = features.time_split_approx(cluster_like, data_dir).toArrow().to_pylist()
    assert [row["segment"] for row in result] == [
        "base",
        *(f"fold_{k}" for k in range(1, 6)),
        "test",
    ]
    assert result[0]["from_ts"] == times.min()
    for row, probability in zip(result[1:], np.linspace(0.4, 0.8, 6)):
        assert_near_quantile(row["from_ts"], times, probability)
    row_offsets = [(times < row["from_ts"]).sum() for row in result] + [len(times)]
    assert [row["row_count"] for row in result] == [
        end - start for start, end in pairwise(row_offsets)
    ]


def test_empty_history_has_no_split_boundaries(spark, tmp_path):
    assert features.time_split_approx(
        spark, write_inputs(tmp_path, hourly_master=[])
    ).isEmpty()
