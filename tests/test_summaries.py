"""Tests for refreshing stored monthly summaries and estimating quartiles from them over any time span."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hazecast.history import summaries
from hazecast.plans import quality
from hazecast.settings import MEASURES
from tests.support import NAN, hour, collect_sorted_rows, run_reference_query, table


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_quartiles_are_within_rank_error_for_every_calendar_span(
    cluster_like, request, tables
):
    data_dir = request.getfixturevalue(tables)
    long_pdf = (
        run_reference_query(data_dir, "stored_hours")
        .melt(["city_id", "ts"], list(MEASURES), "measure")
        .dropna()
    )
    timestamps = long_pdf.ts.dt.tz_localize(None)
    expected = {}
    starts = {
        span: timestamps.dt.to_period(span[0].upper()).dt.start_time
        for span in ("month", "quarter", "year")
    }
    starts["all"] = (
        starts["month"].groupby([long_pdf.city_id, long_pdf.measure]).transform("min")
    )
    for span, start in starts.items():
        for (city_id, measure, day), values in long_pdf.value.groupby(
            [long_pdf.city_id, long_pdf.measure, start]
        ):
            expected[city_id, measure, span, pd.Timestamp(day).date()] = (
                values.to_numpy()
            )
    actual = quality.span_outlier_fences(cluster_like, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    for row in actual:
        values = expected[row[:4]]
        fence_margin = 1.5 * (row.q3 - row.q1)
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            assert np.mean(values < estimate) - summaries.RANK_ERROR <= quantile
            assert np.mean(values <= estimate) + summaries.RANK_ERROR >= quantile
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_margin,
            row.q3 + fence_margin,
        )
        assert row.has_outliers == (
            values.min() < row.lower_fence or values.max() > row.upper_fence
        )


def test_refresh_replaces_only_recent_months_and_range_query_reads_only_summaries(
    spark, tmp_path
):
    def make_master_df(*rows):
        return table(
            spark,
            "hourly_master",
            [{"city_id": 1, "ts": hour(24 * day), **values} for day, values in rows],
        )

    summary_table = summaries.summary_table(spark, str(tmp_path / "summaries"))
    summaries.refresh_summaries(
        summary_table,
        make_master_df((-400, {"co": 9}), (-1, {"co": 1}), (0, {"co": 2, "o3": 2})),
    )
    corrected_df = make_master_df(
        (-1, {"co": 77}), (0, {"co": 3, "o3": NAN}), (30, {"co": 5}), (31, {"co": 99})
    )
    summaries.refresh_summaries(summary_table, corrected_df, since=date(2025, 2, 14))
    fences_df = summaries.compute_range_fences(
        summary_table.read(), date(2025, 1, 20), date(2025, 3, 1)
    )
    assert collect_sorted_rows(fences_df) == [(1, "co", 4, 1, 99, 1, 5, -5, 11, True)]
    assert summary_table.read().count() == 4 and all(
        "/summaries/" in path for path in fences_df.inputFiles()
    )
