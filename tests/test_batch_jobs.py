"""Tests for batch job outputs, reporting, and handling of missing inputs and interrupted runs."""

from datetime import date

import pytest
from hazecast.jobs import serve
from hazecast.plans import sql
from hazecast.sources.inputs import input_path, read_input
from hazecast.storage import files
from hazecast.storage.table import Table, read_table
from tests.support import hour, collect_sorted_rows, run_reference_query, table

SUNDAY = date(2025, 3, 30)


def test_promotion_is_idempotent(spark, awkward_tables, tmp_path):
    versions = serve.version_table(
        spark, str(tmp_path / "versions"), input_path(awkward_tables, "model_versions")
    )
    runs_df = read_input(spark, awkward_tables, "training_runs")
    assert not serve.run_promotion(versions, runs_df).where("promoted").isEmpty()
    assert serve.run_promotion(versions, runs_df).where("promoted").isEmpty()
    expected = run_reference_query(awkward_tables, "registry_alias_update")[
        ["city_id", "version", "alias_after"]
    ]
    assert collect_sorted_rows(
        versions.read(), "city_id", "version", "alias"
    ) == sorted(expected.itertuples(index=False))


def test_every_request_is_scored_or_quarantined(spark, awkward_tables, tmp_path):
    scored_df = serve.run_request_scoring(
        spark, awkward_tables, str(tmp_path / "answers"), str(tmp_path / "aside")
    )
    quarantined_df = read_table(
        spark, str(tmp_path / "aside"), "request_id bigint, status string"
    )
    expected = run_reference_query(awkward_tables, "stream_score_requests")[
        ["request_id", "status"]
    ]
    assert collect_sorted_rows(
        quarantined_df.union(scored_df.selectExpr("request_id", "'ok'"))
    ) == sorted(expected.itertuples(index=False))


def test_rerun_overwrites_only_forecasts_for_same_hour(spark, small_tables, tmp_path):
    for now in ("2025-02-20T05:20", "2025-02-20T06:00Z", "2025-02-20T07:59+02:00"):
        assert (
            serve.run_city_forecasts(
                spark, small_tables, str(tmp_path / "forecasts"), now
            ).count()
            == 3
        )
    times = collect_sorted_rows(
        read_table(spark, str(tmp_path / "forecasts"), "prediction_time timestamp")
    )
    assert [time.hour for (time,) in times] == [5, 5, 5, 6, 6, 6]
