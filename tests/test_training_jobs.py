import json
import logging
import re

import numpy as np
import pandas as pd
import pytest

from hazecast.errors import EmptyStageError, MissingInputError, ModelNotFoundError
from hazecast.features.definitions import FEATURES
from hazecast.jobs.train import run_city_training, run_training
from hazecast.models.trees import TreeSettings
from hazecast.plans import models
from hazecast.plans.staging import stage_features
from hazecast.tracking.registry import Registry
from hazecast.tracking.runs import summarize_folds, build_leaderboards
from tests.support import (
    hour,
    rmse,
    collect_sorted_rows,
    run_reference_query,
    write_inputs,
)

# Each tree takes several Spark jobs, so keep the count low. With otherwise default settings,
# this many trees must still meet the accuracy thresholds.
NUM_TREES = 35
MINIMAL_TREE_SETTINGS = TreeSettings(n_estimators=3, max_depth=1)


@pytest.fixture(scope="module")
def trained(spark, medium_features, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("registry")))
    return registry, run_training(
        medium_features, registry, TreeSettings(n_estimators=NUM_TREES)
    )


def test_stages_use_expected_rows_and_beat_mean_baseline(trained, medium_tables):
    matrix_pdf = run_reference_query(medium_tables, "training_matrix")
    scores_by_stage = {row.stage: row for row in trained[1].stage_scores().collect()}
    assert list(scores_by_stage) == [
        *(f"fold_{k}" for k in range(1, 6)),
        "train",
        "test",
    ]
    for stage, row in scores_by_stage.items():
        eval_pdf = (
            matrix_pdf[matrix_pdf.fold == int(stage[-1])]
            if stage.startswith("fold")
            else matrix_pdf[matrix_pdf.split == stage]
        )
        train_pdf = (
            eval_pdf
            if stage == "train"
            else matrix_pdf[matrix_pdf.row_idx < eval_pdf.row_idx.min()]
        )
        assert (row.fit_rows, row.scored_rows) == (len(train_pdf), len(eval_pdf))
        assert row.baseline_rmse == pytest.approx(
            rmse(eval_pdf.target - train_pdf.target.mean())
        )
        assert row.r2 == pytest.approx(1 - row.rmse**2 / eval_pdf.target.var(ddof=0))
        assert row.mae <= row.rmse < row.baseline_rmse and 1 <= row.trees <= NUM_TREES
    assert scores_by_stage["test"].rmse < 0.8 * scores_by_stage["test"].baseline_rmse


def test_run_is_logged_with_feature_importance_report(trained):
    registry, result = trained
    (run_summary,) = summarize_folds(registry.runs.read()).collect()
    assert (run_summary.run_id, run_summary.fold_count) == (result.run.run_id, 5)
    assert run_summary.cv_std_rmse == pytest.approx(result.run.metrics["cv_std_rmse"])
    report_pdf = pd.read_csv(
        registry.report_path(run_summary.run_id, "feature_importance.csv")
    )
    assert sorted(report_pdf.feature) == sorted(FEATURES)
    assert report_pdf.importance.sum() == sum(
        (tree.feature >= 0).sum() for tree in result.model.trees
    )
    assert (
        report_pdf.importance.is_monotonic_decreasing
        and report_pdf.in_top_ten.sum() == 10
    )


def test_learning_curve_ends_at_early_stopping_iteration(trained):
    curve_pdf = trained[1].learning_curve().toPandas()
    best_iteration = curve_pdf.test_rmse.idxmin() + 1
    assert list(curve_pdf.iteration) == list(
        range(1, min(best_iteration + 30, NUM_TREES) + 1)
    )
    assert list(curve_pdf.iteration[curve_pdf.is_best]) == [best_iteration]
    assert curve_pdf.train_rmse.iloc[-1] < curve_pdf.train_rmse.iloc[0]


def test_improved_version_is_promoted_and_can_be_rolled_back(small_features, registry):
    def train(settings, **options):
        return run_training(
            small_features, registry, settings, cross_validate=False, **options
        )

    first_result = train(MINIMAL_TREE_SETTINGS, run_id="first")
    assert (
        first_result.version
        == train(MINIMAL_TREE_SETTINGS, run_id="first").version
        == "1"
    )
    registry.promote()
    unregistered_result = train(MINIMAL_TREE_SETTINGS, register=False)
    assert unregistered_result.version is None and list(unregistered_result.stages) == [
        "train",
        "test",
    ]
    assert train(TreeSettings(n_estimators=40)).version == "2"
    assert registry.promote().first().decision == "improved"
    assert collect_sorted_rows(registry.versions.read(), "version", "alias") == [
        ("1", "challenger"),
        ("2", "champion"),
    ]
    registry.set_alias("champion", "1")
    assert (
        len(registry.load().trees) == len(first_result.model.trees) <= 3
        and registry.runs.read().count() == 3
    )
    with pytest.raises(ModelNotFoundError):
        registry.set_alias("champion", "3")


def test_training_requires_non_empty_feature_table(spark, tmp_path, registry):
    def write_feature_table(num_hours):
        master_rows = [
            {"city_id": 1, "ts": hour(offset), "pm25": offset}
            for offset in range(num_hours)
        ]
        return stage_features(
            spark, write_inputs(tmp_path / str(num_hours), hourly_master=master_rows)
        )

    with pytest.raises(MissingInputError, match="feature table"):
        run_training(str(tmp_path / "absent"), registry)
    with pytest.raises(EmptyStageError):
        run_training(write_feature_table(96), registry)
    two_sample_scores_df = run_training(
        write_feature_table(98), registry
    ).stage_scores()
    assert collect_sorted_rows(two_sample_scores_df, "stage", "fit_rows", "rmse") == [
        ("fold_5", 0, None),
        ("test", 1, 1),
        ("train", 1, 0),
    ]


def test_pooled_model_forecasts_every_request_and_beats_mean_baseline_out_of_sample(
    spark, medium_tables
):
    fast_settings = TreeSettings(n_estimators=12, learning_rate=0.25)
    forecasts_pdf = (
        models.pooled_request_forecasts(spark, medium_tables, fast_settings)
        .toArrow()
        .to_pandas()
    )
    assert sorted(forecasts_pdf.request_id) == sorted(
        run_reference_query(medium_tables, "accepted_requests").request_id
    )
    assert forecasts_pdf.pm25_predicted.notna().all() and set(
        forecasts_pdf.model_version
    ) == {"1"}
    training_end = (
        run_reference_query(medium_tables, "training_matrix")
        .query("split == 'train'")
        .ts.max()
    )
    holdout_pdf = forecasts_pdf[forecasts_pdf.prediction_time > training_end]
    labeled_pdf = holdout_pdf.merge(
        run_reference_query(medium_tables, "usable_hours").rename(
            columns={"ts": "forecast_time"}
        )
    )
    assert (
        len(labeled_pdf) > 500
        and rmse(labeled_pdf.pm25_predicted - labeled_pdf.pm25)
        < 0.8 * labeled_pdf.pm25.std()
    )
