"""Test ridge against its closed-form solution, and time series models for accuracy and against reference results."""

import numpy as np
import pytest

from hazecast.features.definitions import FEATURES
from hazecast.plans import models
from tests.support import hour, rmse, run_reference_query, table, write_inputs


def fit_closed_form(train_df):
    names = [name for name in FEATURES if train_df[name].notna().any()]
    x = train_df[names].to_numpy(float)
    y = train_df.target.to_numpy()
    is_constant = np.ptp(x, axis=0) == 0
    center = x.mean(axis=0)
    scale = np.where(is_constant, 1, x.std(axis=0))
    z = np.where(is_constant, 0, (x - center) / scale)
    weights = np.linalg.solve(z.T @ z + np.eye(len(names)), z.T @ (y - y.mean()))
    return names, center, scale, weights, y.mean()


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_pooled_ridge_matches_closed_form(spark, data_dir):
    names, center, scale, weights, intercept = fit_closed_form(
        run_reference_query(data_dir, "training_matrix").query("split == 'train'")
    )
    result = {
        row.feature: tuple(row)[1:]
        for row in models.ridge_fit(spark, data_dir).collect()
    }
    assert result.pop("intercept") == (None, None, pytest.approx(intercept))
    assert result == {
        name: pytest.approx(values, abs=1e-8)
        for name, values in zip(names, zip(center, scale, weights))
    }


def test_empty_training_set_returns_no_coefficients(spark, tmp_path):
    short_history = [{"city_id": 1, "ts": hour(h), "pm25": 5} for h in range(97)]
    assert models.ridge_fit(
        spark, write_inputs(tmp_path, hourly_master=short_history)
    ).isEmpty()


def test_ridge_per_city_and_stage_matches_closed_form(
    cluster_like, data_dir, tiny_chunks
):
    features = run_reference_query(data_dir, "build_features_leak_free").sort_values(
        "ts"
    )
    stages = run_reference_query(data_dir, "walk_forward_folds").query(
        "fit_rows > 0 and scored_rows > 0"
    )
    result = {
        (row.city_id, row.stage): row
        for row in models.ridge_city_cv(cluster_like, data_dir).collect()
    }
    assert len(result) == len(stages)
    for stage in stages.itertuples():
        city_df = features[features.city_id == stage.city_id]
        names, center, scale, weights, intercept = fit_closed_form(
            city_df[: stage.fit_rows]
        )
        eval_df = city_df[stage.fit_rows : stage.fit_rows + stage.scored_rows]
        errors = (
            intercept
            + (eval_df[names].to_numpy(float) - center) / scale @ weights
            - eval_df.target
        )
        r2 = (
            1 - rmse(errors) ** 2 / eval_df.target.var(ddof=0)
            if eval_df.target.nunique() > 1
            else None
        )
        expected = (
            stage.fit_rows,
            stage.scored_rows,
            rmse(errors),
            errors.abs().mean(),
            r2,
        )
        assert result[stage.city_id, stage.stage][2:] == pytest.approx(
            expected, rel=1e-9
        )


@pytest.fixture(scope="module")
def daily_wave(spark):
    """Return three cities with the same daily seasonality at different levels, plus a 3-row and a 1-row city."""
    rng = np.random.default_rng(0)
    rows_per_city = {1: 900, 2: 900, 4: 900, 5: 3, 6: 1}
    records = [
        {
            "city_id": city,
            "ts": hour(h),
            "pm25": 30
            * city
            * np.exp(0.5 * np.sin(h / 12 * np.pi) + rng.normal(0, 0.05)),
        }
        for city, size in rows_per_city.items()
        for h in range(size)
    ]
    return table(spark, "hourly_master", records)


def test_seasonal_model_accuracy_on_sample_tables(spark, medium_tables):
    result = models.seasonal_trend_forecast(spark, medium_tables).toArrow().to_pandas()
    history = (
        run_reference_query(medium_tables, "usable_hours")
        .sort_values("ts")
        .groupby("city_id")
        .pm25
    )
    training_means = history.apply(lambda values: values[: len(values) * 4 // 5].mean())
    assert len(result) == sum(
        size - size * 4 // 5 for size in history.size() if size >= 3
    )
    assert result.predicted.between(result.lower_bound, result.upper_bound).all()
    assert result.actual.between(result.lower_bound, result.upper_bound).mean() > 0.8
    baseline_mae = (result.actual - result.city_id.map(training_means)).abs().mean()
    assert (result.actual - result.predicted).abs().mean() < 1.1 * baseline_mae
    values = result[["actual", "predicted"]]
    intraday_deviations = values - values.groupby(
        [result.city_id, result.ts.dt.date]
    ).transform("mean")
    assert (intraday_deviations.actual * intraday_deviations.predicted > 0).mean() > 0.7


def test_series_models_are_ranked_by_backtest_rmse(spark, awkward_tables):
    scores = (
        models.series_model_scores(spark, awkward_tables)
        .toPandas()
        .sort_values(["city_id", "place"])
    )
    backtest = run_reference_query(awkward_tables, "rolling_origin_backtest").dropna()
    expected = (
        (backtest.predicted - backtest.actual)
        .groupby(backtest.city_id)
        .agg(rmse)
        .to_dict()
    )
    assert scores.query("model == 'same_hour_median'").set_index(
        "city_id"
    ).rmse.to_dict() == pytest.approx(expected)
    assert (
        scores.groupby("city_id").rmse.is_monotonic_increasing.all()
        and scores.model.nunique() == 3
    )
