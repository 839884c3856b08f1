"""End-to-end tests of training, serving and monitoring with the library's own models."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from hazecast.jobs.train import run_interval_training
from hazecast.models.trees import TreeSettings
from hazecast.plans import models
from hazecast.storage.table import read_table
from tests.support import hour, rmse

# Each tree takes several Spark jobs, so these tests use fewer trees and a higher learning rate.
FAST_TREE_SETTINGS = TreeSettings(n_estimators=12, learning_rate=0.25)


def test_weekly_promotion_compares_new_model_with_current_champion(spark, small_tables):
    weeks = sorted(
        models.weekly_promotion_cycle(
            spark, small_tables, TreeSettings(n_estimators=2)
        ).collect()
    )
    assert [(week.run_date.day, week.new_version) for week in weeks] == [
        (16, "1"),
        (23, "2"),
        (30, "3"),
    ]
    champion = None
    challenger = None
    rmse_by_version = {week.new_version: week.new_rmse for week in weeks}
    for week in weeks:
        assert (week.champion_version, week.champion_rmse) == (
            champion,
            rmse_by_version.get(champion),
        )
        expected = (
            "first"
            if not champion
            else (
                "improved"
                if week.new_rmse <= 0.96 * rmse_by_version[champion]
                else "kept"
            )
        )
        if week.promoted:
            champion, challenger = week.new_version, champion
        assert (week.decision, week.promoted) == (expected, expected != "kept")
        assert (week.champion_after, week.challenger_after) == (champion, challenger)
