"""Test multi-source and stateful streams, restarting from the checkpoint for each micro-batch."""

import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from hazecast.storage.table import Table
from hazecast.streaming.city_state import TRACKED_COLUMNS, CityState
from tests.support import hour

# Stub champion model: adds 1 if the previous hour's PM2.5 is above 10, and 100 if humidity is missing.
CHAMPION = {
    "city_id": 1,
    "version": "1",
    "run_id": "run",
    "alias": "champion",
    "base_score": 0,
}
CHAMPION["trees"] = [
    {"feature": "pm25_lag_1h", "threshold": 10, "low": 0, "high": 1, "missing": 0},
    {"feature": "humidity", "threshold": 0, "low": 0, "high": 0, "missing": 100},
]
RUN = {"run_id": "run", "metrics": [{"name": "test_rmse", "value": 3}]}


@contextmanager
def stopping_after_write_to(name):
    original_publish = Table._publish

    def publish_then_fail(table, *args):
        original_publish(table, *args)
        if table.path.endswith(name):
            raise RuntimeError("stopped in mid-batch")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped in mid-batch"
    ):
        patch.setattr(Table, "_publish", publish_then_fail)
        yield


def forecast(forecast_id, hour_offset, value=10):
    return {
        "forecast_id": forecast_id,
        "forecast_time": hour(hour_offset),
        "pm25_predicted": value,
    }


def row(event_hour, ingest_hour=0, **values):
    return {
        "row_id": 1000 * ingest_hour + event_hour,
        "ts": hour(event_hour),
        "ingested_at": hour(ingest_hour),
        **values,
    }


def test_city_state_size_stays_bounded():
    state = CityState.load()
    for day in range(100):
        batch = pd.DataFrame(
            {"hour": 24 * day + np.arange(24), "arrival": day, "row_id": 0}
        )
        batch[TRACKED_COLUMNS] = np.nan if day else 1.0
        list(state.receive(batch, delay_hours=6))
        list(state.release())
        state = CityState.load(*state.dump())
    assert (
        list(state.recent.index) == [23, *range(2400 - 78, 2400)]
        and len(state.waiting) == 6
    )
