"""Per-city streaming state used to close hours: a few days of measurements and the hours that are still open."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from hazecast.features.definitions import CONDITION_FEATURES, MAX_LOOKBACK_HOURS
from hazecast.features.point_in_time import CONDITION_GROUPS
from hazecast.operators.tasks import register_module_by_value
from hazecast.schemas import MEASURE_FIELDS
from hazecast.settings import MEASURES

TRACKED_COLUMNS = ["pm25", *CONDITION_FEATURES]

# Times are integers here: hours are epoch hours, arrivals are epoch microseconds. The sentinel sorts seed rows first.
MIN_HOUR_SENTINEL = -(1 << 62)

STATE_SCHEMA = "closed_through long, waiting binary, hours binary, measures binary"
EVENT_SCHEMA = (
    f"city_id long, kind string, hour long, arrival long, row_id long, {MEASURE_FIELDS}"
)

# Event kinds: an hour's first on-time row, a row for an already closed hour, a newly closed hour, and its feature history.
OPENED = "opened"
LATE = "late"
CLOSED = "closed"
HISTORY = "history"


@dataclass
class CityState:
    """State for one city: the latest value of each measure by hour (``recent``) and open streamed hours (``waiting``)."""

    closed_through: int
    waiting: np.ndarray
    recent: pd.DataFrame

    @classmethod
    def load(
        cls, closed_through=MIN_HOUR_SENTINEL, waiting=b"", hours=b"", measures=b""
    ) -> "CityState":
        values = np.frombuffer(measures).reshape(-1, len(TRACKED_COLUMNS))
        recent = pd.DataFrame(
            values,
            pd.Index(np.frombuffer(hours, np.int64), name="hour"),
            TRACKED_COLUMNS,
        )
        return cls(closed_through, np.frombuffer(waiting, np.int64), recent)

    def dump(self) -> tuple:
        arrays = (
            self.waiting,
            self.recent.index.to_numpy(np.int64),
            self.recent.to_numpy(np.float64),
        )
        return int(self.closed_through), *(array.tobytes() for array in arrays)

    def receive(self, pdf: pd.DataFrame, delay_hours: int) -> Iterator[pd.DataFrame]:
        """Apply rows to the state in arrival order. Rows with the same arrival time cannot make each other late."""
        pdf = pdf.sort_values(["arrival", "row_id"])
        hours = pdf.hour.to_numpy()
        arrivals = pdf.arrival.to_numpy()
        cutoff_hours = np.maximum.accumulate(
            np.append(self.closed_through, hours - delay_hours)
        )
        is_late = hours <= cutoff_hours[np.searchsorted(arrivals, arrivals)]
        opened_hours = np.setdiff1d(
            hours[~is_late & (arrivals != MIN_HOUR_SENTINEL)], self.waiting
        )
        self.closed_through, self.waiting = cutoff_hours[-1], np.union1d(
            self.waiting, opened_hours
        )
        self.recent = (
            pd.concat([self.recent, pdf[~is_late].set_index("hour")[TRACKED_COLUMNS]])
            .groupby("hour")
            .last()
        )
        yield pdf[is_late].assign(kind=LATE)
        yield pd.DataFrame({"hour": opened_hours, "kind": OPENED})

    def release(self) -> Iterator[pd.DataFrame]:
        """Emit newly closed hours with their history, then evict state that later hours no longer need."""
        closed_hours, self.waiting = np.split(
            self.waiting, [np.searchsorted(self.waiting, self.closed_through, "right")]
        )
        if len(closed_hours):
            yield pd.DataFrame({"hour": closed_hours, "kind": CLOSED})
            yield self.recent.reset_index().assign(kind=HISTORY)
        expired = self.recent[
            self.recent.index <= self.closed_through - MAX_LOOKBACK_HOURS
        ]
        last_known = [
            expired.index[expired[list(columns)].notna().any(axis=1)][-1:]
            for columns in CONDITION_GROUPS.values()
        ]
        self.recent = self.recent.drop(
            np.setdiff1d(expired.index, np.concatenate(last_known))
        )


def update_city_state(
    key: tuple,
    pdf_iter: Iterable[pd.DataFrame],
    state: GroupState,
    delay_hours: int,
    timeout_hours: int | None,
) -> Iterator[pd.DataFrame]:
    """Update a city's state for one micro-batch and yield its events. On timeout, close all of its open hours."""
    city_state, events = CityState.load(*(state.get if state.exists else ())), []
    if state.hasTimedOut:
        city_state.closed_through = city_state.waiting.max(
            initial=city_state.closed_through
        )
    else:
        pdf = pd.concat(pdf_iter, ignore_index=True).drop(columns="ingested_at")
        events += city_state.receive(pdf, delay_hours)
        if timeout_hours is not None and len(city_state.waiting):
            timeout_at_ms = int(pdf.arrival.max()) // 1000 + timeout_hours * 3_600_000
            state.setTimeoutTimestamp(
                max(timeout_at_ms, state.getCurrentWatermarkMs() + 1)
            )
    events += city_state.release()
    state.update(city_state.dump())
    defaults = dict.fromkeys(MEASURES, np.nan) | {
        "city_id": key[0],
        "arrival": 0,
        "row_id": 0,
    }
    if events := [
        pd.DataFrame(defaults | dict(event.items())) for event in events if len(event)
    ]:
        yield pd.concat(events, ignore_index=True)


register_module_by_value(__name__)
