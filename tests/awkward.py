"""Small versions of all input tables, dominated by edge cases.

All data is synthetic, including the deliberately malformed timestamps, CSV files and lists.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from hazecast import schemas
from hazecast.features.definitions import FEATURES
from hazecast.settings import GRID_MEASURES, MEASURES, PHYSICAL_BOUNDS, WEATHER_MEASURES
from tests.support import NAN, hour, write_inputs

RUN_TIME = datetime(2025, 3, 30, tzinfo=UTC)

CITY_COORDINATES = {
    1: (16.8, 96.1),
    2: (16.9, 96.2),
    3: (-16.5, 179.95),
    4: (89.95, 10.0),
    5: (0.0, 0.0),
    6: (-60.0, -30.0),
}

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-03-1",
    "2025-02-30T04:00:00Z",
    "2025-03-24T24:00:00Z",
    "2025-03-24T10:00:60Z",
    "2025-03-24 10:00:00Z",
    "2025-03-24T10:00Z",
    " 2025-03-24T10:00:00Z",
    "2025-03-24T10:00:00Z\n",
    "2025-03-24t10:00:00z",
    "2025-03-24T10:00:00+0100",
    "2025-03-24",
]

INDEX_FILES = [
    None,
    "",
    " \r\n\t\n",
    "date,pm25",
    "date,pm25\n",
    "day,pm25\n2025-03-01,10",
    "date,pm2.5\n2025-03-01,10",
    "\ndate,pm25\n2025-03-01,10",
    "pm25,date,PM25,DATE\n10,2025-03-02,99,2025-03-09",
    " Date\t, PM25 \r\n3/1/2025, 0\r\n03/02/2025,50\r\n\r\n 3/3/2025 ,50.5\r\n3/4/2025,51\r\n3/5/2025,500\r\n",
    "date,pm25\n2025-03-24,501\n2025-03-24,-1\n2025-03-24,77\n2025-03-24,77\n2025-03-24,+120.25\n2025-03-25,NaN",
    "o3,date,pm25\n1,2025-02-29,10\n1,2/30/2025,10\n1,13/1/2025,10\n1,2025-3-1,10\n1\n,,\n1,2025-03-06\n1,2/29/2024,.5",
    "date,pm25\n2025-03-07,N/A\n2025-03-07, n/a\n2025-03-07,-\n2025-03-07,--",
    "date,pm25\n2025-03-07,NA\n2025-03-07,1e2\n2025-03-07,5d\n2025-03-29,160",
]

REQUEST_TEXTS = [
    "",
    "tomorrow",
    "2025-02-05",
    "2025-02-05T10",
    "2025-02-05T10:00",
    "2025-02-05 10:00:00.5",
    "2025-02-30T10:00",
    "2025-02-05T10:00Z",
    "2025-02-05 10:00-03:30",
    "2025-02-05T10:00.5Z",
    "2025-02-05T10:00:00.1234567Z",
    "2025-02-05T24:00Z",
    "2025-02-05T10:60Z",
    "2025-02-05T10:00:60Z",
    "2025-02-05T10:00+18:00",
    "2025-02-05T10:00+18:01",
    "2025-02-05T10:00-18:00",
    "2025-02-05T10:00+05:60",
    "2025-02-05T10:00z",
    " 2025-02-05T10:00Z",
    "2025-02-05T10:00Z\n",
    "2025-02-05T10:00:Z",
    "٢٠٢٥-02-05T10:00Z",
    "x" * 5000,
    "2020-12-01T00:00Z",
    "2020-11-30T23:59:59.999999Z",
    "2020-12-01T00:30+01:00",
    "0001-01-01T00:00Z",
    "2025-03-12T00:00Z",
    "2025-03-12T00:00:00.000001Z",
    "9999-12-31T23:59Z",
    "2025-03-08T12:00Z",
]

FEATURE_LISTS = [
    None,
    "",
    "[]",
    "['temperature', 'humi",
    "['temperature']",
    "['b','Temperature',  'b', 'month']",
    '["month"]',
    str([*FEATURES, "wind_direction"]),
]


class _EdgeCaseTableBuilder:
    def __init__(self):
        self.random = random.Random(7)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives, share=0.15):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def number(self, low=0.0, high=200.0, share=0.15):
        return self.mostly(
            round(self.random.uniform(low, high), 2), None, NAN, -999.0, share=share
        )

    def with_repeats(self, records):
        return records + self.random.sample(records, len(records) // 5)

    def measures(self, missing_measures=(), share=0.02):
        values = {}
        for name in MEASURES:
            low, high = PHYSICAL_BOUNDS.get(name, (0, 100))
            valid_value = round(self.random.uniform(low, min(high, low + 280)), 2)
            values[name] = self.mostly(
                valid_value, None, NAN, low, high, low - 0.01, high + 0.01, share=share
            )
        return values | dict.fromkeys(missing_measures, self.pick(None, NAN))

    def cities(self):
        return [
            {
                "city_id": city_id,
                "name": f"Città {city_id % 5}",
                "latitude": lat,
                "longitude": lon,
            }
            for city_id, (lat, lon) in CITY_COORDINATES.items()
        ]

    def stations(self):
        records = []
        for station_id in range(1, 260):
            lat, lon = CITY_COORDINATES[self.pick(1, 1, 1, 2, 3, 4, 5)]
            lon_jitter = 180 if lat > 89 else 0.3
            lon = (lon + self.random.uniform(-lon_jitter, lon_jitter) + 180) % 360 - 180
            coordinates = {
                "latitude": self.mostly(
                    lat + self.random.uniform(-0.3, 0.3), None, NAN, -999.0
                ),
                "longitude": lon,
            }
            sensors = [
                self.mostly(
                    {
                        "id": self.mostly(self.pick(1, 2, 3), None),
                        "parameter": self.mostly({"name": name}, None),
                    },
                    None,
                )
                for name in self.random.choices(
                    ["pm25", "PM25", "o3", " co", "so2", None], k=4
                )
            ]
            records.append(
                {
                    "station_id": station_id,
                    "name": self.mostly(f"Station {station_id}", None, ""),
                    "coordinates": self.mostly(coordinates, None, share=0.05),
                    "sensors": self.mostly(sensors, None, [], share=0.8),
                }
            )
        return self.with_repeats(records)

    def sensor_readings(self):
        records = []
        for _ in range(2500):
            days_back = self.pick(0, 7, 14, 21, 90)
            timestamp = (
                RUN_TIME
                - timedelta(days=days_back)
                + timedelta(minutes=15 * self.random.randint(-120, 40))
            )
            fraction = self.mostly("", ".5", ".000001")
            tz_suffix = self.mostly("Z", "", "+05:45", "-03:00")
            timestamp_text = f"{timestamp:%Y-%m-%dT%H:%M:%S}{fraction}{tz_suffix}"
            name = self.mostly(
                "pm25", "PM10", "co", "No2", "o3", "so2", "pm25 ", share=0.4
            )
            records.append(
                {
                    "city_id": self.pick(1, 1, 2, 99),
                    "station_id": self.random.randint(1, 40),
                    "sensor_id": self.pick(1, 2),
                    "pulled_at": RUN_TIME
                    + timedelta(days=self.pick(0, -7), microseconds=self.pick(0, 1)),
                    "page": self.pick(1, 2),
                    "period": self.mostly(
                        {
                            "datetime_from": {
                                "utc": self.mostly(
                                    timestamp_text, *MALFORMED_TIMESTAMPS
                                )
                            }
                        },
                        None,
                        {},
                        share=0.03,
                    ),
                    "value": self.mostly(self.number(), 999.9),
                    "parameter": self.mostly({"name": name}, None, {"name": ""}),
                    "param_name": self.mostly(name, None, "", "o3", share=0.3),
                }
            )
        return self.with_repeats(records)

    def answer(self, response_id):
        start = RUN_TIME - timedelta(days=self.pick(1, 5, 8, 13, 20, 366, 371))
        metadata = {
            "response_id": response_id,
            "city_id": self.pick(1, 2, 99),
            "pulled_at": RUN_TIME - timedelta(days=response_id % 2),
        }
        return metadata, [
            start + timedelta(hours=self.random.randint(0, 47)) for _ in range(40)
        ]

    def weather_responses(self):
        records = []
        for response_id in range(60):
            metadata, timestamps = self.answer(response_id)
            timestamp_texts = [
                self.mostly(
                    f"{ts:%Y-%m-%dT%H:%M}",
                    None,
                    "",
                    "2025-03-32T00:00",
                    "2025-03-20T10:00:00",
                )
                for ts in timestamps
            ]
            values_by_variable = {
                variable: self.mostly(
                    [self.number(share=0.5) for _ in range(self.pick(0, 30, 40, 50))],
                    None,
                )
                for variable in (
                    "temperature_2m",
                    "relative_humidity_2m",
                    "wind_speed_10m",
                    "surface_pressure",
                )
            }
            hourly = self.mostly(
                {"time": self.mostly(timestamp_texts, None, [])} | values_by_variable,
                None,
                share=0.05,
            )
            records.append(
                metadata
                | {
                    "wind_unit": self.pick(None, "m/s", "km/h", "KM/H"),
                    "hourly": hourly,
                }
            )
        return self.with_repeats(records)

    def grid_responses(self):
        records = []
        for response_id in range(60):
            metadata, timestamps = self.answer(response_id)
            entries = [
                {
                    "dt": self.mostly(
                        int(ts.timestamp()) + self.pick(0, 0, 1800, 3599), None, -1
                    ),
                    "components": self.mostly(
                        {
                            name: self.number()
                            for name in ("pm2_5", "pm10", "co", "no2", "o3")
                        },
                        None,
                    ),
                }
                for ts in timestamps
            ]
            records.append(
                metadata | {"entries": self.mostly([*entries, None], None, [])}
            )
        return self.with_repeats(records)

    def daily_index_files(self):
        return [
            {"file_id": file_id, "city_id": self.pick(1, 2, 99), "content": content}
            for file_id, content in enumerate(INDEX_FILES * 2)
        ]

    def hourly_master(self):
        histories = {
            1: ([*range(-30000, -29950), *range(-9000, -8990), *range(-100, 420)], ()),
            2: (range(0, 24 * 130, 24), GRID_MEASURES),
            3: (range(-2000, -1700), ("humidity", "co")),
            4: (range(20), ()),
            5: (range(60), ("pm25",)),
            7: (range(70), ()),
            8: (range(110), WEATHER_MEASURES),
            9: (range(3), MEASURES),
        }
        records = []
        for city_id, (hour_offsets, missing_measures) in histories.items():
            for hour_offset in hour_offsets:
                outage_measures = (
                    WEATHER_MEASURES
                    if hour_offset % 47 < hour_offset % 7 or 150 < hour_offset < 290
                    else ()
                )
                stuck_reading = {"pm25": 12.05} if 300 < hour_offset < 330 else {}
                if self.random.random() > 0.05:
                    records.append(
                        {"city_id": city_id, "ts": hour(hour_offset)}
                        | self.measures((*missing_measures, *outage_measures))
                        | stuck_reading
                    )
        return records

    def hourly_batches(self):
        records = [
            {
                "row_id": i * 20_000,
                "city_id": self.pick(1, 1, 1, 4, 6),
                "ts": hour(
                    self.mostly(
                        self.random.randint(380, 470), 10, 200, -8995, 870, share=0.4
                    )
                ),
                "ingested_at": hour(self.pick(1000, 1001, 1002)),
            }
            | self.measures(self.pick((), MEASURES[:10], MEASURES), share=0.3)
            for i in range(400)
        ]
        return self.with_repeats(records)

    def model_versions(self):
        def make_tree():
            leaves = {
                branch: round(self.random.uniform(-9, 9), 2)
                for branch in ("low", "high", "missing")
            }
            feature = self.mostly(self.pick(*FEATURES), "wind_direction", "Month")
            return {
                "feature": feature,
                "threshold": self.pick(0.50037, 2.0, 12.00037, 130.00037),
            } | leaves

        return [
            {
                "city_id": city_id,
                "version": str(version),
                "run_id": self.mostly(
                    f"run-{self.random.randint(0, 199)}", None, "unknown"
                ),
                "alias": (
                    None
                    if city_id == 3
                    else self.pick(None, "champion", "challenger", "Champion")
                ),
                "created_at": hour(-version),
                "base_score": self.pick(-3.0, 12.0, 60.25),
                "trees": [make_tree() for _ in range(self.mostly(25, 0, 1))],
            }
            for city_id in (1, 2, 3, 4, *range(6, 40))
            for version in self.random.sample(
                range(1, 120), 60 if city_id == 1 else self.pick(1, 2, 7)
            )
        ]

    def training_runs(self):
        def make_entries(pairs):
            entries = [
                {"name": name, "value": value}
                for name, value in pairs
                if self.random.random() > 0.03
            ]
            return self.mostly([None, *entries], None, [], share=0.04)

        records = []
        for i in range(500):
            fold_metrics = [
                (
                    f"cv_fold_{fold}_rmse",
                    self.mostly(self.pick(8, 9, 9.5, 12), None, NAN, share=0.02),
                )
                for fold in (3, 1, 2, 3, 4, 5)
            ]
            test_metrics = [
                (
                    "test_rmse",
                    self.mostly(
                        self.pick(25.0, 24.0, 23.5, 23.04, 10.0, 9.6),
                        None,
                        NAN,
                        0.0,
                        -1.0,
                    ),
                )
                for _ in range(2)
            ]
            params = [
                ("feature_cols", self.pick(*FEATURE_LISTS)),
                *(
                    (name, self.pick("4", "4.5", " 7 ", "four", "", None, "9" * 12))
                    for name in ("max_depth", "num_leaves") * 2
                ),
                *(
                    (name, self.pick("0.05", "5e-3", "1", "NaN", "1d", None))
                    for name in ("learning_rate", "subsample")
                ),
            ]
            records.append(
                {
                    "run_id": f"run-{i}",
                    "city_id": self.pick(1, 2),
                    "experiment": self.pick(
                        "tuning", "tuning", "tuning", "comparison", "training", "Tuning"
                    ),
                    "session_id": self.mostly(1, *range(2, 20), share=0.5),
                    "seq": self.random.randint(0, 60),
                    "run_name": self.pick("ridge", "boosted", None),
                    "status": self.pick(
                        "FINISHED", "FINISHED", "PRUNED", "FAILED", "finished"
                    ),
                    "started_at": hour(i),
                    "params": make_entries(params),
                    "metrics": make_entries(
                        [
                            *fold_metrics,
                            *test_metrics,
                            ("test_mae", self.number()),
                            ("cv_fold_6_rmse", 1.0),
                            (None, 1.0),
                        ]
                    ),
                }
            )
        return records

    def forecast_requests(self):
        offsets = (0, 0, 1, 1799_999_999, 1800_000_000, 1800_000_001, 3599_999_999)
        timestamps = [
            hour(self.random.randint(-110, 500) + self.mostly(0, -9000, -30000))
            + timedelta(microseconds=self.pick(*offsets))
            for _ in range(700)
        ]
        timestamp_texts = [*REQUEST_TEXTS, *(ts.isoformat() for ts in timestamps)]
        explicit_time_requests = [
            {"timestamp_text": text, "received_at": datetime(2025, 3, 5, tzinfo=UTC)}
            for text in timestamp_texts
        ]
        default_time_requests = [
            {"received_at": hour(self.pick(100.7, 400))} for _ in range(200)
        ]
        return [
            record
            | {
                "request_id": request_id,
                "city_id": self.mostly(1, *range(2, 10), 99, share=0.4),
            }
            for request_id, record in enumerate(
                explicit_time_requests + default_time_requests
            )
        ]

    def forecast_log(self):
        records = []
        for forecast_id in range(900):
            hour_offset = self.mostly(
                self.random.randint(-100, 120), 310, 311, 400, 10.5, 1200, share=0.3
            )
            records.append(
                {
                    "forecast_id": forecast_id,
                    "city_id": self.pick(1, 1, 1, 2, 4, 7, 99),
                    "model_version": self.pick("9", "10", "champion", "unknown", None),
                    "prediction_time": hour(hour_offset - 24),
                    "forecast_time": hour(hour_offset),
                    "pm25_predicted": self.number(-5, 160),
                    "served_at": hour(hour_offset - 24),
                    "latency_ms": (
                        None
                        if hour_offset == 1200
                        else self.mostly(self.random.uniform(5, 600), None, NAN)
                    ),
                }
            )
        return self.with_repeats(records)

    def pretrained_models(self):
        return [
            {"model_id": 2, "weights": [0.5], "noise": 1.0},
            {"model_id": 1, "weights": [0.6, 0.3], "noise": 0.1},
        ]


def write_edge_case_tables(folder: Path) -> str:
    builder = _EdgeCaseTableBuilder()
    return write_inputs(
        folder, **{name: getattr(builder, name)() for name in schemas.TABLES}
    )
