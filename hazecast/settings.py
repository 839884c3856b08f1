"""Column names and domain constants shared by all jobs."""

HOUR_KEY = ("city_id", "ts")

POLLUTANTS = ("pm25", "pm10", "co", "no2", "o3")
GRID_MEASURES = ("owm_pm25", "owm_pm10", "owm_co", "owm_no2", "owm_o3")
WEATHER_MEASURES = ("temperature", "humidity", "wind_speed", "pressure")
MEASURES = POLLUTANTS + GRID_MEASURES + WEATHER_MEASURES

# Physically valid ranges (inclusive) in µg/m³, °C, %, m/s and hPa. Gridded estimates have no bounds.
PHYSICAL_BOUNDS = {
    "pm25": (0, 1000),
    "pm10": (0, 2000),
    "co": (0, 50000),
    "no2": (0, 2000),
    "o3": (0, 1000),
    "temperature": (-20, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 100),
    "pressure": (850, 1100),
}
WEATHER_FILL_LIMIT = 3

# Ingestion windows in days. The weather archive publishes each day's data only after a lag.
LOOKBACK_DAYS = 7
BACKFILL_DAYS = 365
SENSOR_BACKFILL_DAYS = 90
WEATHER_ARCHIVE_LAG_DAYS = 5

# Station selection limits per city.
STATION_RADIUS_M = 25_000.0
STATIONS_LISTED = 50
STATIONS_PULLED = 10

# Forecast horizon, lag offsets and rolling window sizes in hours.
HORIZON_HOURS = 24
LAG_HOURS = (1, 3, 6, 12, 24, 48, 72)
ROLLING_HOURS = (6, 12, 24)

# Time-based splits: the holdout fraction, and the fraction of the remaining data used to train the first fold.
TEST_SHARE = 0.2
FIRST_FIT_SHARE = 0.5
FOLD_COUNT = 5

PROMOTION_THRESHOLD = 0.04

# Alert thresholds.
MISSING_SHARE_LIMIT = 0.2
DRIFT_WINDOW_DAYS = 7
DRIFT_LIMIT = 0.15
LATENCY_GOAL_MS = 500
