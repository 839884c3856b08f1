"""Descriptive statistics for the hourly history."""

from pyspark.sql import DataFrame

from hazecast.functions import aqi, clock
from hazecast.functions.values import out_of_bounds_as_null
from hazecast.history.master import normalize_measures, usable_hours
from hazecast.operators.frames import aggregate, unpivot_sql, union_all
from hazecast.settings import HOUR_KEY, MEASURES

STAGE_KEY = ("stage", "city_id")


def union_raw_and_cleaned(master: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Union the master and cleaned tables, setting ``stage`` to 'raw' or 'clean'."""
    return union_all(
        [
            normalize_measures(master, "'raw' AS stage"),
            cleaned.selectExpr("*", "'clean' AS stage"),
        ]
    )


def profile_measures(
    df: DataFrame, group_keys: tuple[str, ...] = STAGE_KEY
) -> DataFrame:
    """Compute row count, time range, null count, min, max and mean per group and measure in a single pass."""
    agg_funcs = ("count", "min", "max", "avg")
    wide_stats = aggregate(
        df,
        group_keys,
        "count(*) AS row_count",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        *(
            f"{func}({name}) AS {name}_{func}"
            for name in MEASURES
            for func in agg_funcs
        ),
    )
    unpivot_exprs = {
        name: {f"_{func}": f"{name}_{func}" for func in agg_funcs} for name in MEASURES
    }
    return wide_stats.selectExpr("*", unpivot_sql("measure", unpivot_exprs)).selectExpr(
        *group_keys,
        "measure",
        "row_count",
        "first_ts",
        "last_ts",
        "row_count - _count AS null_count",
        "try_divide(row_count - _count, row_count) AS null_share",
        "_min AS min_value",
        "_max AS max_value",
        "_avg AS mean_value",
    )


def month_coverage(master: DataFrame) -> DataFrame:
    """Report valid PM2.5 coverage by calendar month across all years, with twelve rows per city."""
    readings = normalize_measures(master).selectExpr(
        "city_id", "ts", f"{out_of_bounds_as_null('pm25')} AS pm25"
    )
    year_month_stats = aggregate(
        readings.selectExpr("*", f"{clock.utc_date('ts')} AS day"),
        ["city_id", "year(day) AS year", "month(day) AS month"],
        "count(pm25) AS hours",
        "sum(pm25) AS total",
        "bit_count(bit_or(if(pm25 IS NULL, 0L, shiftleft(1L, day(day))))) AS days",
    )
    city_totals = aggregate(year_month_stats, ["city_id"], "sum(hours) AS city_hours")
    calendar_month_stats = aggregate(
        year_month_stats,
        ["city_id", "month"],
        "sum(hours) AS hour_count",
        "sum(days) AS day_count",
        "count_if(hours > 0) AS year_count",
        "sum(total) AS total",
    )
    count_columns = ("hour_count", "day_count", "year_count")
    return (
        city_totals.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(calendar_month_stats, ["city_id", "month"], "left")
        .fillna(0, count_columns)
        .selectExpr(
            "city_id",
            "month",
            *count_columns,
            "try_divide(hour_count, city_hours) AS share",
            "try_divide(total, hour_count) AS mean_pm25",
        )
    )


def label_hours(master: DataFrame) -> DataFrame:
    """Label every stored hour with its AQI category under each of the three labelling rules."""
    return normalize_measures(master).selectExpr(
        *HOUR_KEY,
        "pm25",
        f"{aqi.category('pm25')} AS aqi_category",
        f"{aqi.band_number('pm25')} AS aqi_numeric",
        f"{aqi.serving_category('pm25')} AS serving_category",
        f"{aqi.gapless_category('pm25')} AS banded_category",
    )


def category_distribution(master: DataFrame) -> DataFrame:
    """Count valid hours per city in each of the six AQI categories, using both published and gapless bands."""
    band_counts = aggregate(
        usable_hours(master).selectExpr(
            "city_id",
            f"{aqi.band_number('pm25')} AS published",
            f"{aqi.gapless_band_number('pm25')} AS gapless",
        ),
        ["city_id"],
        "count(*) AS city_hours",
        *(
            f"count_if({rule} = {band}) AS {rule}_{band}"
            for rule in ("published", "gapless")
            for band in range(len(aqi.CATEGORIES))
        ),
    )
    unpivot_exprs = {
        name: {
            "aqi_numeric": str(band),
            "hour_count": f"published_{band}",
            "banded_hour_count": f"gapless_{band}",
        }
        for band, name in enumerate(aqi.CATEGORIES)
    }
    return band_counts.selectExpr(
        "city_id", "city_hours", unpivot_sql("category", unpivot_exprs)
    ).selectExpr("* EXCEPT (city_hours)", "hour_count / city_hours AS share")


def compare_sensors_with_grid(master: DataFrame) -> DataFrame:
    """Compute per-city summary statistics for sensor PM2.5 and its difference from the gridded estimate."""
    return aggregate(
        normalize_measures(usable_hours(master)).selectExpr(
            "city_id", "pm25", "pm25 - owm_pm25 AS delta"
        ),
        ["city_id"],
        "count(*) AS row_count",
        "avg(pm25) AS pm25_mean",
        "stddev_samp(pm25) AS pm25_std",
        "count(delta) AS pair_count",
        "avg(delta) AS delta_mean",
        "stddev_samp(delta) AS delta_std",
        "min(delta) AS delta_min",
        "max(delta) AS delta_max",
    )
