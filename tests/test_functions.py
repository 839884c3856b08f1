from datetime import UTC, date, datetime

import pytest

from hazecast.functions import aqi, clock, metrics
from hazecast.functions.catalog import register_sql_functions
from hazecast.functions.values import null_mask, sql_string_list, strip
from hazecast.operators.frames import records_to_df
from tests.support import NAN, hour, collect_sorted_rows


def evaluate(spark, expression, values, data_type="double"):
    df = records_to_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def test_aqi_labelling_rules_differ_for_band_gaps_and_negative_values(spark):
    values = [None, NAN, -0.01, 0, 12, 12.05, 12.1, 250.4, 9999]
    assert evaluate(spark, aqi.band_number("x"), values) == [
        -1,
        -1,
        5,
        0,
        0,
        5,
        1,
        4,
        5,
    ]
    assert evaluate(spark, aqi.gapless_band_number("x"), values) == [
        -1,
        -1,
        -1,
        0,
        0,
        1,
        1,
        4,
        5,
    ]
    assert evaluate(spark, aqi.serving_category("x"), [None, -1, 12.05]) == [
        "Unknown",
        "Unknown",
        "Hazardous",
    ]


def test_index_converts_within_bands_only_unless_gaps_are_closed(spark):
    values = [0, 50, 50.5, 51, 75, 500, 501, -1, NAN]
    assert evaluate(spark, aqi.index_to_concentration("x"), values) == [
        0,
        12,
        None,
        12.1,
        23.51,
        500,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, aqi.index_to_concentration("x", close_gaps=True), [50.5, 75, 501]
    ) == [12.05, 23.51, None]


def test_parse_date_accepts_iso_and_us_formats(spark):
    date_strings = [
        "2024-02-29",
        "2/29/2024",
        "02/09/2024",
        "2025-02-29",
        "2024-2-9",
        "29/2/2024",
        "",
        None,
    ]
    expected = [
        date(2024, 2, 29),
        date(2024, 2, 29),
        date(2024, 2, 9),
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, clock.parse_date("x"), date_strings, "string") == expected


def test_time_arithmetic_ignores_session_time_zone(cluster_like):
    before_dst_transition = [datetime(2025, 3, 9, 1, 45, tzinfo=UTC)]
    expected = {
        clock.plus_hours("x", 24): datetime(2025, 3, 10, 1, 45, tzinfo=UTC),
        clock.hour_start("x"): datetime(2025, 3, 9, 1, tzinfo=UTC),
        clock.utc_date("x"): date(2025, 3, 9),
        clock.hour_of_day("x"): 1,
    }
    for expression, value in expected.items():
        assert evaluate(
            cluster_like, expression, before_dst_transition, "timestamp"
        ) == [value]


def test_hour_start_rounds_down_pre_epoch_timestamps(spark):
    ts = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    assert evaluate(spark, clock.hour_start("x"), [ts], "timestamp") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]


@pytest.mark.parametrize(
    "moment",
    ["2025-03-30", "2025-03-30T06:30+06:30", date(2025, 3, 30), datetime(2025, 3, 30)],
)
def test_as_utc_treats_naive_values_as_utc(moment):
    assert clock.as_utc(moment) == datetime(2025, 3, 30, tzinfo=UTC)


def test_r2_is_null_for_constant_actuals(spark):
    assert evaluate(spark, metrics.r2("1D", "x"), [0.1, 0.1, 0.1]) == [None]
    assert evaluate(spark, metrics.r2("2D", "x"), [1, 3]) == [0]


def test_string_and_null_mask_helpers(spark):
    assert evaluate(spark, strip("x"), ["\t a b\r\n\x0b\x0c", "B0C"], "string") == [
        "a b",
        "B0C",
    ]
    assert evaluate(spark, sql_string_list(["it's a \\"]), [0]) == ["it's a \\"]
    assert evaluate(spark, null_mask(["1"] * 40 + ["x"]), [None, 1]) == [1 << 40, 0]


def test_sql_functions_are_inlined(spark):
    register_sql_functions(spark)
    result = spark.sql(
        "SELECT aqi_category(aqi_to_concentration(id * 100)), aqi_banded_category(12.05) FROM range(1, 2)"
    )
    assert tuple(result.first()) == ("Moderate", "Moderate")


def test_sql_table_functions_return_expected_rows(cluster_like):
    register_sql_functions(cluster_like)
    from_clause = "VALUES (1, 10D), (2, double('NaN')) AS days (day, mean), LATERAL day_hours(DATE '2025-02-01', mean)"
    select_list = "day, min(ts), count(*), round(avg(pm25), 2), max_by(ts, pm25)"
    daily_stats = cluster_like.sql(
        f"SELECT {select_list} FROM {from_clause} GROUP BY day"
    )
    assert collect_sorted_rows(daily_stats) == [
        (1, hour(0), 24, 10, hour(8)),
        (2, hour(0), 24, None, None),
    ]

    def collect_hours_between(start, end):
        return collect_sorted_rows(
            cluster_like.sql(
                f"FROM hours_between(TIMESTAMP '{hour(start)}', TIMESTAMP '{hour(end)}')"
            )
        )

    assert (
        collect_hours_between(0.5, 2) == [(hour(0),), (hour(1),), (hour(2),)]
        and collect_hours_between(2, 1) == []
    )
    bands = cluster_like.sql(
        "SELECT * FROM aqi_bands() WHERE aqi_category(pm25_high) = aqi_category"
    )
    assert collect_sorted_rows(bands, "index_high") == [
        (50,),
        (100,),
        (150,),
        (200,),
        (300,),
        (500,),
    ]
