"""Test the generic operators against brute-force implementations on skewed groups."""

import random
import statistics
from datetime import timedelta

import numpy as np
import pytest

from hazecast.operators import outliers
from hazecast.operators.chunks import (
    preceding_hours_frame,
    preceding_rows_frame,
    split_by_rows,
    split_by_time,
)
from hazecast.operators.frames import aggregate, records_to_df, lookup_join
from hazecast.operators.joins import salted_join
from hazecast.operators.numbering import (
    number_all,
    with_group_row_index,
    with_row_number,
    with_lag,
)
from hazecast.operators.quantiles import exact_quantiles
from hazecast.operators.trailing import trailing_stats
from hazecast.sources.inputs import read_input
from tests.support import assert_same_table, hour, collect_sorted_rows


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    hours = {
        1: rng.sample(range(-400, 400), 600),
        2: rng.sample(range(90_000), 120),
        3: [5],
    }
    records = [
        {"city_id": city, "ts": hour(h), "x": rng.random()}
        for city in hours
        for h in hours[city]
    ]
    return records_to_df(spark, records, "city_id bigint, ts timestamp, x double")


def test_row_chunks_match_unchunked_window(series, tiny_chunks):
    def build_window_exprs(over):
        return {
            "a": f"lag(x, 72) {over('')}",
            "b": f"lead(x, 60) {over('')}",
            "c": f"avg(x) {over(preceding_rows_frame(24))}",
        }

    chunks = split_by_rows(series, before=72, after=60, totals={"peak": ("max", "x")})
    chunked = chunks.add(**build_window_exprs(chunks.over)).own_rows()
    unchunked_exprs = build_window_exprs(
        lambda frame: f"OVER (PARTITION BY city_id ORDER BY ts {frame})"
    ) | {
        "_position": "row_number() OVER (PARTITION BY city_id ORDER BY ts) - 1L",
        "_series_rows": "count(*) OVER (PARTITION BY city_id)",
        "peak": "max(x) OVER (PARTITION BY city_id)",
    }
    expected = series.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in unchunked_exprs.items())
    )
    assert_same_table(chunked.select(expected.columns).toArrow(), expected.toArrow())


def test_chunk_size_stays_bounded(series, tiny_chunks):
    sizes = (
        split_by_rows(series, before=10, after=5)
        .rows.groupBy("city_id", "_chunk")
        .count()
    )
    assert sizes.agg({"count": "max"}).first()[0] <= 50 + 10 + 5 + 2 * 4


def test_time_chunks_match_unchunked_window(series, tiny_chunks):
    chunks = split_by_time(series, before=130)
    chunked = chunks.add(
        total=f"sum(x) {chunks.over(preceding_hours_frame(130))}"
    ).own_rows()
    window = f"OVER (PARTITION BY city_id ORDER BY unix_seconds(ts) {preceding_hours_frame(130)})"
    expected = series.selectExpr("*", f"sum(x) {window} AS total")
    assert_same_table(chunked.select(expected.columns).toArrow(), expected.toArrow())


def test_row_indexes_are_contiguous_and_ordered(series):
    numbered, count = number_all(series, ["ts", "city_id"])
    assert (
        [row[2] for row in collect_sorted_rows(numbered, "ts", "city_id", "row_idx")]
        == list(range(count))
        == list(range(721))
    )
    per_city = collect_sorted_rows(
        with_group_row_index(series, ["city_id"], ["x"], "floor(x * 9)"),
        "city_id",
        "x",
        "row_idx",
        "group_rows",
    )
    assert [row[2:] for row in per_city] == [
        (index, size) for size in (600, 120, 1) for index in range(size)
    ]


def test_number_all_handles_multiple_partitions_and_empty_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered, _ = number_all(
        session.range(5000).selectExpr("4999 - id AS place"), ["place"]
    )
    assert numbered.where("place != row_idx").isEmpty()
    assert number_all(session.range(0), ["id"])[1] == 0


def test_with_row_number_matches_window_when_first_sort_key_ties(series):
    tied = series.selectExpr("*", "1 AS score")
    expected = tied.selectExpr(
        "*", "row_number() OVER (PARTITION BY city_id ORDER BY x) AS place"
    )
    assert_same_table(
        with_row_number(tied, ["city_id"], ["score", "x"]).toArrow(), expected.toArrow()
    )


def test_with_lag_matches_window_lag(series):
    expected = series.selectExpr(
        "*", "lag(ts) OVER (PARTITION BY city_id ORDER BY x) AS before"
    )
    actual = with_lag(series, ["city_id"], ["x"], "ts", "before")
    assert_same_table(actual.toArrow(), expected.toArrow())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    names = records_to_df(
        spark,
        [{"city_id": 1, "name": "a"}, {"city_id": 1, "name": "b"}],
        "city_id bigint, name string",
    )
    assert collect_sorted_rows(
        salted_join(series, names, ["city_id"], "ts", how)
    ) == collect_sorted_rows(series.join(names, "city_id", how))


def test_lookup_join_does_not_broadcast_detail_side(spark, small_tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    detail = read_input(session, small_tables, "hourly_master").select("city_id", "ts")
    summary = aggregate(detail, ["city_id"], "min(ts)", "max(ts)", "count(*)")
    detail.join(summary, "city_id").explain()
    assert "BuildLeft" in capsys.readouterr().out
    lookup_join(detail, summary, ["city_id"]).explain()
    assert "BuildRight" in capsys.readouterr().out


def test_quantiles_are_exact_for_groups_exceeding_sketch_size(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id",
        "if(id < 78, int((sqrt(8 * id + 1) - 1) / 2), -1) AS part",
        "hash(id) / 1e6D AS spread",
        "if(id % 3 = 0, NULL, double(pmod(hash(id), 4))) AS tied",
    )
    levels = {"low": 0.0, "q1": 0.25, "q3": 0.75, "high": 1.0}
    result = collect_sorted_rows(
        exact_quantiles(df, ["part"], ["spread", "tied"], levels, "id"),
        "part",
        "measure",
        *levels,
    )
    pdf = df.toPandas()
    assert len(result) == 25
    for part, measure, *quantiles in result:
        values = pdf.loc[pdf.part == part, measure].dropna()
        assert quantiles == pytest.approx(
            np.quantile(values, list(levels.values())), abs=1e-9
        )


def test_iqr_outliers_match_across_small_and_large_group_paths(series, monkeypatch):
    df = series.selectExpr("*", "pow(x, 9) AS skewed", "double(NULL) AS empty")
    args = (df, ["city_id"], ["x", "skewed", "empty"], "ts")
    sort_based_result = outliers.compute_iqr_outliers(*args).toArrow()
    monkeypatch.setattr(outliers, "SORTED_GROUP_ROWS", 200)
    assert_same_table(outliers.compute_iqr_outliers(*args).toArrow(), sort_based_result)
    assert (
        sort_based_result.num_rows == 6
        and max(sort_based_result["outlier_count"].to_pylist()) > 0
    )


@pytest.mark.parametrize("blocks", [2, 24])
def test_trailing_stats_match_brute_force_window_scan(spark, blocks):
    rng = random.Random(2)
    times = [
        hour(rng.randrange(400) / 4) + timedelta(microseconds=rng.choice([0, 0, 1]))
        for _ in range(500)
    ]
    readings = [(time, rng.uniform(0, 1000)) for time in times]
    readings += [(hour(200 + h), 999.9) for h in range(40)] + [
        (hour(300 + h), 999 + h * 1e-6) for h in range(40)
    ]
    df = records_to_df(
        spark,
        [{"key": 1, "ts": ts, "value": value} for ts, value in readings],
        "key int, ts timestamp, value double",
    )
    result = collect_sorted_rows(trailing_stats(df, ["key"], 24, blocks))
    assert [row[1] for row in result] == sorted({time for time, _ in readings})
    for _, window_end, count, *stats in result:
        window = [
            value
            for time, value in readings
            if window_end - timedelta(hours=24) <= time < window_end
        ]
        stddev = statistics.stdev(window) if len(window) > 1 else 0
        assert count == len(window)
        assert stats == (
            pytest.approx([statistics.mean(window), stddev, max(window)], abs=1e-8)
            if window
            else [None] * 3
        )
