"""Training-serving skew is computed without shuffling feature columns."""

from hazecast.plans import sql
from hazecast.plans.features import train_serve_skew
from tests.support import NAN, assert_same_table, connect_duckdb, hour, write_inputs


def test_features_are_not_shuffled_and_serving_keeps_out_of_range_readings(
    spark, tmp_path, tiny_chunks, capsys
):
    # Synthetic invalid readings: isolated values, and a consecutive run longer than a chunk.
    invalid_readings = {3: -1, 99: 5000, 110: NAN, 111: None} | dict.fromkeys(
        range(153, 230), 2000
    )
    records = [
        {"city_id": 1, "ts": hour(h), "pm25": invalid_readings.get(h, h % 37)}
        for h in range(400)
    ]
    records[3] |= {"humidity": 50}
    data_dir = write_inputs(
        tmp_path, hourly_master=[*records, {"city_id": 2, "ts": hour(0), "pm25": -5}]
    )
    skew = train_serve_skew(spark, data_dir)
    skew.explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert exchanges and not any("pm25_lag" in node for node in exchanges)
    expected = (
        connect_duckdb(data_dir)
        .sql(sql.render_statement("train_serve_skew"))
        .to_arrow_table()
    )
    assert len(expected) == 32
    assert_same_table(skew.toArrow(), expected)
