import json

import pytest

from hazecast import cli
from hazecast.storage.table import read_table
from tests.support import run_reference_query


def test_pipeline_commands_run_end_to_end(spark, small_tables, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("n_estimators = 5")
    commands = [
        "export-csv {data}/hourly_master.parquet {out}/csv",
        "import-csv {out}/csv {out}/master",
        "upsert {data}/hourly_batches.parquet {out}/master --mode column",
        "clean {out}/master {out}/cleaned",
        "features {out}/cleaned {out}/features",
        "train {out}/features {out}/registry --skip-folds --settings {out}/settings.toml",
        "promote {out}/registry/model_versions {out}/registry/runs --threshold 0.1",
        "query master_upsert_by_column {data} --output {out}/expected",
    ]
    for command in commands:
        assert cli.main(command.format(data=small_tables, out=tmp_path).split()) == 0
    assert "first" in capsys.readouterr().out
    master, expected = (
        read_table(spark, str(tmp_path / name), "ts timestamp")
        for name in ("master", "expected")
    )
    assert master.count() == expected.count()


def test_summary_trend_and_pull_commands_print_expected_output(
    spark, small_tables, tmp_path, capsys
):
    # Synthetic page for the first selected sensor.
    sensor_id = int(run_reference_query(small_tables, "sensor_selection").sensor_id[0])
    record = {
        "period": {"datetime_from": {"utc": "2025-03-29T10:00:00Z"}},
        "value": 12.375,
    }
    (tmp_path / "page.json").write_text(
        json.dumps({"sensor_id": sensor_id, "results": [record]})
    )
    expected_outputs = {
        "summarise {data}/hourly_master.parquet {out}/summaries --since 2025-01": "",
        "fences {out}/summaries 2025-01 2025-02 --output {out}/fences": "humidity",
        "trends {data}/hourly_master.parquet {out}/trends --prior-scale 0.5": "true",
        "archive-pages {out}/page.json {out}/archive": "",
        "query sensor_selection {data} --output {out}/selection": "pm25",
        "pull {out}/archive {out}/selection {out}/pulled --time 2025-03-30 --days 1": "12.375",
    }
    for command, text in expected_outputs.items():
        assert cli.main(command.format(data=small_tables, out=tmp_path).split()) == 0
        assert text in capsys.readouterr().out


def test_missing_input_logs_error_instead_of_raising(spark, tmp_path, caplog):
    assert cli.main(["clean", str(tmp_path / "absent"), str(tmp_path / "cleaned")]) == 1
    assert "master table not found" in caplog.text


@pytest.mark.parametrize("command", cli._COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out
