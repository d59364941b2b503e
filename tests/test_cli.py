"""End-to-end CLI tests, from generating sample inputs to fault injection and restore."""

from datetime import datetime

import pytest

from quaywatch import cli
from quaywatch.sources.inputs import read_input


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv(cli.WEBHOOK_ENV_VAR, raising=False)


def test_injected_fault_is_reported_and_restore_reverts_it(
    spark, tmp_path, warehouse, capsys
):
    data_dir = str(tmp_path / "inputs")
    root = warehouse.root
    for command in (
        ["generate", data_dir, "--shipments", "200", "--parts", "100", "--days", "2"],
        ["daily", data_dir, root, "--run-ts", "2024-01-01T08:00+02:00"],
        ["inject", root, "null_spike", "--column", "part_name", "--fraction", "1"],
        ["check", root],
    ):
        assert cli.main(command) == 0
    assert (
        "Null rate for 'part_name' rose from 0.0% to 100.0%" in capsys.readouterr().out
    )
    report_timestamps = {row.run_ts for row in warehouse.run_reports.read().collect()}
    assert report_timestamps == {datetime(2024, 1, 1, 6)}

    assert cli.main(["restore", root]) == 0
    join_query = "SELECT count(*) AS n FROM shipments JOIN dim_part USING (part_name)"
    assert cli.main(["sql", root, join_query]) == 0
    assert "|200|" in capsys.readouterr().out
    assert (
        cli.main(["sql", root, "SELECT * FROM shipments", "--save", f"{tmp_path}/all"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/all").count() == 200


def test_daily_until_stops_after_given_step(small_dir, warehouse):
    assert cli.main(["daily", small_dir, warehouse.root, "--until", "validate"]) == 0
    assert warehouse.staged_shipments.exists() and not warehouse.shipments.exists()


def test_job_can_be_listed_run_and_saved(spark, small_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    jobs_output = capsys.readouterr().out
    assert "fact_shipments" in jobs_output and "_extract" not in jobs_output
    output_args = ["--out-dir", f"{tmp_path}/out", "--save", f"{tmp_path}/result"]
    assert cli.main(["run", "fact_shipments", small_dir, *output_args]) == 0
    expected_count = read_input(spark, small_dir, "shipments").count()
    for subdir in ("out/marts/fact_shipments", "result"):
        assert spark.read.parquet(f"{tmp_path}/{subdir}").count() == expected_count


def test_invalid_extract_exits_with_status_1(awkward_dir, warehouse):
    assert cli.main(["daily", awkward_dir, warehouse.root]) == 1
