from datetime import datetime

import pyarrow.parquet as pq
import pytest

from kerbline import cli
from tests.building import driver, responses, make_traced_lap_tables

RUN_TIMESTAMP = datetime(2025, 3, 10, 6)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_pipeline_builds_and_validates_warehouse_from_archived_responses(
    tables, tmp_path, capsys
):
    rows_by_table = make_traced_lap_tables({(5, 81): [(0, 0, 100), (3, 4, 110)]})
    fact_tables = {
        "laps": "laps",
        "stints": "stint",
        "car_data": "car_telemetry",
        "location": "car_location",
    }
    archive_dir = tables(
        api_responses=responses(
            (RUN_TIMESTAMP, "sessions", None, None, rows_by_table["sessions"]),
            (RUN_TIMESTAMP, "drivers", 5, None, [driver(5, 81)]),
            *(
                (RUN_TIMESTAMP, endpoint, 5, 81, rows_by_table[table])
                for endpoint, table in fact_tables.items()
            ),
        )
    )
    landing_args, raw_args, warehouse_args = (
        [f"--{name}-dir", str(tmp_path / name)]
        for name in ("landing", "raw", "warehouse")
    )
    run_args = ["--drivers", "81", "--run-time", str(RUN_TIMESTAMP)]
    assert (
        cli.main(["ingest", "--archive-dir", archive_dir, *landing_args, *run_args])
        == 0
    )
    assert len(list(tmp_path.glob("landing/*/*/*/session_key=5/**/_SUCCESS"))) == 6
    assert cli.main(["audit", *landing_args]) == 0
    assert cli.main(["load", *landing_args, *raw_args]) == 0
    assert cli.main(["build", *raw_args, *warehouse_args]) == 0
    assert cli.main(["check", *raw_args, *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "query",
                "fastest_lap_trace",
                "--data-dir",
                raw_args[1],
                "--save-to",
                str(tmp_path / "trace"),
            ]
        )
        == 0
    )

    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "6 partitions landed, 1 still pending",
        "6 complete",
        "6 partitions loaded",
        "164 of 164 checks passed",
    ]
    assert pq.read_table(tmp_path / "trace")["cum_dist"].to_pylist() == [0, 5]


def test_failed_run_returns_exit_code_one(tables, tmp_path):
    archive_dir = tables(
        api_responses=responses((RUN_TIMESTAMP, "sessions", None, None, None, 500))
    )
    assert (
        cli.main(
            ["ingest", "--archive-dir", archive_dir, "--landing-dir", str(tmp_path)]
        )
        == 1
    )


def test_list_prints_description_for_every_query(capsys):
    cli.main(["list"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
