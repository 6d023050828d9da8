"""Tests for the command-line interface."""

import pytest

from hangarcast.cli import main, discover_jobs
from hangarcast.sinks import read_published
from hangarcast.sources.matrix_csv import CSV_HEADER
from tests.support import select, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in discover_jobs()} <= set(
        capsys.readouterr().out.split()
    )


def test_trains_and_predicts_in_separate_runs(spark, small_fleet, tmp_path, capsys):
    flight_days_sql = """
        SELECT aircraftid, timeid
        FROM file_readings JOIN latest_utilization USING (aircraftid, timeid)
        WHERE starts_with(file_name, strftime(timeid, '%d%m%y'))
            AND sensor_value + flighthours + flightcycles + delayedminutes IS NOT NULL
    """
    aircraft, day = select(small_fleet, flight_days_sql).iloc[0]
    run_args = ["run", "--data", small_fleet, "--workspace", str(tmp_path)]
    main([*run_args, "--stop", "analysis"])
    assert "majority_share" in capsys.readouterr().out

    main(
        [*run_args, "--start", "classifier", "--aircraft", aircraft, "--date", str(day)]
    )
    (result,) = read_published(spark, str(tmp_path / "answers")).collect()
    assert (result.aircraftid, result.timeid, result.status) == (aircraft, day, "ok")
    assert result.prediction in capsys.readouterr().out


def test_trains_from_external_matrix(spark, tmp_path):
    run_args = [
        "run",
        "--workspace",
        str(tmp_path),
        "--start",
        "analysis",
        "--stop",
        "analysis",
    ]
    with pytest.raises(SystemExit, match="no matrix is saved"):
        main(run_args)

    lines = [",".join(CSV_HEADER), *["5.0,2,0.0,60.0,NonMaintenance"] * 10]
    main(
        [
            *run_args,
            "--matrix",
            write_files(tmp_path / "elsewhere", {"a.csv": "\n".join(lines)}),
        ]
    )
    assert read_published(spark, str(tmp_path / "metrics")).first().n_usable == 10


def test_accepts_explicit_landing_directory(spark, tmp_path):
    # The file and its invalid value are synthetic test data.
    files = {"100324-A-ZZ-AAA.csv": "date;Value\n2024-03-10 08:00:00;ERR\n"}
    landing_dir = write_files(tmp_path / "landing", files)
    output_dir = str(tmp_path / "rejects")
    main(
        [
            "sensor_files_quarantine",
            "--flight-files",
            landing_dir,
            "--output",
            output_dir,
        ]
    )
    assert [row.reason for row in read_published(spark, output_dir).collect()] == [
        "bad_value"
    ]


def test_exposes_job_parameters_as_options_and_writes_output(
    spark, small_fleet, tmp_path
):
    main(
        [
            "label_sweep",
            "--data",
            small_fleet,
            "--horizons",
            "2",
            "5",
            "--output",
            str(tmp_path),
        ]
    )
    assert {
        row.horizon_days for row in read_published(spark, str(tmp_path)).collect()
    } == {2, 5}


@pytest.mark.parametrize("options", [["--start", "training"], ["--aircraft", "ZZ-AAA"]])
def test_rejects_invalid_options_before_writing(small_fleet, tmp_path, options):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "--data", small_fleet, "--workspace", str(tmp_path), *options])
    assert not any(tmp_path.iterdir())
