"""Tests for the three pipeline stages, individually and end to end. Inline data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from hangarcast import plans
from hangarcast.literals import create_literal_df
from hangarcast.models.tree import Tree
from hangarcast.operators import joins, request_scope
from hangarcast.operators.request_scope import RequestScope
from hangarcast.plans import MissingStageInput, Workspace
from hangarcast.schemas import FEATURES, MAINTENANCE, NON_MAINTENANCE
from hangarcast.sources import FileSource, FleetData, LandingFolder
from hangarcast.sources.matrix_csv import write_matrix_csv
from hangarcast.specs import get_job_sql
from tests.support import (
    AIRCRAFT,
    assert_matches_sql,
    assert_same_rows,
    read_folder_contents,
    day,
    make_interruption,
    select,
    stopping_at_commit,
    usage,
    write_files,
    write_tables,
)

MATRIX_HEADER = "flighthours,flightcycles,delayedminutes,avg(Value),Label"
FLIGHT_FILES = {
    "100324-A-ZZ-AAA.csv": "date;Value\n2024-03-10 23:55:00;60\n2024-03-11 00:00:00;70\n",
    "110324-B-ZZ-AAA.csv": "Value;date\r\n80;2024-03-11 09:00:00\r\nERR;2024-03-11 09:05:00\r\n8",
    "110324-C-ZZ-AAA.csv": "time;Value\n2024-03-11 12:00:00;1\n",
    "110324-D-ZZ-AAA.csv": "",
    "notes.txt": "not a flight",
}


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def two_days(spark, tmp_path, odd_rows):
    data_dir = write_tables(
        tmp_path / "tables",
        aircraft_utilization=[usage("2024-03-10", 1.0), usage("2024-03-11", 2.0)],
        operation_interruptions=[make_interruption("2024-03-17")],
        stored_tree=odd_rows["stored_tree"],
    )
    landing = LandingFolder(write_files(tmp_path / "landing", FLIGHT_FILES))
    return FleetData(spark, data_dir, {"sensor_files": landing})


def save_matrix(workspace, *lines):
    write_files(Path(workspace.matrix.path), {"part-0.csv": "\n".join(lines)})


class TestManagement:
    def test_writes_csv_without_key_columns(self, two_days, workspace):
        plans.build_matrix(two_days, workspace)
        part_files = Path(workspace.matrix_folder()).glob("*.csv")
        lines_per_file = [path.read_text().splitlines() for path in part_files]
        assert {header for header, *_ in lines_per_file} == {MATRIX_HEADER}
        assert sorted(row for _, *rows in lines_per_file for row in rows) == [
            "1.0,2,0.0,60.0,NonMaintenance",
            "2.0,2,0.0,75.0,Maintenance",
        ]

    def test_counts_files_and_lines_by_validation_result(self, two_days, workspace):
        plans.build_matrix(two_days, workspace)
        assert {
            (unit, status): n for unit, status, n in workspace.intake.read().collect()
        } == {
            ("file", "sound"): 2,
            ("file", "bad_header"): 1,
            ("file", "empty_file"): 1,
            ("file", "not_flight_file"): 1,
            ("line", "sound"): 3,
            ("line", "bad_value"): 1,
            ("line", "field_count"): 1,
        }

    def test_rerun_replaces_matrix(self, two_days, workspace):
        plans.build_matrix(two_days, workspace)
        matrix_df = plans.build_matrix(two_days, workspace, horizon_days=8)
        assert [row.label for row in matrix_df.collect()] == [MAINTENANCE] * 2

    def test_matrix_from_landing_folder_matches_sql(
        self, spark, medium_fleet, tmp_path
    ):
        files = pq.read_table(f"{medium_fleet}/sensor_files.parquet").to_pydict()
        contents = dict(zip(files["file_name"], files["file_text"], strict=True))
        sources = {
            "sensor_files": LandingFolder(write_files(tmp_path / "landing", contents))
        }
        data = FleetData(spark, medium_fleet, sources)
        workspace = Workspace(spark, str(tmp_path))
        matrix_df = plans.build_matrix(data, workspace)
        assert_matches_sql(matrix_df, get_job_sql(plans.build_matrix), medium_fleet)


class TestAnalysis:
    def test_rejects_invalid_rows_and_trains_on_valid_rows(self, workspace):
        valid_lines = ["5,2,0,60,NonMaintenance"] * 60 + ["5,2.0,0,70,Maintenance"] * 40
        invalid_lines = [
            MATRIX_HEADER,
            "5,2,0,,Maintenance",
            "5,2.5,0,1,Maintenance",
            "5,2,0,60,no",
            "5,2",
        ]
        save_matrix(
            workspace,
            MATRIX_HEADER,
            *valid_lines,
            *invalid_lines,
            "5,2,0,60,Maintenance,surplus",
        )
        (metrics,) = plans.train_model(workspace).collect()

        assert (metrics.n_usable, metrics.n_rejected) == (100, 6)
        assert metrics.n_train + metrics.n_test == 100
        assert (metrics.tnm + metrics.tm, metrics.accuracy) == (metrics.n_test, 1.0)
        tree = workspace.load_tree()
        assert (tree.feature, tree.threshold, tree.n_rows) == (
            "avg_value",
            65.0,
            metrics.n_train,
        )

    def test_rejects_matrix_with_reordered_columns(self, workspace):
        save_matrix(
            workspace,
            ",".join(reversed(MATRIX_HEADER.split(","))),
            "Maintenance,1,0,2,5",
        )
        with pytest.raises(Py4JJavaError, match="header does not conform"):
            plans.train_model(workspace)

    def test_saves_no_model_without_valid_rows(self, workspace):
        save_matrix(workspace, MATRIX_HEADER, "5,2,0,60,unknown")
        (metrics,) = plans.train_model(workspace).collect()
        assert (metrics.n_usable, metrics.n_rejected, metrics.accuracy) == (0, 1, None)
        with pytest.raises(MissingStageInput, match="no tree is saved"):
            workspace.load_tree()


class TestClassifier:
    @pytest.mark.parametrize(
        ("asked", "answer"),
        [
            ((AIRCRAFT, "2024-03-10"), ("ok", 65.0, MAINTENANCE)),
            ((AIRCRAFT, "2024-03-12"), ("no_utilization", None, None)),
            ((AIRCRAFT, "10-03-2024"), ("bad_request", None, None)),
        ],
    )
    def test_scores_single_request(self, two_days, workspace, asked, answer):
        predictions_df = plans.answer_requests(
            two_days, workspace, asked, model_name="current"
        )
        assert_same_rows(
            predictions_df.select("status", "avg_value", "prediction"), [answer]
        )
        assert workspace.matrix.folder() is workspace.model.folder() is None

    @pytest.mark.parametrize("n_others", [0, 10_000])
    def test_prunes_files_outside_requested_days(
        self, spark, two_days, tmp_path, n_others
    ):
        request_keys = [
            (str(aircraft), day("2024-03-10"))
            for aircraft in (AIRCRAFT, *range(n_others))
        ]
        requests_df = create_literal_df(
            spark, request_keys, "aircraftid string, timeid date"
        )
        files_df = RequestScope(requests_df).narrow_files(two_days.flight_files())
        for path in (tmp_path / "landing").glob("110324-*"):
            path.unlink()
        assert [row.file_name for row in files_df.collect()] == ["100324-A-ZZ-AAA.csv"]

    @pytest.mark.parametrize(
        ("n_listed", "n_broadcast"), [(10_000, 10_000), (0, 10_000), (0, 0)]
    )
    def test_predictions_are_independent_of_file_pruning_strategy(
        self, spark, odd_fleet, workspace, monkeypatch, n_listed, n_broadcast
    ):
        monkeypatch.setattr(request_scope, "MAX_LISTED", n_listed)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", n_broadcast)
        data = FleetData(spark, odd_fleet)
        predictions_df = plans.answer_requests(data, workspace, model_name="current")
        assert_matches_sql(
            predictions_df, get_job_sql(plans.answer_requests), odd_fleet
        )


def assert_beats_no_alert_baseline(predictions_df, data_dir):
    scored = predictions_df.where("status = 'ok'").toPandas()
    assert (scored.groupby(FEATURES).prediction.nunique() == 1).all()
    labelled = scored.merge(
        select(data_dir, "FROM day_labels"), on=["aircraftid", "timeid"]
    )
    assert len(labelled) == len(scored) >= 500
    assert (labelled.prediction == labelled.label).sum() > (
        labelled.label == NON_MAINTENANCE
    ).sum()


class TestChain:
    def test_runs_pipeline_end_to_end(self, spark, large_fleet, workspace):
        results = plans.run_stages(FleetData(spark, large_fleet), workspace)
        matrix_df = results["management"]
        metrics = results["analysis"].first()
        assert metrics.n_usable == matrix_df.dropna().count()
        assert metrics.n_usable + metrics.n_rejected == matrix_df.count()
        assert_beats_no_alert_baseline(results["classifier"], large_fleet)

    def test_restarts_from_analysis_stage(self, spark, large_fleet, workspace):
        missing_sources = {"operation_interruptions": FileSource("/no/such/table")}
        data = FleetData(spark, large_fleet, missing_sources)
        write_matrix_csv(data.saved_matrix(), workspace.matrix.path)
        contents_before = read_folder_contents(Path(workspace.matrix.path))

        results = plans.run_stages(data, workspace, start="analysis")
        metrics = results["analysis"].first()
        assert metrics.n_usable == len(select(large_fleet, "FROM usable_rows"))
        assert metrics.n_usable + metrics.n_rejected == data.saved_matrix().count()
        assert (
            abs(metrics.n_train - 0.7 * metrics.n_usable) <= 2.5 * metrics.n_usable**0.5
        )
        assert metrics.accuracy >= metrics.majority_share + 0.05
        assert_beats_no_alert_baseline(results["classifier"], large_fleet)
        assert read_folder_contents(Path(workspace.matrix.path)) == contents_before

        model_folder = workspace.model.folder()
        rerun_results = plans.run_stages(data, workspace, start="classifier")
        assert_same_rows(rerun_results["classifier"], results["classifier"])
        assert (list(rerun_results), workspace.model.folder()) == (
            ["classifier"],
            model_folder,
        )

    def test_retraining_without_valid_rows_aborts_pipeline(self, two_days, workspace):
        workspace.save_tree(Tree(node_id=1, n_nonmaintenance=1, n_maintenance=3))
        save_matrix(workspace, MATRIX_HEADER, "5,2,0,60,unknown")
        with pytest.raises(MissingStageInput, match="no tree was trained"):
            plans.run_stages(two_days, workspace, start="analysis")
        assert workspace.answers.folder() is None

    def test_crash_during_retraining_keeps_previous_model(self, workspace):
        save_matrix(workspace, MATRIX_HEADER, *["5,2,0,60,NonMaintenance"] * 20)
        plans.train_model(workspace)
        save_matrix(workspace, MATRIX_HEADER, *["5,2,0,60,Maintenance"] * 20)
        with stopping_at_commit(1):
            plans.train_model(workspace)
        assert workspace.load_tree().prediction == NON_MAINTENANCE
        plans.train_model(workspace)
        assert workspace.load_tree().prediction == MAINTENANCE

    @pytest.mark.parametrize(
        ("stages", "error", "message"),
        [
            (["training"], ValueError, "unknown stage 'training'"),
            (["management", "scoring"], ValueError, "unknown stage 'scoring'"),
            (["classifier", "analysis"], ValueError, "comes after"),
            (
                ["analysis"],
                MissingStageInput,
                "no matrix is saved .* run the management stage",
            ),
            (
                ["classifier"],
                MissingStageInput,
                "no tree is saved .* run the analysis stage",
            ),
        ],
    )
    def test_invalid_stage_selection_fails_without_writing(
        self, two_days, workspace, stages, error, message
    ):
        with pytest.raises(error, match=message):
            plans.run_stages(two_days, workspace, *stages)
        assert not Path(workspace.matrix.path).parent.exists()
