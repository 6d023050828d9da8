"""Check that streaming jobs match batch results regardless of micro-batch boundaries or crashes.

Inline test data is synthetic.
"""

import random
import time
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hangarcast import plans, streaming
from hangarcast.schemas import MAINTENANCE, NON_MAINTENANCE
from hangarcast.sinks import read_published
from hangarcast.sources import FileSource, FleetData, LandingFolder
from hangarcast.specs import get_job_sql
from tests.support import (
    AIRCRAFT,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_interruption,
    make_reading,
    select,
    stopping_at_commit,
    usage,
    write_files,
)

MATRIX_SOURCES = ["sensor_readings", "aircraft_utilization", "operation_interruptions"]

# Maps each job to the function whose SQL spec it must match and to its streaming input tables.
STREAMS = {
    streaming.FlightFileWatcher: (streaming.stream_sensor_files, ["sensor_files"]),
    streaming.ClosedDays: (streaming.stream_closed_days, ["sensor_readings"]),
    streaming.LiveMatrix: (streaming.stream_labelled_matrix, MATRIX_SOURCES),
    streaming.RequestScorer: (
        streaming.stream_request_scoring,
        ["prediction_requests"],
    ),
    streaming.FlightSessions: (streaming.stream_flight_sessions, ["sensor_readings"]),
    streaming.RiskBoard: (streaming.stream_aircraft_risk, ["sensor_readings"]),
}


class StreamInputFolders:
    """Source folders that tests write to in order to feed streaming tables."""

    def __init__(self, spark, root: Path, tables, static_dir=None):
        self.root = root
        self.output = str(root / "output")
        for table in tables:
            (root / table).mkdir()
        sources = {table: FileSource(str(root / table)) for table in tables}
        self.data = FleetData(spark, static_dir, sources)

    def deliver(self, **tables):
        for table, rows in tables.items():
            pq.write_table(create_arrow_table(table, rows), self.root / "draft")
            (self.root / "draft").rename(
                self.root / table / f"{uuid.uuid4().hex}.parquet"
            )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    spark, odd_fleet, odd_rows, tmp_path, job
):
    job_fn, tables = STREAMS[job]
    inputs = StreamInputFolders(spark, tmp_path, tables, odd_fleet)
    rng = random.Random(2)
    shuffled = {
        table: rng.sample(odd_rows[table], len(odd_rows[table])) for table in tables
    }

    def deliver_and_run(batch_index):
        inputs.deliver(
            **{table: rows[batch_index::3] for table, rows in shuffled.items()}
        )
        return job(inputs.data, inputs.output).run()

    deliver_and_run(0)
    # For a job with two output tables, simulate a crash between their commits.
    with stopping_at_commit(len(list(Path(inputs.output).glob("*/_versions")))):
        deliver_and_run(1)
    result_df = deliver_and_run(2)
    assert_matches_sql(result_df, get_job_sql(job_fn), odd_fleet)

    if job is streaming.FlightFileWatcher:
        quarantine_df = read_published(spark, f"{inputs.output}/quarantine").drop(
            "landed_at"
        )
        assert_matches_sql(
            quarantine_df, get_job_sql(plans.sensor_files_quarantine), odd_fleet
        )
    if job is streaming.ClosedDays:
        n_late = sum(row.n_late for row in result_df.collect())
        assert read_published(spark, f"{inputs.output}/late").count() == n_late > 0


def test_watcher_ingests_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    data = FleetData(spark, sources={"sensor_files": LandingFolder(str(landing))})
    for name, value in [("100324-A-ZZ-AAA.csv", 60), ("100324-B-ZZ-AAA.csv", 70)]:
        write_files(landing, {name: f"date;Value\n2024-03-10 08:00:00;{value}\n"})
        means_df = streaming.FlightFileWatcher(data, str(tmp_path / "output")).run()
    assert_same_rows(means_df, [(AIRCRAFT, day("2024-03-10"), 2, 2, 65.0)])


def test_watcher_ingests_empty_and_hidden_files_once(spark, tmp_path):
    landing = tmp_path / "landing"
    flight_csv = "date;Value\n2024-03-10 08:00:00;60\n"
    data = FleetData(spark, sources={"sensor_files": LandingFolder(str(landing))})
    write_files(landing, {"100324-A-ZZ-AAA.csv": "", "_B-ZZ-AAA.csv": flight_csv})
    write_files(landing / "_day=10", {"100324-C-ZZ-AAA.csv": flight_csv})
    with stopping_at_commit(5):
        streaming.FlightFileWatcher(data, str(tmp_path / "output")).run()
    write_files(landing / "_late", {"100324-D-ZZ-AAA.csv": flight_csv})
    watcher = streaming.FlightFileWatcher(data, str(tmp_path / "output"))
    assert_same_rows(watcher.run(), [(AIRCRAFT, day("2024-03-10"), 3, 3, 60.0)])
    quarantine_df = watcher.quarantine.read().select("file_name", "reason")
    assert_same_rows(quarantine_df, [("100324-A-ZZ-AAA.csv", "empty_file")])


def make_flight_files(flight_ids):
    text = "date;Value\n2024-03-10 08:00:00;60\n"
    return {f"100324-{flight_id}-ZZ-AAA.csv": text for flight_id in flight_ids}


@pytest.mark.parametrize(
    "limit", [{"maxFilesPerTrigger": "20"}, {"maxBytesPerTrigger": "680"}]
)
def test_watcher_resumes_backlog_without_checkpointing_each_file(
    spark, tmp_path, limit
):
    landing = LandingFolder(
        write_files(tmp_path / "landing", make_flight_files(range(50))), limit
    )
    data = FleetData(spark, sources={"sensor_files": landing})
    output = tmp_path / "output"
    with stopping_at_commit(4):
        streaming.FlightFileWatcher(data, str(output)).run()
    watcher = streaming.FlightFileWatcher(data, str(output))
    assert watcher.result().first().n_files in (10, 20)
    write_files(tmp_path / "landing" / "later", make_flight_files(range(50, 53)))
    assert_same_rows(watcher.run(), [(AIRCRAFT, day("2024-03-10"), 53, 53, 60.0)])
    source_log = "".join(
        path.read_text() for path in output.glob("checkpoint/sources/*/[0-9]*")
    )
    assert source_log.count('"path"') == 4


def test_long_running_watcher_detects_files_after_idle_period(spark, tmp_path):
    landing = LandingFolder(write_files(tmp_path / "landing", {}))
    data = FleetData(spark, sources={"sensor_files": landing})
    watcher = streaming.FlightFileWatcher(data, str(tmp_path / "output"))
    query = watcher.start(every="200 milliseconds")
    deadline = time.monotonic() + 180

    def wait_until(condition):
        while not condition():
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    try:
        wait_until(lambda: query.lastProgress)
        assert watcher.days.version() == 0
        write_files(tmp_path / "draft", make_flight_files(range(3)))
        (tmp_path / "draft").rename(tmp_path / "landing" / "2024-03-10")
        wait_until(watcher.days.version)
    finally:
        query.stop()
    assert_same_rows(watcher.run(), [(AIRCRAFT, day("2024-03-10"), 3, 3, 60.0)])


@pytest.mark.parametrize(
    "job", [streaming.ClosedDays, streaming.FlightSessions, streaming.RiskBoard]
)
def test_late_readings_cause_no_write_amplification(
    spark, odd_fleet, odd_rows, tmp_path, job
):
    inputs = StreamInputFolders(spark, tmp_path, ["sensor_readings"], odd_fleet)
    late_rows = [
        make_reading(f"2024-{month:02}-02 08:00", 61.0, "2024-01-01")
        for month in range(1, 6)
    ]
    files_after_run = []
    for rows in (odd_rows["sensor_readings"], late_rows):
        inputs.deliver(sensor_readings=rows)
        job(inputs.data, inputs.output).run()
        files_after_run.append(set(Path(inputs.output).rglob("*.parquet")))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in files_after_run[1] - files_after_run[0]
        )
        <= 5
    )


def test_late_reading_merges_sessions_across_month_boundary(spark, tmp_path):
    inputs = StreamInputFolders(spark, tmp_path, ["sensor_readings"])
    job = streaming.FlightSessions(inputs.data, inputs.output)
    start_time = "2024-02-29 23:30"
    end_time = "2024-03-01 00:30"
    inputs.deliver(
        sensor_readings=[make_reading(start_time, 1.0), make_reading(end_time, 2.0)]
    )
    assert job.run().count() == 2
    inputs.deliver(sensor_readings=[make_reading("2024-03-01 00:00", None)])
    assert_same_rows(job.run(), [(AIRCRAFT, at(start_time), at(end_time), 3, 1.5)])


class TestRetraining:
    FLEET = [f"ZZ-{number:03d}" for number in range(20)]

    def month(self, month, interrupted):
        """Build rows for days 1-20, with optional day-20 interruptions after a week of high readings."""
        dates = [day(f"{month}-01") + timedelta(days=offset) for offset in range(20)]
        other_interruption = make_interruption(
            str(dates[-1]), "other", str(dates[-1] + timedelta(days=10))
        )
        return {
            "aircraft_utilization": [
                usage(str(date), aircraft=aircraft)
                for aircraft in self.FLEET
                for date in dates
            ],
            "sensor_readings": [
                make_reading(
                    str(date),
                    80.0 if interrupted and date.day > 13 else 60.0,
                    aircraft=aircraft,
                )
                for aircraft in self.FLEET
                for date in dates
            ],
            "operation_interruptions": [
                other_interruption,
                *(
                    (aircraft, other_interruption[1], "3453", 60, other_interruption[1])
                    for aircraft in self.FLEET
                    if interrupted
                ),
            ],
        }

    def test_running_scorer_switches_to_each_promoted_model(self, spark, tmp_path):
        inputs = StreamInputFolders(
            spark, tmp_path, [*MATRIX_SOURCES, "prediction_requests"]
        )
        retrainer = streaming.Retrainer(inputs.data, inputs.output)
        scorer = streaming.ChampionScorer(inputs.data, inputs.output)

        def submit_and_wait(request_id, request_date):
            inputs.deliver(
                prediction_requests=[
                    (request_id, self.FLEET[0], request_date, at(request_date))
                ]
            )
            while query.isActive and scorer.answers.version() < request_id:
                time.sleep(0.1)

        query = scorer.start(every="200 milliseconds")
        try:
            january = self.month("2024-01", interrupted=False)
            interruptions = january.pop("operation_interruptions")
            inputs.deliver(**january)
            retrainer.run()
            submit_and_wait(1, "2024-01-15")

            inputs.deliver(operation_interruptions=interruptions)
            retrainer.run()
            submit_and_wait(2, "2024-01-15")

            inputs.deliver(**self.month("2024-02", interrupted=True))
            with stopping_at_commit(3):
                retrainer.run()
            retrainer.run()
            submit_and_wait(3, "2024-02-15")

            inputs.deliver(**self.month("2024-03", interrupted=True))
            trials_df = retrainer.run()
            submit_and_wait(4, "2024-03-15")
        finally:
            query.stop()

        assert_same_rows(
            trials_df.select("model_version", "trained_through", "promoted"),
            [
                (1, day("2024-01-20"), True),
                (2, day("2024-02-20"), True),
                (3, day("2024-03-20"), False),
            ],
        )
        assert_same_rows(
            scorer.result().select(
                "request_id", "status", "model_version", "prediction"
            ),
            [
                (1, "no_model", None, None),
                (2, "ok", 1, NON_MAINTENANCE),
                (3, "ok", 2, MAINTENANCE),
                (4, "ok", 2, MAINTENANCE),
            ],
        )

    def test_future_dated_log_row_does_not_stall_retraining(self, spark, tmp_path):
        inputs = StreamInputFolders(spark, tmp_path, MATRIX_SOURCES)
        inputs.deliver(
            operation_interruptions=[
                make_interruption("2024-01-05", "other", "2042-01-05")
            ]
        )
        for month in ("2024-01", "2024-02"):
            tables = self.month(month, interrupted=True)
            utilization_rows = tables.pop("aircraft_utilization")
            utilization_rows = [
                (*row[:-1], at(f"{month}-21")) for row in utilization_rows
            ]
            inputs.deliver(aircraft_utilization=utilization_rows, **tables)
            trials_df = streaming.Retrainer(inputs.data, inputs.output).run()
        cutoff_dates = sorted(trial.trained_through for trial in trials_df.collect())
        assert cutoff_dates == [day("2024-01-11"), day("2024-02-11")]

    def test_scores_backlog_once_and_beats_no_alert_baseline(self, spark, medium_fleet):
        predictions = streaming.stream_retraining(spark, medium_fleet).toPandas()
        ground_truth_sql = "FROM requests_with_features LEFT JOIN day_labels USING (aircraftid, timeid)"
        expected = select(medium_fleet, ground_truth_sql)
        labelled = predictions.merge(
            expected, on=["request_id", "status"], validate="one_to_one"
        )
        assert len(labelled) == len(predictions) == len(expected)
        scored = labelled[labelled.status == "ok"]
        assert (scored.prediction == scored.label).sum() > (
            scored.label == NON_MAINTENANCE
        ).sum()

    def test_stream_failure_stops_concurrent_stream(self, spark, tmp_path):
        inputs = StreamInputFolders(
            spark, tmp_path, [*MATRIX_SOURCES, "prediction_requests"]
        )
        inputs.deliver(aircraft_utilization=[usage("2024-03-10")])
        job_classes = streaming.ChampionScorer, streaming.Retrainer
        with stopping_at_commit(1):
            streaming.run_together(
                [job_cls(inputs.data, inputs.output) for job_cls in job_classes],
                "1 second",
            )
        assert not spark.streams.active
