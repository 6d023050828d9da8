"""Test idempotency and failure recovery of incremental jobs. Hand-written rows are synthetic."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hangarcast import plans
from hangarcast.plans.archive import SensorArchive
from hangarcast.plans.incremental import DailySensorTable
from hangarcast.session import session_settings
from hangarcast.sinks import read_published
from hangarcast.sources.settings import build_source_settings
from hangarcast.specs import get_job_sql
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    read_folder_contents,
    create_input_df,
    make_reading,
    stopping_at_commit,
    usage,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [plans.sensor_daily_incremental, plans.utilization_upsert, plans.matrix_refresh],
)
def test_job_resumes_after_failure_and_is_idempotent(spark, odd_fleet, tmp_path, job):
    with stopping_at_commit(2):
        job(spark, odd_fleet, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_fleet, str(tmp_path)), get_job_sql(job), odd_fleet
    )

    snapshot = read_folder_contents(tmp_path)
    assert_matches_sql(
        job(spark, odd_fleet, str(tmp_path)), get_job_sql(job), odd_fleet
    )
    assert read_folder_contents(tmp_path) == snapshot


def test_daily_means_update_from_new_readings_only(spark, tmp_path):
    input_batches = [
        [make_reading("2024-03-10 08:00", 1.0, "2024-03-10 12:00")] * 3,
        [make_reading("2024-03-10 15:00", 5.0, "2024-04-02 06:00")],
    ]
    for index, rows in enumerate(input_batches):
        data_dir = write_tables(tmp_path / f"delivery-{index}", sensor_readings=rows)
        means_df = plans.sensor_daily_incremental(
            spark, data_dir, str(tmp_path / "means"), "keep"
        )
    assert_same_rows(
        means_df.select("n_values", "avg_value", "n_batches"), [(4, 2.0, 2)]
    )
    applied = DailySensorTable(spark, str(tmp_path / "means")).applied_batches()
    assert [batch.feed for batch in applied] == ["2024-03-01", "2024-04-01"]


@pytest.mark.parametrize(
    "is_offered_first",
    [
        pytest.param(lambda loaded_at: loaded_at.month == 4, id="a later month"),
        pytest.param(
            lambda loaded_at: loaded_at < datetime(2024, 3, 15), id="half a month"
        ),
    ],
)
def test_upsert_handles_partial_and_out_of_order_batches(
    spark, odd_fleet, odd_rows, tmp_path, is_offered_first
):
    initial_rows = [
        row for row in odd_rows["aircraft_utilization"] if is_offered_first(row[-1])
    ]
    initial_dir = write_tables(tmp_path / "first", aircraft_utilization=initial_rows)
    output_dir = tmp_path / "table"
    plans.utilization_upsert(spark, initial_dir, str(output_dir))
    current_df = plans.utilization_upsert(spark, odd_fleet, str(output_dir))
    assert_matches_sql(current_df, get_job_sql(plans.utilization_upsert), odd_fleet)


def test_matrix_supports_successive_refreshes(spark, odd_fleet, odd_rows, tmp_path):
    sources = "sensor_readings", "aircraft_utilization", "operation_interruptions"
    cutoff = at("2024-02-27")
    output_dir = str(tmp_path / "matrix")
    initial_tables = {
        name: [row for row in odd_rows[name] if row[-1] < cutoff] for name in sources
    }
    plans.matrix_refresh(
        spark,
        write_tables(tmp_path / "early", **initial_tables),
        output_dir,
        "2024-02-22",
    )
    refreshed_df = plans.matrix_refresh(spark, odd_fleet, output_dir)
    assert_matches_sql(refreshed_df, get_job_sql(plans.matrix_refresh), odd_fleet)


@pytest.mark.parametrize("job", [plans.sensor_daily_incremental, plans.matrix_refresh])
def test_processes_inserted_and_replaced_flight_files(spark, odd_fleet, tmp_path, job):
    job(spark, odd_fleet, str(tmp_path / "table"))
    merged_df = plans.sensor_archive_merge(spark, odd_fleet, str(tmp_path / "archive"))
    assert {row.merge_action for row in merged_df.collect()} == {
        "kept",
        "inserted",
        "replaced",
    }
    settings = build_source_settings(
        "sensor_readings", format="output", path=str(tmp_path / "archive")
    )
    with session_settings(spark, settings):
        assert_same_rows(
            job(spark, odd_fleet, str(tmp_path / "table")), job(spark, odd_fleet)
        )


def test_refresh_includes_late_arriving_data(spark, odd_fleet, tmp_path):
    stale_path = f"{write_tables(tmp_path / 'behind')}/operation_interruptions.parquet"
    settings = build_source_settings(
        "operation_interruptions", format="parquet", path=stale_path
    )
    with session_settings(spark, settings):
        plans.matrix_refresh(spark, odd_fleet, str(tmp_path / "matrix"))
    refreshed_df = plans.matrix_refresh(spark, odd_fleet, str(tmp_path / "matrix"))
    assert_matches_sql(refreshed_df, get_job_sql(plans.matrix_refresh), odd_fleet)


def test_ingests_backdated_file_and_skips_processed_files(spark, tmp_path):
    source_dir = tmp_path / "sensor_readings.parquet"
    output_dir = str(tmp_path / "means")
    source_dir.mkdir()
    for name, value in (("first [1].parquet", 1.0), ("second.parquet", 3.0)):
        file = source_dir / name
        pq.write_table(
            create_arrow_table("sensor_readings", [make_reading("2024-03-10", value)]),
            file,
        )
        means_df = plans.sensor_daily_incremental(spark, str(tmp_path), output_dir)
        # Deliberately corrupt the row data while preserving the footer, file size and mtime.
        original_stat = file.stat()
        file.write_bytes(b"x" * 100 + file.read_bytes()[100:])
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_same_rows(
        means_df.select("n_values", "avg_value", "n_batches"), [(2, 2.0, 1)]
    )


def test_upsert_tracks_table_source_without_load_timestamps(spark, tmp_path):
    settings = build_source_settings(
        "aircraft_utilization", format="table", name="facts"
    )
    for rows in (
        [usage("2024-03-10", 1.0)],
        [usage("2024-03-10", 2.0), usage("2024-03-11", 3.0)],
    ):
        source_df = create_input_df(spark, "aircraft_utilization", rows).drop(
            "loaded_at"
        )
        source_df.createOrReplaceTempView("facts")
        with session_settings(spark, settings):
            current_df = plans.utilization_upsert(spark, None, str(tmp_path))
        assert_same_rows(current_df.select(*source_df.columns), source_df)


def test_nightly_run_resumes_after_failures_and_is_idempotent(
    spark, odd_rows, tmp_path
):
    file_name = "100324-A-ZZ-AAA.csv"
    output_dir = tmp_path / "output"
    data_dir = write_tables(
        tmp_path / "tables",
        sensor_readings=[make_reading("2024-03-10 08:00", 60.0, file=file_name)],
        sensor_files=[
            (file_name, at("2024-06-02"), "date;Value\n2024-03-10 09:00:00;60\nbroken")
        ],
        aircraft_utilization=[usage("2024-03-10")],
        stored_tree=odd_rows["stored_tree"],
    )
    for _ in range(4):
        with stopping_at_commit(3):
            plans.nightly_run(spark, data_dir, str(output_dir))
    snapshots = []
    for _ in range(2):
        changes_df = plans.nightly_run(spark, data_dir, str(output_dir))
        assert_same_rows(
            changes_df.select("change_type", "avg_value"), [("updated", 60.0)]
        )
        snapshots.append(
            [
                read_folder_contents(output_dir / table)
                for table in ("archive", "matrix", "predictions")
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert (
        read_published(spark, str(output_dir / "quarantine")).first().raw_line
        == "broken"
    )


def test_compaction_partitions_by_day_without_data_loss(
    spark, odd_fleet, odd_rows, tmp_path
):
    readings_df = plans.sensor_archive_compaction(spark, odd_fleet, str(tmp_path))
    undated = [row for row in odd_rows["sensor_readings"] if row[2] is None]
    assert_same_rows(read_published(spark, str(tmp_path / "undated")), undated)
    n_copies = sum(row.n_copies for row in readings_df.collect())
    assert n_copies + len(undated) == len(odd_rows["sensor_readings"])
    assert all("/timeid=" in path for path in readings_df.inputFiles())


class TestArchiveMerge:
    JANUARY, MARCH, NEW = (
        "100124-A-ZZ-AAA.csv",
        "100324-B-ZZ-AAA.csv",
        "110324-C-ZZ-AAA.csv",
    )
    DAY_BEFORE = "090324-D-ZZ-AAA.csv"
    OLD_ROWS = [
        make_reading("2024-01-10 08:00", 1.0, "2024-01-11", file=JANUARY),
        make_reading("2024-03-09 08:00", 3.0, "2024-03-10", file=DAY_BEFORE),
        *[make_reading("2024-03-10 08:00", 2.0, "2024-03-11", file=MARCH)] * 2,
    ]

    @pytest.fixture
    def deliver(self, spark):
        def create_batch(*names_and_times):
            rows = [
                make_reading("2024-03-10", 7.0, time, file=name)
                for name, time in names_and_times
            ]
            return create_input_df(spark, "sensor_readings", rows)

        return create_batch

    @pytest.fixture
    def archive(self, spark, tmp_path, deliver):
        initial_df = create_input_df(spark, "sensor_readings", self.OLD_ROWS)
        SensorArchive(spark, str(tmp_path), initial_df).merge(deliver())
        return SensorArchive(spark, str(tmp_path))

    def test_replaces_file_only_with_newer_version(self, archive, deliver, tmp_path):
        unaffected_files = {
            path for path in archive.read().inputFiles() if "part=100324/" not in path
        }
        batch_df = deliver(
            (self.JANUARY, "2024-01-11"),
            (self.MARCH, "2024-03-12"),
            (self.NEW, "2024-03-12"),
        )
        assert_same_rows(
            archive.merge(batch_df), [(self.MARCH, "replaced"), (self.NEW, "inserted")]
        )
        merged_df = archive.read().select("file_name", "sensor_value")
        unchanged_rows = [(self.JANUARY, 1.0), (self.DAY_BEFORE, 3.0)]
        assert_same_rows(
            merged_df, [*unchanged_rows, (self.MARCH, 7.0), (self.NEW, 7.0)]
        )
        assert len(unaffected_files) == 2 and unaffected_files < set(
            merged_df.inputFiles()
        )

        snapshot = read_folder_contents(tmp_path)
        assert archive.merge(batch_df).isEmpty()
        assert read_folder_contents(tmp_path) == snapshot

    def test_interrupted_merge_preserves_existing_rows(self, archive, deliver):
        with stopping_at_commit(1):
            archive.merge(deliver((self.MARCH, "2024-03-12")))
        assert_same_rows(archive.read(), self.OLD_ROWS)
