"""Tests for the query plan properties that jobs need to run at scale."""

import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from hangarcast import plans, reports
from hangarcast.datasets import build_archive_matrix, load_labelled_days
from hangarcast.operators.joins import salted_join
from hangarcast.operators.matrix import training_matrix
from hangarcast.operators.running import compute_running_totals
from hangarcast.plans import archive
from hangarcast.schemas import MEASURES
from hangarcast.session import session_settings
from hangarcast.sources import FleetData
from hangarcast.specs import get_job_sql
from tests.support import (
    AIRCRAFT,
    assert_matches_sql,
    at,
    count_spark_jobs,
    get_physical_plan,
    make_reading,
    usage,
    write_tables,
)

N_ROWS = 90_000

# Make Spark plan small tables as if they were large, with automatic skew handling disabled.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which one aircraft-day has a third of the rows."""
    aircraft = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    measures = dict.fromkeys(MEASURES, F.sin("id"))
    day_key = {"aircraftid": aircraft, "timeid": F.lit("2024-03-10").cast("date")}
    return spark.range(N_ROWS, numPartitions=40).withColumns(day_key | measures)


@pytest.fixture(scope="module")
def hot_fleet(tmp_path_factory, odd_rows):
    """Write the edge-case fleet plus thousands of synthetic rows for one flight and its day."""
    noon = at("2024-03-01 12:00")
    ids = range(1000, 7000)
    values = (-999.0 if n % 500 == 0 else 60.0 + n // 7 % 2 for n in ids)
    extra_rows = {
        "sensor_readings": [
            make_reading(str(noon + timedelta(seconds=n)), value)
            for n, value in enumerate(values)
        ],
        "aircraft_utilization": [usage("2024-03-01") for _ in ids],
        "prediction_requests": [(n, AIRCRAFT, "2024-03-01", noon) for n in ids],
    }
    tables = {name: rows + extra_rows.get(name, []) for name, rows in odd_rows.items()}
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


def get_max_partition_fraction(df):
    sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    assert sizes.sum() == N_ROWS
    return sizes.max() / N_ROWS


def count_plan_operators(operator, df):
    return len(re.findall(rf"^\(\d+\) {operator}", get_physical_plan(df), re.MULTILINE))


class TestHotKeys:
    def test_matrix_join_splits_skewed_key(self, hot_rows):
        daily_df = hot_rows.groupBy("aircraftid", "timeid").agg(
            F.avg("id").alias("avg_value")
        )
        assert (
            get_max_partition_fraction(training_matrix(hot_rows, daily_df, daily_df))
            < 0.1
        )

    def test_salted_join_distributes_null_keys(self, hot_rows):
        df = hot_rows.replace("hot", None)
        lookup_df = hot_rows.groupBy("aircraftid").count()
        assert (
            get_max_partition_fraction(
                salted_join(df, lookup_df, ["aircraftid"], "left")
            )
            < 0.1
        )

    def test_salted_join_distributes_duplicate_rows(self, hot_rows):
        df = hot_rows.select("aircraftid")
        lookup_df = hot_rows.groupBy("aircraftid").count()
        assert (
            get_max_partition_fraction(
                salted_join(df, lookup_df, ["aircraftid"], "inner")
            )
            < 0.1
        )

    def test_precomputed_counts_skip_hot_key_scan(self, hot_rows):
        counts_df = hot_rows.groupBy("aircraftid").agg(F.count("*").alias("n_rows"))
        joined_df = salted_join(hot_rows, counts_df, ["aircraftid"], "inner", counts_df)
        assert get_max_partition_fraction(joined_df) < 0.1
        unreadable_df = hot_rows.withColumn(
            "aircraftid", F.raise_error("read early").cast("string")
        )
        salted_join(unreadable_df, counts_df, ["aircraftid"], "inner", counts_df)

    def test_running_totals_are_partitioned_by_block(self, hot_rows):
        block = F.floor(F.col("id") / 1000)
        aggregations = {"flighthours": F.sum}
        totals_df = compute_running_totals(
            hot_rows, ["aircraftid"], "id", block, aggregations
        )
        assert get_max_partition_fraction(totals_df) < 0.1


@pytest.mark.parametrize(
    "job",
    [
        plans.labelled_matrix,
        plans.request_features,
        plans.sensor_archive_merge,
        reports.sensor_outlier_days,
        reports.stuck_sensor_runs,
    ],
)
def test_job_matches_sql_on_skewed_data(spark, hot_fleet, job):
    assert_matches_sql(job(spark, hot_fleet), get_job_sql(job), hot_fleet)


class TestCompaction:
    @pytest.fixture
    def written(self, monkeypatch):
        """Capture the DataFrames passed to Spark's writer."""
        written_dfs = []
        original_write = DataFrame.write.fget
        spy = property(lambda df: written_dfs.append(df) or original_write(df))
        monkeypatch.setattr(DataFrame, "write", spy)
        return written_dfs

    def test_shuffles_archive_once(self, spark, hot_fleet, written):
        job = plans.sensor_archive_compaction
        assert_matches_sql(job(spark, hot_fleet), get_job_sql(job), hot_fleet)
        assert count_plan_operators("Exchange", written[-1]) == 1

    def test_oversized_file_is_deduplicated_then_split(
        self, spark, tmp_path, written, monkeypatch
    ):
        monkeypatch.setattr(archive, "READINGS_PER_TASK", 500)
        monkeypatch.setattr(archive, "OUTSIZE_FILE_READINGS", 500)
        noon = at("2024-03-01 12:00")
        flight_rows = [
            make_reading(str(noon + timedelta(seconds=n)), 60.0) for n in range(4000)
        ]
        other_rows = [
            make_reading(str(noon), value, file="other.csv")
            for value in (0.0, -0.0, None, None)
        ]
        data_dir = write_tables(
            tmp_path, sensor_readings=flight_rows + flight_rows[:1] * 4000 + other_rows
        )
        job = plans.sensor_archive_compaction
        assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)
        assert count_plan_operators("Exchange", written[-1]) == 2
        partition_ids = (
            written[-1].withColumn("task", F.spark_partition_id()).toPandas().task
        )
        assert partition_ids.value_counts().max() <= 500


def test_stuck_sensor_runs_partitions_skewed_file_by_day(spark, hot_fleet):
    plan = get_physical_plan(reports.stuck_sensor_runs(spark, hot_fleet))
    assert re.search(r"hashpartitioning\(aircraftid#\d+, file_name#\d+, timeid#", plan)


def test_labelled_days_scans_and_shuffles_each_source_once(spark, small_fleet):
    labelled_df = load_labelled_days(FleetData(spark, small_fleet))
    assert (
        count_plan_operators("Scan", labelled_df)
        == count_plan_operators("Exchange", labelled_df)
        == 3
    )


def test_matrix_pushes_down_filters_and_prunes_columns(spark, small_fleet):
    plan = get_physical_plan(build_archive_matrix(FleetData(spark, small_fleet)))
    assert "EqualTo(subsystem,3453)" in plan and "partial_sum(sensor_value" in plan
    assert not {"file_name", "landed_at", "remarks"} & set(re.findall(r"\w+", plan))


def test_file_selection_does_not_read_file_text(spark, small_fleet):
    assert "file_text" not in get_physical_plan(
        plans.request_file_selection(spark, small_fleet)
    )


def test_daily_top_n_limit_is_applied_before_shuffle(spark, small_fleet):
    assert (
        count_plan_operators(
            "WindowGroupLimit", reports.top_risk_aircraft(spark, small_fleet)
        )
        == 2
    )


def test_request_scoring_has_bounded_spark_job_count(spark, small_fleet, tmp_path):
    data = FleetData(spark, small_fleet)
    workspace = plans.Workspace(spark, str(tmp_path))
    score_requests = partial(
        plans.answer_requests, data, workspace, model_name="current"
    )
    assert count_spark_jobs(spark, score_requests) <= 24
    n_jobs = count_spark_jobs(
        spark, lambda: plans.request_features(spark, small_fleet).collect()
    )
    assert n_jobs <= 13
