"""Tests for reading tables from files, the landing folder, catalogs, databases and job outputs."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from hangarcast import plans
from hangarcast.models.tree import Tree
from hangarcast.schemas import TABLE_SCHEMAS
from hangarcast.session import session_defaults, session_settings
from hangarcast.sources import (
    FileSource,
    FleetData,
    JdbcSource,
    LandingFolder,
    SchemaMismatch,
)
from hangarcast.sources.columns import conform_to_schema
from hangarcast.sources.settings import build_source_settings
from hangarcast.specs import get_job_sql
from tests.support import (
    AIRCRAFT,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_interruption,
    create_input_df,
    get_physical_plan,
    usage,
    write_files,
)

UTILIZATION = "aircraft_utilization"
INTERRUPTIONS = "operation_interruptions"


class TestColumns:
    def test_normalizes_column_case_and_casts_compatible_types(self, spark):
        source_df = spark.sql(
            """SELECT 'ZZ-AAA' AS AircraftID, TIMESTAMP_NTZ'2024-03-10' AS TIMEID, 'x' AS other,
                1.25 AS flighthours, CAST(2 AS DECIMAL(5)) AS flightcycles, 7 AS delayedminutes"""
        )
        conformed_df = conform_to_schema(
            source_df, TABLE_SCHEMAS[UTILIZATION], UTILIZATION
        )
        assert conformed_df.dtypes == create_input_df(spark, UTILIZATION, []).dtypes
        assert_same_rows(
            conformed_df,
            [("ZZ-AAA", day("2024-03-10"), 1.25, 2, 7.0, at("1970-01-01"))],
        )

    def test_reports_all_schema_mismatches_in_one_error(self, spark):
        source_df = (
            create_input_df(spark, UTILIZATION, [])
            .drop("timeid")
            .withColumn("flightcycles", F.lit(1.5))
        )
        with pytest.raises(
            SchemaMismatch, match="timeid is missing; flightcycles is double"
        ):
            conform_to_schema(source_df, TABLE_SCHEMAS[UTILIZATION], UTILIZATION)


class TestSettings:
    def test_secrets_are_read_from_env_and_hidden_in_repr(self, spark, monkeypatch):
        # The URL and password are dummy test values.
        monkeypatch.setenv("TEST_WAREHOUSE_PASSWORD", "made-up")
        options = {
            "format": "jdbc",
            "url": "jdbc:none",
            "password": "env:TEST_WAREHOUSE_PASSWORD",
        }
        with session_settings(spark, build_source_settings(UTILIZATION, **options)):
            source = FleetData(spark).source(UTILIZATION)
        assert source.options == {"url": "jdbc:none", "password": "made-up"}
        assert "made-up" not in repr(source)

    @pytest.mark.parametrize(
        ("options", "message"),
        [
            ({}, "no source is configured"),
            ({"format": "orc"}, "path is not set"),
            ({"format": "jdbc", "dbtable": "facts"}, "needs 'url'"),
            ({"format": "jdbc", "url": "env:NO_SUCH_VARIABLE"}, "NO_SUCH_VARIABLE"),
        ],
    )
    def test_error_identifies_missing_setting(self, spark, options, message):
        with session_settings(spark, build_source_settings(UTILIZATION, **options)):
            with pytest.raises(ValueError, match=message):
                FleetData(spark).utilization()

    def test_catalog_table_takes_precedence_over_data_dir(self, spark, small_fleet):
        create_input_df(
            spark, INTERRUPTIONS, [make_interruption("2024-03-10")]
        ).createOrReplaceTempView("log")
        with session_settings(
            spark, build_source_settings(INTERRUPTIONS, format="table", name="log")
        ):
            days_df = plans.interruption_days(spark, small_fleet)
        assert_same_rows(days_df, [(AIRCRAFT, day("2024-03-10"), 1)])

    def test_reads_job_output_as_source(self, spark, small_fleet, tmp_path):
        upserted_df = plans.utilization_upsert(spark, small_fleet, str(tmp_path))
        settings = build_source_settings(
            UTILIZATION, format="output", path=str(tmp_path)
        )
        with session_settings(spark, settings):
            utilization_df = FleetData(spark).utilization()
        assert_same_rows(utilization_df, upserted_df.select(*utilization_df.columns))

    def test_scores_fleet_with_workspace_model(self, spark, small_fleet, tmp_path):
        workspace = plans.Workspace(spark, str(tmp_path))
        workspace.save_tree(Tree(node_id=1, n_nonmaintenance=1, n_maintenance=3))
        settings = build_source_settings(
            "stored_tree", format="output", path=workspace.model.path
        )
        with session_settings(spark, settings):
            scores_df = plans.fleet_daily_scoring(spark, small_fleet)
        assert {row.risk for row in scores_df.collect()} == {0.75}

    def test_session_defaults_respect_explicit_settings_and_reset_on_exit(self, spark):
        configured_key = "spark.sql.files.openCostInBytes"
        unset_key = "spark.sql.files.maxPartitionBytes"
        with session_settings(spark, {configured_key: "1"}):
            with session_defaults(spark, {configured_key: "2", unset_key: "3"}):
                assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                    "1",
                    "3",
                )
        assert (
            spark.conf.get(configured_key, None)
            is spark.conf.get(unset_key, None)
            is None
        )


def test_reordered_csv_header_fails_instead_of_misaligning_columns(spark, tmp_path):
    def read_with_header(folder_name, header):
        text = f"{header}\nZZ-AAA,2024-03-10,5.0,2,0.0,2024-06-01T00:00:00\n"
        source = FileSource(
            write_files(tmp_path / folder_name, {"part.csv": text}), "csv"
        )
        return FleetData(spark, sources={UTILIZATION: source}).utilization().collect()

    columns = TABLE_SCHEMAS[UTILIZATION].names
    assert_same_rows(
        read_with_header("sound", ",".join(columns)), [usage("2024-03-10")]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_with_header("reordered", ",".join(reversed(columns)))


class TestLandingFolder:
    def test_preserves_file_names_and_contents(self, spark, tmp_path):
        contents = {
            name: f"é;{name}\r\n"
            for name in ("a b.csv", "c+d.csv", "%20.csv", "[1].tmp")
        }
        files_df = LandingFolder(write_files(tmp_path, contents)).read(spark)
        assert dict(files_df.select("file_name", "file_text").collect()) == contents

    def test_includes_empty_hidden_and_nested_files(self, spark, tmp_path):
        root_files = {"top.csv": "x", "empty.csv": "", "_a:b.csv": "y"}
        nested_files = {".below.csv": "z"}
        write_files(tmp_path / "2024-03-10" / "_deeper", nested_files)
        files_df = LandingFolder(write_files(tmp_path, root_files)).read(spark)
        assert_same_rows(
            files_df.select("file_name", "file_text"),
            (root_files | nested_files).items(),
        )

    @pytest.mark.parametrize(
        "job",
        [
            plans.sensor_file_catalog,
            plans.sensor_files_quarantine,
            plans.request_file_selection,
        ],
    )
    def test_job_results_match_table_source(
        self, spark, odd_fleet, odd_rows, tmp_path, job
    ):
        folder = write_files(
            tmp_path, {name: text for name, _, text in odd_rows["sensor_files"]}
        )
        settings = build_source_settings("sensor_files", format="landing", path=folder)
        with session_settings(spark, settings):
            assert_matches_sql(job(spark, odd_fleet), get_job_sql(job), odd_fleet)

    def test_empty_folder_returns_empty_table(self, spark, tmp_path):
        settings = build_source_settings(
            "sensor_files", format="landing", path=str(tmp_path)
        )
        with session_settings(spark, settings):
            readings_df = plans.sensor_files_load(spark, None)
        assert readings_df.columns == [
            "file_name",
            "aircraftid",
            "timeid",
            "read_at",
            "sensor_value",
        ]
        assert readings_df.isEmpty()


class TestDatabase:
    """JDBC tests using Spark's bundled Derby as an embedded, in-memory database."""

    @pytest.fixture
    def in_database(self, spark, tmp_path):
        system = spark._jvm.java.lang.System
        system.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))

        def load_table(table, df, **options):
            url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
            df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, "facts")
            source = JdbcSource({"url": url, "dbtable": "facts", **options})
            return FleetData(spark, sources={table: source})

        return load_table

    @pytest.mark.parametrize("table", [UTILIZATION, INTERRUPTIONS])
    @pytest.mark.parametrize("n_parts", [1, 7])
    def test_partitioned_read_returns_every_row_once(
        self, spark, in_database, odd_fleet, table, n_parts
    ):
        source_df = FleetData(spark, odd_fleet).read(table)
        jdbc_df = in_database(table, source_df, numPartitions=str(n_parts)).read(table)
        assert jdbc_df.rdd.getNumPartitions() == n_parts
        assert_same_rows(jdbc_df, source_df)

    @pytest.mark.parametrize("rows", [[], [usage("2024-03-10")] * 2])
    def test_reads_table_too_small_to_partition(self, spark, in_database, rows):
        data = in_database(UTILIZATION, create_input_df(spark, UTILIZATION, rows))
        assert_same_rows(data.utilization(), rows)

    def test_pushes_down_filter_on_numeric_subsystem(self, spark, in_database):
        log_df = create_input_df(
            spark,
            INTERRUPTIONS,
            [make_interruption("2024-03-10"), make_interruption("2024-03-11", "2100")],
        )
        data = in_database(
            INTERRUPTIONS, log_df.withColumn("subsystem", log_df.subsystem.cast("int"))
        )
        assert "EqualTo(SUBSYSTEM,3453)" in get_physical_plan(
            data.interruptions("3453")
        )
        assert_same_rows(data.interruptions("3453"), [make_interruption("2024-03-10")])
        assert data.interruptions("03453").isEmpty()
        assert data.interruptions("34-53").isEmpty()
