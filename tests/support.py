"""Helpers for building input directories and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hangarcast.literals import create_literal_df
from hangarcast.schemas import SUBSYSTEM, TABLE_SCHEMAS
from hangarcast.sinks.versions import Version, VersionLog
from hangarcast.specs import with_shared_ctes

# Aircraft registrations in the tests are fictitious.
AIRCRAFT = "ZZ-AAA"
LATE_ARRIVAL_DATE = "2024-06-01"

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples using the named input table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_reading(
    read_at: str | None,
    value: float | None,
    landed_at: str = LATE_ARRIVAL_DATE,
    aircraft: str = AIRCRAFT,
    file: str = "flight.csv",
) -> tuple:
    """Build a ``sensor_readings`` row."""
    return aircraft, file, read_at and at(read_at), value, at(landed_at)


def usage(
    on: str,
    hours: float | None = 5.0,
    loaded_at: str = LATE_ARRIVAL_DATE,
    aircraft: str = AIRCRAFT,
) -> tuple:
    """Build an ``aircraft_utilization`` row with two flight cycles and no delay."""
    return aircraft, day(on), hours, 2, 0.0, at(loaded_at)


def make_interruption(
    started_at: str,
    subsystem: str | None = SUBSYSTEM,
    recorded_at: str = LATE_ARRIVAL_DATE,
    aircraft: str = AIRCRAFT,
    minutes: int = 60,
) -> tuple:
    """Build an ``operation_interruptions`` row."""
    return aircraft, at(started_at), subsystem, minutes, at(recorded_at)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples using the named input table's schema."""
    return create_literal_df(spark, rows, TABLE_SCHEMAS[table])


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files to a directory, preserving line endings."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_folder_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


class SimulatedCrash(RuntimeError):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash after the ``number``-th write, just before it is committed."""
    original_commit = VersionLog.commit
    call_counter = count(1)

    def commit_or_crash(log: VersionLog, version: Version) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped for the test")
        original_commit(log, version)

    with patch.object(VersionLog, "commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows.pop(table, [])),
            data_dir / f"{table}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def select(data_dir: str, query: str):
    """Run a DuckDB query that may reference the shared CTEs and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).df(date_as_object=True)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` returns in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def to_sort_key(value: object) -> tuple:
        return value is None, (
            float(f"{value * math.pi:.7g}") if isinstance(value, float) else value
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: tuple(map(to_sort_key, row)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
