"""Read and write the training matrix as CSV, the interchange format between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.schemas import FEATURES

MATRIX_COLUMNS = [*FEATURES, "label"]

# CSV header names, in the same order as MATRIX_COLUMNS.
CSV_HEADER = ["flighthours", "flightcycles", "delayedminutes", "avg(Value)", "Label"]

CSV_TYPES = ["double", "int", "double", "double", "string"]
CORRUPT_RECORD_COLUMN = "malformed_line"


def write_matrix_csv(
    matrix: DataFrame, folder: str, save_mode: str = "errorifexists"
) -> None:
    """Write the features and label to a CSV folder, omitting the aircraft and date keys."""
    matrix.select(*MATRIX_COLUMNS).toDF(*CSV_HEADER).write.mode(save_mode).csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_matrix_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a matrix written by ``write_matrix_csv``, failing fast on a type mismatch."""
    csv_df = spark.read.csv(
        folder,
        _build_schema(CSV_TYPES),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return csv_df.toDF(*MATRIX_COLUMNS)


def read_matrix_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a matrix folder with all fields as strings, so that invalid rows can be counted.

    A line with too few or too many fields yields a row of nulls. A file with a mismatched header
    fails the read, because its columns would otherwise be mapped incorrectly.
    """
    csv_df = spark.read.csv(
        folder,
        f"{_build_schema(['string'] * len(CSV_HEADER))}, {CORRUPT_RECORD_COLUMN} string",
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    ).toDF(*MATRIX_COLUMNS, CORRUPT_RECORD_COLUMN)
    is_well_formed = F.col(CORRUPT_RECORD_COLUMN).isNull()
    return csv_df.select(
        *(F.when(is_well_formed, F.col(name)).alias(name) for name in MATRIX_COLUMNS)
    )


def _build_schema(types: list[str]) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in zip(CSV_HEADER, types, strict=True)
    )
