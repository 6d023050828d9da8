"""Parse flight files into typed sensor readings, with a reject reason for each malformed record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.file_names import extract_aircraft_id
from hangarcast.functions.parsing import parse_number, parse_timestamp
from hangarcast.operators.projection import compute_once
from hangarcast.schemas import TABLE_SCHEMAS

# Flight recorder file format. Field names are compared in lower case.
SEPARATOR = ";"
TIME_FIELD = "date"
VALUE_FIELD = "value"

FILE_COLUMNS = ["aircraftid", "file_name", "landed_at"]


def parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per file header and one per non-empty data line of each valid file.

    ``fault`` is null for valid rows. On a header (``is_header``) it rejects the whole file:
    ``not_flight_file``, ``empty_file`` or ``bad_header``. On data lines it is ``field_count``,
    ``bad_date`` or ``bad_value``. A row is a reading if and only if it has a ``read_at``, so a
    ``bad_value`` line is a reading with a null value. Only invalid data lines keep ``raw_line``.
    """
    fields = F.col("fields")
    is_header = F.col("is_header")
    field_count_matches = ~is_header & (F.size(fields) == F.col("n_fields"))
    raw_value = F.get(fields, "value_index")
    lines = compute_once(
        _split_lines(_validate_file_layout(files)),
        [*FILE_COLUMNS, "is_header", "raw_line", "file_fault"],
        fits_header=field_count_matches,
        has_value_text=raw_value != "",
        read_at=F.when(
            field_count_matches, parse_timestamp(F.get(fields, "time_index"))
        ),
        sensor_value=F.when(field_count_matches, parse_number(raw_value)),
    )
    reject_reason = (
        F.when(is_header, F.col("file_fault"))
        .when(~F.col("fits_header"), "field_count")
        .when(F.col("read_at").isNull(), "bad_date")
        .when(F.col("has_value_text") & F.col("sensor_value").isNull(), "bad_value")
    )
    invalid_line = F.when(~is_header & F.col("fault").isNotNull(), F.col("raw_line"))
    return lines.withColumn("fault", reject_reason).select(
        *FILE_COLUMNS,
        "is_header",
        "read_at",
        "sensor_value",
        "fault",
        invalid_line.alias("raw_line")
    )


def extract_readings(lines: DataFrame) -> DataFrame:
    """Select the readings from parsed lines, using the ``sensor_readings`` schema."""
    return lines.filter(F.col("read_at").isNotNull()).select(
        *TABLE_SCHEMAS["sensor_readings"].names
    )


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Select the rejects from parsed lines. ``raw_line`` is null if the whole file is rejected."""
    rejects = lines.filter(F.col("fault").isNotNull())
    return rejects.select(
        "file_name", F.col("fault").alias("reason"), "raw_line", "landed_at"
    )


def _validate_file_layout(files: DataFrame) -> DataFrame:
    """Validate each file's name and header, and find the indices of the time and value fields."""
    text = F.replace("file_text", F.lit("\r\n"), F.lit("\n"))
    files_with_header = files.select(
        extract_aircraft_id(F.col("file_name")).alias("aircraftid"),
        "file_name",
        "landed_at",
        text.alias("text"),
        F.split(F.lower(F.substring_index(text, "\n", 1)), SEPARATOR).alias("header"),
    )
    header = F.col("header")
    reject_reason = (
        F.when(F.col("aircraftid").isNull(), "not_flight_file")
        .when(F.col("text") == "", "empty_file")
        .when(
            ~(
                _has_field_once(header, TIME_FIELD)
                & _has_field_once(header, VALUE_FIELD)
            ),
            "bad_header",
        )
    )
    return compute_once(
        files_with_header,
        [*FILE_COLUMNS, "text"],
        file_fault=reject_reason,
        n_fields=F.size(header),
        time_index=(F.array_position(header, TIME_FIELD) - 1).cast("int"),
        value_index=(F.array_position(header, VALUE_FIELD) - 1).cast("int"),
    )


def _has_field_once(header: Column, name: str) -> Column:
    return F.size(header) - F.size(F.array_remove(header, name)) == 1


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines and split those into fields. An invalid file yields one empty line."""
    valid_text = F.when(F.col("file_fault").isNull(), F.col("text")).otherwise("")
    return (
        files.select(
            "*", F.posexplode(F.split(valid_text, "\n")).alias("line_no", "raw_line")
        )
        .withColumn("is_header", F.col("line_no") == 0)
        .filter(F.col("is_header") | (F.col("raw_line") != ""))
        .withColumn("fields", F.split("raw_line", SEPARATOR))
    )
