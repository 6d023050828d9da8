"""Test the parsing, file name and date functions. All malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from hangarcast.functions.classes import encode_label, predicted_label
from hangarcast.functions.dates import (
    day_literal,
    truncate_to_day,
    truncate_to_month,
    to_epoch_seconds,
)
from hangarcast.functions.file_names import (
    format_date_stamp,
    extract_aircraft_id,
    extract_file_date,
    extract_date_stamp_number,
)
from hangarcast.functions.parsing import (
    parse_count,
    parse_date,
    parse_number,
    parse_timestamp,
)
from hangarcast.literals import create_literal_df
from tests.awkward_fleet import BAD_DAYS, BAD_TIMES, INVALID_NUMBER_STRINGS
from tests.support import at, day


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each key to its value."""

    def assert_mapping(expression, expected, data_type="string"):
        input_df = create_literal_df(spark, zip(expected), f"x {data_type}")
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_mapping


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "60": 60.0,
        "-61.25": -61.25,
        "+7e1": 70.0,
        "1E-2": 0.01,
        "1" + "0" * 120: 1e120,
    }
    invalid = [*INVALID_NUMBER_STRINGS, None, "60\n", "9" * 400]
    check(parse_number(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_int32_values(check):
    valid = {"3": 3, "3.0": 3, "30e-1": 3, "007": 7, "-2147483648": -(2**31)}
    invalid = [*INVALID_NUMBER_STRINGS, None, "2.5", "2147483648"]
    check(parse_count(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_dates(check):
    valid = {text: day(text) for text in ("2024-02-29", "0001-01-01", "9999-12-31")}
    check(parse_date(F.col("x")), valid | dict.fromkeys([*BAD_DAYS, "0000-01-01"]))


def test_parse_timestamp_accepts_times_in_dst_gap(check):
    valid = {text: at(text) for text in ("2024-03-10 02:30:00", "2024-02-29 23:59:59")}
    check(parse_timestamp(F.col("x")), valid | dict.fromkeys(BAD_TIMES))


def test_aircraft_id_is_the_six_characters_before_the_extension(check):
    valid = {
        "100324-A1-ZZ-AAA.csv": "ZZ-AAA",
        "zz-aaa.csv": "zz-aaa",
        "AB_copy.csv": "B_copy",
    }
    invalid = ["Z-AAA.csv", "100324-ZZ-AAA.CSV", "100324-ZZ-AAA.csv.tmp", ""]
    check(extract_aircraft_id(F.col("x")), valid | dict.fromkeys(invalid))


def test_file_date_uses_ddmmyy_with_base_year_2000(check):
    valid = {"100324-x.csv": day("2024-03-10"), "311299": day("2099-12-31")}
    check(
        extract_file_date(F.col("x")),
        valid | dict.fromkeys(["290223-x", "+10324", "10032", ""]),
    )
    check(format_date_stamp(F.col("x")), {day("2024-03-10"): "100324"}, "date")


def test_date_stamp_number_defaults_to_zero(check):
    valid = {"100324-x.csv": 100324, "311299": 311299}
    check(
        extract_date_stamp_number(F.col("x")),
        valid | dict.fromkeys(["101324", "1003x4", "notes.txt", ""], 0),
    )


def test_truncates_timestamps_to_day_and_month(check):
    times = [
        at("2024-03-10 00:00:00"),
        at("2024-02-29 23:59:59"),
        at("1969-12-31 23:59:59"),
    ]
    check(
        truncate_to_day("x"),
        {time: time.date() for time in times} | {None: None},
        "timestamp_ntz",
    )
    check(
        truncate_to_month("x"),
        {time: time.date().replace(day=1) for time in times},
        "timestamp_ntz",
    )


def test_epoch_seconds_ignore_daylight_saving(check):
    times = [at("2024-03-10 01:59:59"), at("2024-03-10 03:00:00")]
    expected = {time: (time - at("1970-01-01")).total_seconds() for time in times}
    check(to_epoch_seconds("x"), expected, "timestamp_ntz")


@pytest.mark.parametrize(
    "value", [day("0001-01-01"), day("1582-10-10"), day("2024-03-10"), None]
)
def test_day_literal(spark, value):
    assert spark.range(1).select(day_literal(value)).first()[0] == value


def test_encode_label_requires_exact_match(check):
    unknown = dict.fromkeys(["maintenance", "Maintenance ", "", None])
    check(encode_label(F.col("x")), {"NonMaintenance": 0, "Maintenance": 1} | unknown)


def test_risk_at_threshold_predicts_non_maintenance(check):
    expected = {0.5: "NonMaintenance", 0.500001: "Maintenance", None: None}
    check(predicted_label(F.col("x")), expected, "double")
