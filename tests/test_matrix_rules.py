"""Test the rules for building labelled rows from flight files, utilization and interruptions.

All test data, including the malformed text, is synthetic.
"""

import pytest

from hangarcast.operators.flight_files import (
    parse_lines,
    extract_readings,
    extract_rejects,
)
from hangarcast.operators.labels import positive_days
from hangarcast.operators.matrix import training_matrix
from hangarcast.operators.sensor import compute_daily_means
from hangarcast.operators.utilization import get_latest_utilization
from tests.support import (
    LATE_ARRIVAL_DATE,
    at,
    make_interruption,
    create_input_df,
    make_reading,
    usage,
)


def collect_matrix(spark, utilization, readings, interruptions=()):
    matrix_df = training_matrix(
        create_input_df(spark, "aircraft_utilization", utilization),
        compute_daily_means(create_input_df(spark, "sensor_readings", readings)),
        positive_days(create_input_df(spark, "operation_interruptions", interruptions)),
    )
    return sorted(matrix_df.collect(), key=str)


def collect_horizon_days(spark, events, **settings):
    days_df = positive_days(
        create_input_df(spark, "operation_interruptions", events), **settings
    )
    return sorted((str(row.timeid), row.days_to_next) for row in days_df.collect())


def parse_sensor_text(spark, text, file_name="100324-A1-ZZ-AAA.csv"):
    lines_df = parse_lines(
        create_input_df(
            spark, "sensor_files", [(file_name, at(LATE_ARRIVAL_DATE), text)]
        )
    )
    return (
        [
            (str(row.read_at), row.sensor_value)
            for row in extract_readings(lines_df).collect()
        ],
        [(row.reason, row.raw_line) for row in extract_rejects(lines_df).collect()],
    )


class TestSensorMean:
    def test_averages_over_readings_not_flights(self, spark):
        first_flight = [make_reading("2024-03-10 08:00", 1.0, file="first.csv")] * 3
        second_flight = [make_reading("2024-03-10 15:00", 5.0, file="second.csv")]
        (row,) = collect_matrix(
            spark, [usage("2024-03-10")], first_flight + second_flight
        )
        assert row.avg_value == 2.0

    def test_overnight_flight_contributes_to_both_days(self, spark):
        flight = [
            make_reading("2024-03-10 23:58", 1.0),
            make_reading("2024-03-11 00:03", 4.0),
        ]
        rows = collect_matrix(spark, [usage("2024-03-10"), usage("2024-03-11")], flight)
        assert [row.avg_value for row in rows] == [1.0, 4.0]

    def test_retains_day_with_only_null_values(self, spark):
        readings = [make_reading("2024-03-10 08:00", None), make_reading(None, 7.0)]
        (row,) = collect_matrix(spark, [usage("2024-03-10")], readings)
        assert row.avg_value is None


class TestRows:
    def test_requires_matching_utilization_and_readings(self, spark):
        readings = [
            make_reading("2024-03-11", 1.0),
            make_reading("2024-03-10", 1.0, aircraft="zz-aaa"),
        ]
        assert collect_matrix(spark, [usage("2024-03-10")], readings) == []

    def test_preserves_duplicates_and_all_versions(self, spark):
        utilization = [usage("2024-03-10", 1.0)] * 2 + [
            usage("2024-03-10", None, "2024-07-01")
        ]
        rows = collect_matrix(spark, utilization, [make_reading("2024-03-10", 1.0)])
        assert [row.flighthours for row in rows] == [1.0, 1.0, None]

    def test_multiple_interruptions_do_not_duplicate_rows(self, spark):
        events = [
            make_interruption("2024-03-10"),
            make_interruption("2024-03-10"),
            make_interruption("2024-03-12"),
        ]
        rows = collect_matrix(
            spark, [usage("2024-03-10")], [make_reading("2024-03-10", 1.0)], events
        )
        assert [row.label for row in rows] == ["Maintenance"]

    def test_selects_latest_version_even_with_nulls(self, spark):
        utilization = [
            usage("2024-03-10", 1.0, "2024-03-11"),
            usage("2024-03-10", None, "2024-03-12"),
        ]
        (row,) = get_latest_utilization(
            create_input_df(spark, "aircraft_utilization", utilization)
        ).collect()
        assert (row.flighthours, row.loaded_at) == (None, at("2024-03-12"))


class TestLabels:
    def test_horizon_covers_event_day_and_previous_six_days(self, spark):
        days = ["2024-03-03", "2024-03-04", "2024-03-10", "2024-03-11"]
        readings = [make_reading(date, 1.0) for date in days]
        rows = collect_matrix(
            spark,
            map(usage, days),
            readings,
            [make_interruption("2024-03-10 23:59:59")],
        )
        assert {str(row.timeid) for row in rows if row.label == "Maintenance"} == set(
            days[1:3]
        )
        assert len(rows) == len(days)

    def test_overlapping_horizons_count_days_to_next_event(self, spark):
        days = collect_horizon_days(
            spark, [make_interruption("2024-03-10"), make_interruption("2024-03-12")]
        )
        assert [days_to_next for _, days_to_next in days] == [6, 5, 4, 3, 2, 1, 0, 1, 0]

    @pytest.mark.parametrize(
        ("began", "first_day"),
        [
            ("2024-03-02", "2024-02-25"),
            ("2023-03-02", "2023-02-24"),
            ("2024-01-02", "2023-12-27"),
        ],
    )
    def test_horizon_spans_leap_days_and_year_boundaries(self, spark, began, first_day):
        assert collect_horizon_days(spark, [make_interruption(began)])[0] == (
            first_day,
            6,
        )

    def test_requires_exact_subsystem_code(self, spark):
        events = [
            make_interruption("2024-03-10", code)
            for code in ("03453", "3453 ", "34-53", None)
        ]
        assert collect_horizon_days(spark, events) == []

    def test_uses_custom_subsystem_and_horizon(self, spark):
        events = [
            make_interruption("2024-03-10", "2100"),
            make_interruption("2024-03-20"),
        ]
        days = collect_horizon_days(spark, events, subsystem="2100", horizon_days=2)
        assert days == [("2024-03-09", 1), ("2024-03-10", 0)]

    def test_rejects_zero_day_horizon(self, spark):
        with pytest.raises(ValueError, match="at least one day"):
            collect_horizon_days(spark, [], horizon_days=0)


class TestFlightFiles:
    @pytest.mark.parametrize(
        "text",
        [
            "date;channel;Value\n2024-03-10 08:00:00;a;61.5\n",
            "date;channel;Value\r\n\r\n2024-03-10 08:00:00;a;61.5\r\n",
            "VALUE;;unit;Date\n61.5;;;2024-03-10 08:00:00",
        ],
    )
    def test_resolves_fields_by_header_name(self, spark, text):
        assert parse_sensor_text(spark, text) == ([("2024-03-10 08:00:00", 61.5)], [])

    def test_malformed_lines_report_first_matching_reject_reason(self, spark):
        expected_rejects = [
            ("field_count", "2024-03-10 08:0"),
            ("field_count", "2024-03-10 08:00:00;1;"),
            ("bad_date", "date;Value"),
            ("bad_value", "2024-03-10 08:05:00;4,5"),
        ]
        lines = [
            "date;Value",
            *(line for _, line in expected_rejects),
            "2024-03-10 08:10:00;",
        ]
        readings, rejects = parse_sensor_text(spark, "\n".join(lines))
        assert readings == [
            ("2024-03-10 08:05:00", None),
            ("2024-03-10 08:10:00", None),
        ]
        assert rejects == expected_rejects

    @pytest.mark.parametrize(
        ("name", "text", "reason"),
        [
            ("notes.txt", "", "not_flight_file"),
            ("ZZ-AAA.csv", "", "empty_file"),
            ("ZZ-AAA.csv", "date;raw\n2024-03-10 08:00:00;1", "bad_header"),
            ("ZZ-AAA.csv", "date;Value;value\n2024-03-10 08:00:00;1;2", "bad_header"),
        ],
    )
    def test_invalid_file_is_rejected_once(self, spark, name, text, reason):
        assert parse_sensor_text(spark, text, name) == ([], [(reason, None)])

    def test_header_only_file_is_valid(self, spark):
        assert parse_sensor_text(spark, "date;Value\n") == ([], [])
