"""Test each job against hand-calculated results for one synthetic aircraft over ten days.

The daily sensor means are 60, 70, 80 and 62 on March 1, 2, 3 and 9. March 2 and 3 are labeled
Maintenance because of the interruption on March 8. The ``current`` decision tree classifies all
four days correctly, while ``previous`` classifies two correctly.
"""

from datetime import date
from math import log, sqrt

import pytest

from hangarcast import plans, reports
from hangarcast.schemas import MAINTENANCE as M
from hangarcast.schemas import NON_MAINTENANCE as N
from tests.support import AIRCRAFT as A
from tests.support import (
    assert_same_rows,
    at,
    make_interruption,
    make_reading,
    usage,
    write_tables,
)

NIGHT = "010324-A-ZZ-AAA.csv"
SHORT = "030324-B-ZZ-AAA.csv"
LAST = "090324-C-ZZ-AAA.csv"
STRAY = "090324-D-zz-aaa.csv"
COPY = "310224-E-ZZ-AAA.csv"
READINGS = "sensor_readings"
LOADS = "aircraft_utilization"
LOG = "operation_interruptions"


def march_date(day):
    return date(2024, 3, day)


TABLES = {
    LOADS: [
        usage("2024-03-01", 9.0, "2024-03-02"),
        usage("2024-03-01", 1.0, "2024-03-04"),
        usage("2024-03-02", 2.0, "2024-03-03"),
        usage("2024-03-03", 3.0, "2024-03-04"),
        usage("2024-03-09", 4.0, "2024-03-10"),
        usage("2024-03-10", None, "2024-03-11"),
    ],
    READINGS: [
        make_reading("2024-03-01 23:50", 58.0, "2024-03-02 06:00", file=NIGHT),
        make_reading("2024-03-01 23:55", 62.0, "2024-03-02 06:00", file=NIGHT),
        make_reading("2024-03-02 00:05", 70.0, "2024-03-02 06:00", file=NIGHT),
        make_reading("2024-03-03 08:00", 80.0, "2024-03-03 12:00", file=SHORT),
        make_reading(None, None, "2024-03-03 12:00", file=SHORT),
        make_reading("2024-03-09 08:00", 62.0, "2024-03-09 12:00", file=LAST),
        make_reading("2024-03-09 08:00", None, "2024-03-09 12:00", "zz-aaa", STRAY),
    ],
    LOG: [
        make_interruption("2024-03-08 10:00", recorded_at="2024-03-09"),
        make_interruption("2024-03-18", recorded_at="2024-03-18"),
        make_interruption("2024-03-01", "2100", "2024-03-01"),
        make_interruption("2024-03-02", recorded_at="2024-03-02", aircraft="ZZ-NEW"),
    ],
    "sensor_files": [
        (NIGHT, at("2024-03-11"), "date;Value\n2024-03-10 08:00:00;90"),
        (COPY, at("2024-03-12"), "date;Value\r\n2024-03-10 08:00:00;90"),
        ("010324-notes.txt", at("2024-03-12"), "é"),
    ],
    "prediction_requests": [
        (1, A, "2024-03-01", at("2024-03-02 00:00")),
        *[(2, A, "2024-03-01", at("2024-03-02 06:00"))] * 2,
        (3, A, "2024-03-02", at("2024-03-02 06:00")),
        (4, A, "01-03-2024", at("2024-03-20")),
    ],
    "stored_matrix": [
        (1, "1", "2", "0", "60", N),
        (2, "3", "2.0", "0", "62", M),
        (3, "2", "2", "0", "64", N),
        (4, "4", "2", "0", "66", M),
        (5, "4", "2", "0", "66", M),
        (6, "1", "2.5", "0", "60", N),
        (7, "1", "2", "0", "60", "maintenance"),
    ],
    "stored_tree": [
        (1, "current", 0, False, "avg_value", 62.0, 2, 3, 4, 4),
        (2, "current", 1, True, "", 0.0, 2, 2, 3, 1),
        (3, "current", 1, True, "", 0.0, 3, 3, 1, 3),
        (4, "previous", 0, False, "flighthours", 2.0, 5, 6, 2, 5),
        (5, "previous", 1, True, "", 0.0, 5, 5, 1, 1),
        (6, "previous", 1, True, "", 0.0, 6, 6, 1, 4),
    ],
}


def compute_psi(month_counts, baseline_counts):
    """Compute the population stability index (PSI) with add-one smoothing.

    Each argument encodes ten bin counts as a string of digits. The counts must total four days
    for the month and five rows for the baseline.
    """
    pairs = zip(map(int, month_counts), map(int, baseline_counts), strict=True)
    return sum(
        ((p + 1) / 14 - (q + 1) / 15) * log((p + 1) / 14 * 15 / (q + 1))
        for p, q in pairs
    )


# Filters for jobs with large outputs; EXPECTED lists only the matching rows.
CONDITIONS = {
    plans.stored_matrix_load: "row_id IN (2, 6, 7)",
    reports.threshold_sweep: "model_name = 'current' AND threshold_pct IN (24, 25, 75)",
    reports.feature_profile_by_label: "feature = 'flighthours'",
    reports.feature_correlations: "correlation IS NOT NULL",
    reports.sensor_lead_up_profile: "n_pairs > 0 OR day_offset IN (-15, -14, 7, 8)",
}

EXPECTED = {
    plans.sensor_file_catalog: [
        (NIGHT, A, march_date(1), 33, True, True),
        (COPY, A, None, 34, True, False),
        ("010324-notes.txt", None, march_date(1), 2, False, False),
    ],
    plans.stored_matrix_load: [
        (2, [3, 2, 0, 62], 1, "ok"),
        (6, None, 0, "bad_feature"),
        (7, [1, 2, 0, 60], None, "bad_label"),
    ],
    plans.rolling_features: [
        (A, march_date(1), 1, 1.0, 2, 0.0, 60.0, None),
        (A, march_date(2), 2, 3.0, 4, 0.0, 190 / 3, None),
        (A, march_date(3), 3, 6.0, 6, 0.0, 67.5, None),
        (A, march_date(9), 2, 7.0, 4, 0.0, 71.0, 190 / 3),
        (A, march_date(10), 2, 4.0, 4, 0.0, 62.0, 67.5),
    ],
    plans.interruption_distance: [
        (A, march_date(1), 7, None, 1.0, 2),
        (A, march_date(2), 6, None, 3.0, 4),
        (A, march_date(3), 5, None, 6.0, 6),
        (A, march_date(9), 9, 1, 4.0, 2),
        (A, march_date(10), 8, 2, 4.0, 4),
    ],
    plans.request_features_as_of: [
        (1, 9.0, 2, 0.0, None, 0, "no_sensor"),
        (2, 9.0, 2, 0.0, 60.0, 2, "ok"),
        (3, None, None, None, 70.0, 1, "no_utilization"),
        (4, None, None, None, None, 0, "bad_request"),
    ],
    plans.revised_answers: [
        (1, A, march_date(1), at("2024-03-02 00:00"), "no_sensor", N),
        (3, A, march_date(2), at("2024-03-02 06:00"), "no_utilization", M),
    ],
    plans.nightly_run: [
        (A, march_date(1), "deleted", 60.0, N, None, None, None),
        (A, march_date(2), "deleted", 70.0, M, None, None, None),
        (A, march_date(3), "unchanged", 80.0, M, 80.0, M, M),
        (A, march_date(9), "unchanged", 62.0, N, 62.0, N, N),
        (A, march_date(10), "inserted", None, None, 90.0, N, None),
    ],
    plans.incomplete_day_scoring: [(A, march_date(10), 2, 2, 0.5, 0.25, 0.75, N)],
    reports.source_quality_report: [
        (READINGS, "null_time", 7, 1),
        (READINGS, "null_value", 7, 2),
        (READINGS, "unknown_aircraft", 7, 1),
        (LOADS, "null_measure", 6, 1),
        (LOADS, "out_of_range", 6, 0),
        (LOADS, "repeated_key", 6, 1),
        (LOG, "null_field", 4, 0),
        (LOG, "unknown_aircraft", 4, 1),
    ],
    reports.source_coverage: [(A, 4, 1, 0, 1), ("zz-aaa", 0, 0, 1, 0)],
    reports.train_serve_skew: [
        (A, march_date(1), 2, 60.0, 3, 190 / 3),
        (A, march_date(2), 1, 70.0, 0, None),
    ],
    reports.late_label_audit: [(A, march_date(2), at("2024-03-09"), 0)],
    reports.flight_summary: [
        (
            A,
            NIGHT,
            3,
            58.0,
            70.0,
            190 / 3,
            at("2024-03-01 23:50"),
            at("2024-03-02 00:05"),
            1,
            600,
        ),
        (A, SHORT, 2, 80.0, 80.0, 80.0, *[at("2024-03-03 08:00")] * 2, 0, None),
        (A, LAST, 1, 62.0, 62.0, 62.0, *[at("2024-03-09 08:00")] * 2, 0, None),
        ("zz-aaa", STRAY, 1, None, None, None, *[at("2024-03-09 08:00")] * 2, 0, None),
    ],
    reports.fleet_kpi_rollup: [
        (aircraft, month, 5, 2, 10.0, 10, 0.0)
        for aircraft in (A, "ALL")
        for month in ("2024-03", "ALL")
    ],
    reports.interruption_rates: [
        ("3453", march_date(1), 2, 1, 10.0, 200.0, 1),
        ("2100", march_date(1), 1, 1, 10.0, 100.0, 2),
    ],
    reports.interruption_survival: [
        (0, 3, 0, 1, 1.0),
        (10, 2, 1, 0, 0.5),
        (16, 1, 0, 1, 0.5),
    ],
    reports.recurring_faults: [(A, "3453", march_date(8), march_date(18), 2)],
    reports.sensor_lead_up_profile: [
        (-14, 0, None),
        (-9, 1, 62.0),
        (-7, 1, 60.0),
        (-6, 1, 70.0),
        (-5, 1, 80.0),
        (1, 1, 62.0),
        (7, 0, None),
    ],
    reports.feature_profile_by_label: [
        (N, "flighthours", 3, 0, 1.0, 9.0, 14 / 3, 4.0, sqrt(49 / 3)),
        (M, "flighthours", 2, 0, 2.0, 3.0, 2.5, 2.5, sqrt(0.5)),
    ],
    reports.feature_correlations: [
        ("flighthours", "avg_value", 5, 11.6 / 13.6),
        ("flighthours", "label", 5, 2.6 / sqrt(8.16)),
        ("avg_value", "label", 5, 3.2 / sqrt(32.64)),
    ],
    reports.feature_drift: [
        ("flighthours", march_date(1), 4, compute_psi("1010101000", "1010102000")),
        ("flightcycles", march_date(1), 4, compute_psi("4000000000", "5000000000")),
        ("delayedminutes", march_date(1), 4, compute_psi("4000000000", "5000000000")),
        ("avg_value", march_date(1), 4, compute_psi("1010000002", "1010102000")),
    ],
    reports.confusion_matrix: [
        *(("current", *cell) for cell in [(N, N, 1), (N, M, 1), (M, N, 1), (M, M, 2)]),
        *(("previous", *cell) for cell in [(N, N, 2), (N, M, 0), (M, N, 0), (M, M, 3)]),
    ],
    reports.saved_tree_metrics: [
        ("current", 5, 1, 1, 1, 2, 0.6, 0.4, 0.5, 2 / 3, 0.5, 2 / 3, 0.6),
        ("previous", 5, 2, 0, 0, 3, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 0.6),
    ],
    reports.monthly_class_metrics: [
        ("current", march_date(1), 4, 1.0, 0.0, 0.5, 1.0, 1.0, 1.0, 1.0),
        ("previous", march_date(1), 4, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5),
    ],
    reports.tree_disagreement: [("previous", march_date(1), 4, 0, 2, -sqrt(2))],
    reports.threshold_sweep: [
        ("current", 24, 5, 3, 0.6, 1.0, 1.0, 3.5 / 6),
        ("current", 25, 3, 2, 2 / 3, 2 / 3, 0.5, 3.5 / 6),
        ("current", 75, 0, 0, None, 0.0, 0.0, 3.5 / 6),
    ],
    reports.tree_node_calibration: [
        (1, "current", 4, 2, 0.5, 0.5),
        (2, "current", 2, 0, 0.0, 0.25),
        (3, "current", 2, 2, 1.0, 0.75),
        (4, "previous", 4, 2, 0.5, 5 / 7),
        (5, "previous", 2, 1, 0.5, 0.5),
        (6, "previous", 2, 1, 0.5, 0.8),
    ],
    reports.warning_explanations: [
        (A, march_date(2), 0, 1, "avg_value", 62.0, 70.0, False),
        (A, march_date(3), 0, 1, "avg_value", 62.0, 80.0, False),
    ],
    reports.alert_episodes: [(A, march_date(2), march_date(3), 2, 0.75, True)],
    reports.warning_lead_times: [
        (A, march_date(8), 2, 2, 6),
        (A, march_date(18), 0, 0, None),
        ("ZZ-NEW", march_date(2), 0, 0, None),
    ],
    reports.arrival_delays: [
        (READINGS, 0, 4, 4 / 6),
        (READINGS, 1, 2, 1.0),
        (LOADS, 1, 5, 5 / 6),
        (LOADS, 3, 1, 1.0),
        (LOG, 0, 3, 0.75),
        (LOG, 1, 1, 1.0),
    ],
    reports.registration_mismatches: [
        (READINGS, "zz-aaa", 1, A),
        (LOG, "ZZ-NEW", 1, None),
    ],
    reports.duplicate_flights: [(COPY, A, at("2024-03-10 08:00"), 1, NIGHT)],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, example, job):
    assert_same_rows(
        job(spark, example).filter(CONDITIONS.get(job, "true")), EXPECTED[job]
    )


def test_downtime_merges_overlapping_intervals_and_splits_at_month_boundaries(
    spark, tmp_path
):
    interruptions = [
        *[make_interruption("2024-02-29 23:00", minutes=120)] * 2,
        make_interruption("2024-03-01 00:30", None, minutes=60),
        make_interruption("2024-03-01 01:30", minutes=10),
        make_interruption("2024-03-01 01:40:01", "2100", minutes=1),
        make_interruption("2024-03-31 23:00", "2100", minutes=60),
        make_interruption("2024-05-01", minutes=0),
    ]
    downtime_df = reports.aircraft_downtime(
        spark, write_tables(tmp_path, **{LOG: interruptions})
    )
    assert_same_rows(
        downtime_df,
        [
            (A, date(2024, 2, 1), 1, 3600, 3600, 1 - 3600 / (29 * 86_400)),
            (A, march_date(1), 3, 9660, 2400, 1 - 9660 / (31 * 86_400)),
        ],
    )


def test_bootstrap_intervals_have_zero_width_for_single_aircraft(spark, example):
    rows = reports.metric_intervals(spark, example).drop("metric").collect()
    assert_same_rows(
        rows, [("current", 1, 1.0, 1.0, 1.0), ("previous", 1, 0.5, 0.5, 0.5)] * 5
    )
