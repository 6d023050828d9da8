"""Check that sketches and the random split are within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from hangarcast import plans, reports
from hangarcast.reports.sketches import SENSOR_QUANTILES
from hangarcast.schemas import FEATURES, LABELS
from tests.support import select


@pytest.fixture(params=["large_fleet", "odd_fleet", "empty_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimates, probabilities, values):
    """Assert that estimates are sorted members of ``values`` with rank error <= 0.001 * n + 1."""
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimates, "left") + 1
    max_rank = np.searchsorted(values, estimates, "right")
    target_rank = np.array(probabilities) * len(values)
    tolerance = 0.001 * len(values) + 1
    assert (
        (min_rank <= max_rank)
        & (min_rank - tolerance <= target_rank)
        & (target_rank <= max_rank + tolerance)
    ).all()
    assert list(estimates) == sorted(estimates)


def test_sensor_quantiles(spark, data_dir):
    readings = select(
        data_dir, "SELECT aircraftid, sensor_value FROM sensor_readings"
    ).dropna()
    values_by_aircraft = dict(list(readings.groupby("aircraftid").sensor_value))
    rows = reports.approx_sensor_quantiles(spark, data_dir).collect()
    assert sorted(row.aircraftid for row in rows) == sorted(values_by_aircraft)
    for aircraft, n_values, *estimates in rows:
        assert n_values == len(values_by_aircraft[aircraft])
        assert_within_rank_error(
            estimates, list(SENSOR_QUANTILES.values()), values_by_aircraft[aircraft]
        )


def test_feature_bins(spark, data_dir):
    samples = select(data_dir, "FROM usable_rows")
    edges = (
        reports.approx_feature_bins(spark, data_dir).toPandas().sort_values("edge_no")
    )
    assert set(edges.feature) == (set(FEATURES) if len(samples) else set())
    for feature, feature_edges in edges.groupby("feature"):
        assert list(feature_edges.edge_no) == list(range(1, 32)) and set(
            feature_edges.n_rows
        ) == {len(samples)}
        assert_within_rank_error(
            feature_edges.edge_value, feature_edges.edge_no / 32, samples[feature]
        )


def test_fleet_activity(spark, data_dir):
    exact_counts_sql = """
        SELECT d.timeid, sum(n) FILTER (r.timeid = d.timeid) AS n_readings,
            count(DISTINCT aircraftid) FILTER (r.timeid = d.timeid) AS n_aircraft,
            count(DISTINCT file_name) FILTER (r.timeid = d.timeid) AS n_flights,
            count(DISTINCT aircraftid) AS n_aircraft_7d, count(DISTINCT file_name) AS n_flights_7d
        FROM (SELECT DISTINCT timeid FROM dated_readings) d
        JOIN (SELECT timeid, aircraftid, file_name, count(*) n FROM dated_readings GROUP BY ALL) r
            ON r.timeid BETWEEN d.timeid - 6 AND d.timeid
        GROUP BY ALL
        ORDER BY ALL
    """
    expected = select(data_dir, exact_counts_sql)
    activity = reports.approx_fleet_activity(spark, data_dir)
    assert activity.columns == list(expected.columns)
    for row, expected_row in zip(
        sorted(activity.collect()), expected.itertuples(False), strict=True
    ):
        assert row[:2] == expected_row[:2]
        assert row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_split_ratio_is_consistent_across_labels_and_row_ids(spark, data_dir):
    samples = select(data_dir, "SELECT row_id, label FROM usable_rows ORDER BY row_id")
    rows = plans.train_test_split(spark, data_dir).toPandas().sort_values("row_id")
    assert rows[["row_id", "label"]].values.tolist() == samples.values.tolist()
    assert set(rows.split_name) <= {"train", "test"}
    for group in (
        rows,
        rows[: len(rows) // 2],
        *(rows[rows.label == label] for label in LABELS),
    ):
        n_train = (group.split_name == "train").sum()
        assert abs(n_train - 0.7 * len(group)) <= 2.5 * math.sqrt(len(group))
