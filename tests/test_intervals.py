"""Test bootstrap confidence intervals against a NumPy reference with many more resamples."""

import numpy as np
import pytest

from hangarcast import reports
from hangarcast.reports import intervals
from hangarcast.schemas import MAINTENANCE
from tests.support import select


def test_bounds_match_reference_bootstrap(spark, medium_fleet, monkeypatch):
    monkeypatch.setattr(intervals, "AIRCRAFT_PER_LOT", 8)
    rows = reports.metric_intervals(spark, medium_fleet).collect()
    assert len(rows) == 10
    scored_pdf = select(medium_fleet, "FROM scored_days")
    for row in rows:
        model_pdf = scored_pdf[scored_pdf.model_name == row.model_name]
        y_pred, y_true = (
            model_pdf.prediction == MAINTENANCE,
            model_pdf.label == MAINTENANCE,
        )
        denominator_mask = {
            "accuracy": y_pred | ~y_pred,
            "precision_m": y_pred,
            "precision_nm": ~y_pred,
            "recall_m": y_true,
            "recall_nm": ~y_true,
        }[row.metric]
        n_correct, n_total = (
            mask.groupby(model_pdf.aircraftid).sum().to_numpy()
            for mask in (denominator_mask & (y_pred == y_true), denominator_mask)
        )
        sample_indices = np.random.default_rng(0).integers(
            len(n_total), size=(20_000, len(n_total))
        )
        estimates = n_correct[sample_indices].sum(axis=1) / n_total[sample_indices].sum(
            axis=1
        )
        limits = np.quantile(estimates, [0.01, 0.045, 0.955, 0.99])
        assert row.n_aircraft == len(n_total)
        assert row.estimate == pytest.approx(n_correct.sum() / n_total.sum())
        assert (
            limits[0]
            <= row.lower_bound
            <= limits[1]
            < limits[2]
            <= row.upper_bound
            <= limits[3]
        )


def test_empty_input_returns_null_metrics(spark, empty_fleet):
    rows = reports.metric_intervals(spark, empty_fleet).collect()
    assert [row[2:] for row in rows] == [(0, None, None, None)] * 15
