"""Read-only reports on the source data, flight recorders, fleet and saved models."""

from hangarcast.reports.alerts import (
    alert_episodes,
    top_risk_aircraft,
    warning_explanations,
    warning_lead_times,
)
from hangarcast.reports.deliveries import (
    arrival_delays,
    duplicate_flights,
    registration_mismatches,
)
from hangarcast.reports.distributions import (
    feature_correlations,
    feature_drift,
    feature_profile_by_label,
)
from hangarcast.reports.downtime import aircraft_downtime
from hangarcast.reports.intervals import metric_intervals
from hangarcast.reports.model_quality import (
    confusion_matrix,
    monthly_class_metrics,
    saved_tree_metrics,
    threshold_sweep,
    tree_disagreement,
    tree_node_calibration,
)
from hangarcast.reports.quality import (
    late_label_audit,
    source_coverage,
    source_quality_report,
    train_serve_skew,
)
from hangarcast.reports.recorders import (
    flight_summary,
    sensor_outlier_days,
    stuck_sensor_runs,
)
from hangarcast.reports.reliability import (
    fleet_kpi_rollup,
    interruption_rates,
    interruption_survival,
    label_sweep,
    recurring_faults,
    sensor_lead_up_profile,
)
from hangarcast.reports.sketches import (
    approx_feature_bins,
    approx_fleet_activity,
    approx_sensor_quantiles,
)

__all__ = [
    "aircraft_downtime",
    "alert_episodes",
    "approx_feature_bins",
    "approx_fleet_activity",
    "approx_sensor_quantiles",
    "arrival_delays",
    "confusion_matrix",
    "duplicate_flights",
    "feature_correlations",
    "feature_drift",
    "feature_profile_by_label",
    "fleet_kpi_rollup",
    "flight_summary",
    "interruption_rates",
    "interruption_survival",
    "label_sweep",
    "late_label_audit",
    "metric_intervals",
    "monthly_class_metrics",
    "recurring_faults",
    "registration_mismatches",
    "saved_tree_metrics",
    "sensor_lead_up_profile",
    "sensor_outlier_days",
    "source_coverage",
    "source_quality_report",
    "stuck_sensor_runs",
    "threshold_sweep",
    "top_risk_aircraft",
    "train_serve_skew",
    "tree_disagreement",
    "tree_node_calibration",
    "warning_explanations",
    "warning_lead_times",
]
