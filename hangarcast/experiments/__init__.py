"""Experiments with hyperparameters, splits and models that differ from the standard tree."""

from hangarcast.experiments.alternatives import (
    ensemble_comparison,
    logistic_risk_model,
    operating_regimes,
)
from hangarcast.experiments.fleet import (
    days_to_interruption_model,
    per_aircraft_trees,
    tree_aircraft_holdout,
    tree_monthly_backtest,
)
from hangarcast.experiments.trees import (
    tree_class_weighted,
    tree_feature_importance,
    tree_holdout_predictions,
    tree_structure_export,
    tree_tuning,
)
from hangarcast.experiments.variants import (
    horizon_comparison,
    sensor_baseline_comparison,
)

__all__ = [
    "days_to_interruption_model",
    "ensemble_comparison",
    "horizon_comparison",
    "logistic_risk_model",
    "operating_regimes",
    "per_aircraft_trees",
    "sensor_baseline_comparison",
    "tree_aircraft_holdout",
    "tree_class_weighted",
    "tree_feature_importance",
    "tree_holdout_predictions",
    "tree_monthly_backtest",
    "tree_structure_export",
    "tree_tuning",
]
