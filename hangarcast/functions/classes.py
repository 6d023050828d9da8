"""Conversions between class labels, their numeric encodings and risk scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.schemas import MAINTENANCE, NON_MAINTENANCE

RISK_THRESHOLD = 0.5


def bool_to_label(is_positive: Column) -> Column:
    """Map true to Maintenance and false to NonMaintenance, preserving nulls."""
    return F.when(is_positive, MAINTENANCE).when(~is_positive, NON_MAINTENANCE)


def encode_label(label: Column) -> Column:
    """Encode NonMaintenance as 0, Maintenance as 1 and any other value as null."""
    return F.when(label == NON_MAINTENANCE, 0).when(label == MAINTENANCE, 1)


def is_maintenance(column: str) -> Column:
    """Check whether a label or prediction column equals Maintenance."""
    return F.col(column) == MAINTENANCE


def predicted_label(risk: Column) -> Column:
    """Return the more probable class; ties resolve to NonMaintenance."""
    return bool_to_label(risk > RISK_THRESHOLD)
