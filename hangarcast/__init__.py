"""Predict unscheduled aircraft maintenance from utilization and sensor data with Spark."""

__version__ = "0.1.0"
