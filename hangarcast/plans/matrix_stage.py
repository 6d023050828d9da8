"""The management stage: build a training matrix from flight, warehouse and maintenance data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.datasets import load_parsed_lines, load_positive_days
from hangarcast.functions.dates import truncate_to_day
from hangarcast.operators.matrix import training_matrix
from hangarcast.operators.projection import sum_columns
from hangarcast.operators.sensor import mean_value, value_total_aggs
from hangarcast.plans.workspace import Workspace
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS, SUBSYSTEM
from hangarcast.sinks.scratch import temporary_table
from hangarcast.sources import FleetData


def build_matrix(
    data: FleetData,
    workspace: Workspace,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Save the labelled matrix as CSV in the workspace and return the saved data.

    Malformed files and lines do not fail the job. They are counted in the workspace's
    ``intake`` table, in the same pass over the files that computes the daily means.
    """
    utilization = data.utilization()
    labels = load_positive_days(data, subsystem, horizon_days)
    with temporary_table(
        _aggregate_lines(load_parsed_lines(data)), "line-tally"
    ) as line_stats:
        totals = line_stats.groupBy(*DAY_KEY).agg(*sum_columns("n_values", "value_sum"))
        matrix = training_matrix(
            utilization, totals.select(*DAY_KEY, mean_value()), labels
        )
        saved_matrix = workspace.save_matrix(matrix)
        workspace.intake.replace(_build_ingestion_report(line_stats))
    return saved_matrix


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and value totals by aircraft, day (null for non-readings) and fault."""
    grouped = lines.groupBy(
        "aircraftid", truncate_to_day("read_at").alias("timeid"), "is_header", "fault"
    )
    return grouped.agg(F.count("*").alias("n_lines"), *value_total_aggs())


def _build_ingestion_report(line_stats: DataFrame) -> DataFrame:
    """Count files and lines by fault, reporting valid ones as ``sound``."""
    return line_stats.groupBy(
        F.when(F.col("is_header"), "file").otherwise("line").alias("unit"),
        F.coalesce("fault", F.lit("sound")).alias("verdict"),
    ).agg(F.sum("n_lines").alias("n"))
