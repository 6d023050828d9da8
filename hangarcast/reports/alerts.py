"""Reports on the current model's maintenance warnings, for inspection planning."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.datasets import (
    load_event_days,
    load_feature_days,
    load_positive_days,
    load_scored_days,
)
from hangarcast.functions.classes import is_maintenance
from hangarcast.literals import create_literal_df
from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import Tree
from hangarcast.operators.labels import expand_over_horizon, with_label
from hangarcast.operators.sequences import sessionize_intervals
from hangarcast.schemas import DAY_KEY, FEATURES, MAINTENANCE
from hangarcast.sources import FleetData

DECISION_PATH_SCHEMA = """
    leaf_id bigint, node_depth int, node_id bigint, feature string, threshold double,
    went_left boolean
"""


def top_risk_aircraft(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Return the highest-risk aircraft per day, breaking ties by descending flight hours.

    Spark applies the limit within each task before the shuffle, avoiding a full sort of each day.
    """
    risk_window = Window.partitionBy("timeid").orderBy(
        F.desc("risk"), F.desc("flighthours"), "aircraftid"
    )
    return (
        load_scored_days(FleetData(spark, data_dir))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= per_day)
        .select("timeid", "risk_rank", "aircraftid", "risk", "avg_value")
    )


def warning_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each Maintenance prediction with one row per split on its decision path."""
    data = FleetData(spark, data_dir)
    tree = load_tree_from_table(data.tree_nodes())
    value = F.coalesce(
        *(F.when(F.col("feature") == name, F.col(name)) for name in FEATURES)
    )
    return (
        load_feature_days(data)
        .withColumn("leaf_id", tree.leaf_column())
        .join(F.broadcast(_get_alert_decision_paths(spark, tree)), "leaf_id")
        .withColumn("feature_value", value)
        .select(
            *DAY_KEY,
            "node_depth",
            "node_id",
            "feature",
            "threshold",
            "feature_value",
            "went_left"
        )
    )


def _get_alert_decision_paths(spark: SparkSession, tree: Tree) -> DataFrame:
    """Return the splits on the decision path to each leaf that predicts Maintenance."""
    splits = [
        (
            path[-1].node_id,
            depth,
            node.node_id,
            node.feature,
            node.threshold,
            child is node.left,
        )
        for path in tree.leaf_paths()
        if path[-1].prediction == MAINTENANCE
        for depth, (node, child) in enumerate(pairwise(path))
    ]
    return create_literal_df(spark, splits, DECISION_PATH_SCHEMA)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily warnings into episodes and flag those followed by an interruption.

    An episode is confirmed if and only if at least one of its days is labelled Maintenance.
    """
    data = FleetData(spark, data_dir)
    warnings_df = with_label(
        load_scored_days(data).filter(is_maintenance("prediction")),
        load_positive_days(data),
    )
    epoch_day = F.unix_date("timeid")
    episodes = sessionize_intervals(
        warnings_df, ["aircraftid"], epoch_day, epoch_day, max_gap=1
    )
    return episodes.agg(
        F.min("timeid").alias("first_day"),
        F.max("timeid").alias("last_day"),
        F.count("*").alias("n_days"),
        F.max("risk").alias("max_risk"),
        F.bool_or(is_maintenance("label")).alias("confirmed"),
    ).drop("span_no")


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning count and lead time in days for each interruption."""
    data = FleetData(spark, data_dir)
    horizon_df = expand_over_horizon(
        load_event_days(data).withColumn("event_day", F.col("timeid"))
    )
    is_warning = is_maintenance("prediction")
    return (
        horizon_df.join(load_scored_days(data), DAY_KEY, "left")
        .groupBy("aircraftid", F.col("event_day").alias("timeid"))
        .agg(
            F.count("prediction").alias("n_scored"),
            F.count_if(is_warning).alias("n_warnings"),
            F.max(F.when(is_warning, F.col("days_ahead"))).alias("lead_days"),
        )
    )
