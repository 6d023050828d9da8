"""Batch scoring of the whole fleet and rescoring of past requests with a saved tree."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_feature_days
from hangarcast.functions.classes import predicted_label
from hangarcast.functions.dates import timestamp_literal
from hangarcast.models.saved import CURRENT_MODEL, load_tree_from_table
from hangarcast.models.tree import score
from hangarcast.operators.requests import join_features_as_of, parse_requests
from hangarcast.operators.samples import has_all_features
from hangarcast.operators.sensor import compute_daily_means, drop_null_values
from hangarcast.operators.utilization import get_latest_utilization
from hangarcast.schemas import DAY_KEY, FEATURES
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sources import FleetData


def fleet_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Write the leaf ID, risk and prediction for every aircraft-day with complete features."""
    data = FleetData(spark, data_dir)
    tree = load_tree_from_table(data.tree_nodes(), model_name)
    predictions = score(
        load_feature_days(data).withColumn("leaf_id", tree.leaf_column()), tree
    )
    return write_snapshot(predictions, output)


def incomplete_day_scoring(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the expected risk and its range for utilization days with missing features.

    At a split on a missing feature, both branches are followed, weighted by their share of the
    training rows. Together with ``fleet_daily_scoring`` this covers every day exactly once.
    """
    data = FleetData(spark, data_dir)
    tree = load_tree_from_table(data.tree_nodes(), model_name)
    daily_means = compute_daily_means(drop_null_values(data.readings()))
    days = get_latest_utilization(data.utilization()).join(daily_means, DAY_KEY, "left")
    risk_columns = {"risks": tree.reachable_risks(), "risk": tree.expected_risk()}
    incomplete = days.filter(~has_all_features()).withColumns(risk_columns)
    return incomplete.select(
        *DAY_KEY,
        sum(F.col(name).isNull().cast("int") for name in FEATURES).alias("n_missing"),
        F.size("risks").alias("n_leaves"),
        "risk",
        F.array_min("risks").alias("min_risk"),
        F.array_max("risks").alias("max_risk"),
        # Round so that floating-point error cannot push a risk of 0.5 over the threshold.
        predicted_label(F.round("risk", 13)).alias("prediction"),
    )


def revised_answers(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """List requests whose answer changed due to late-arriving data, so corrections can be sent.

    ``answer_then`` uses the rows available at request time, and ``answer_now`` uses all rows.
    An answer is the prediction or, if there is none, the status explaining why.
    """
    data = FleetData(spark, data_dir)
    tree = load_tree_from_table(data.tree_nodes(), model_name)
    # Duplicate each request with the maximum timestamp to compute both answers in one pass.
    as_of_times = F.array("requested_at", timestamp_literal(datetime.max))
    exploded_requests = parse_requests(data.requests()).withColumn(
        "requested_at", F.explode(as_of_times)
    )
    enriched = join_features_as_of(
        exploded_requests, data.utilization(), data.readings()
    )
    answer = F.coalesce("prediction", "status")
    return (
        score(enriched, tree)
        .groupBy("request_id", *DAY_KEY)
        .agg(
            F.min("requested_at").alias("requested_at"),
            F.min_by(answer, "requested_at").alias("answer_then"),
            F.max_by(answer, "requested_at").alias("answer_now"),
        )
        .filter(F.col("answer_then") != F.col("answer_now"))
    )
