"""The inference stage: predict whether an aircraft needs maintenance within a week of a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.file_names import extract_date_stamp
from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import score
from hangarcast.operators.flight_files import parse_lines, extract_readings
from hangarcast.operators.request_scope import (
    FILE_NAME_KEY,
    RequestScope,
    with_date_stamp,
)
from hangarcast.operators.requests import (
    is_scorable,
    join_features,
    parse_requests,
    requested_days,
    create_request_df,
)
from hangarcast.operators.utilization import get_latest_utilization
from hangarcast.plans.workspace import Workspace
from hangarcast.schemas import DAY_KEY, FEATURES
from hangarcast.sinks.scratch import cached
from hangarcast.sources import FleetData

# A DataFrame of requests, one (aircraft, "yyyy-MM-dd") pair, or None for the configured table.
Requests = DataFrame | tuple[str, str] | None


def answer_requests(
    data: FleetData,
    workspace: Workspace,
    requests: Requests = None,
    model_name: str | None = None,
) -> DataFrame:
    """Score the deduplicated requests, then overwrite and return the workspace's ``answers`` table.

    Uses the workspace's tree unless ``model_name`` selects one from ``stored_tree``. A request
    that cannot be scored gets a ``status`` with the reason, and null features and prediction.
    """
    tree = (
        load_tree_from_table(data.tree_nodes(), model_name)
        if model_name
        else workspace.load_tree()
    )
    if requests is None:
        requests = data.requests()
    elif isinstance(requests, tuple):
        requests = create_request_df(data.spark, *requests)

    parsed_requests = parse_requests(
        requests.select("request_id", "aircraftid", "request_day")
    )
    with cached(parsed_requests), cached(requested_days(parsed_requests)) as days:
        features = _compute_features_from_sources(data, RequestScope(days))
        answers = score(join_features(parsed_requests, features), tree).select(
            "request_id",
            *DAY_KEY,
            "status",
            *(F.when(is_scorable(), F.col(name)).alias(name) for name in FEATURES),
            "prediction",
        )
        return workspace.answers.replace(answers)


def _compute_features_from_sources(data: FleetData, scope: RequestScope) -> DataFrame:
    """Compute features directly from the warehouse and the landing folder.

    The sensor mean covers the flights that took off on the day, as these can be selected by file
    name. A flight that spans midnight is therefore attributed differently than in training; the
    ``train_serve_skew`` report shows the affected days.
    """
    measures = get_latest_utilization(scope.narrow_utilization(data.utilization()))
    sensor_means = (
        extract_readings(parse_lines(scope.narrow_files(data.flight_files())))
        .withColumn("stamp", extract_date_stamp(F.col("file_name")))
        .groupBy(*FILE_NAME_KEY)
        .agg(F.avg("sensor_value").alias("avg_value"))
    )
    return with_date_stamp(measures).join(sensor_means, FILE_NAME_KEY, "left")
