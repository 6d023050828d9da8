"""Validation and feature lookup for prediction requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_day
from hangarcast.functions.parsing import parse_date
from hangarcast.literals import create_literal_df
from hangarcast.operators.joins import (
    estimate_key_counts,
    prefilter_by_keys,
    salted_join,
)
from hangarcast.operators.projection import union_by_name
from hangarcast.operators.running import compute_running_totals
from hangarcast.operators.samples import has_all_features
from hangarcast.operators.sensor import (
    compute_daily_means,
    filter_dated_readings,
    mean_value,
    drop_null_values,
    value_total_aggs,
)
from hangarcast.operators.utilization import get_latest_utilization, latest_measure_aggs
from hangarcast.schemas import DAY_KEY, FEATURES, MEASURES
from hangarcast.sinks.scratch import materialize


def create_request_df(spark: SparkSession, aircraft_id: str, day: str) -> DataFrame:
    """Create a DataFrame containing a single request."""
    schema = "request_id bigint, aircraftid string, request_day string"
    return create_literal_df(spark, [(1, aircraft_id, day)], schema)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse ``request_day`` into ``timeid``; null for invalid dates."""
    return _with_timeid(requests.distinct())


def estimate_request_counts(requests: DataFrame) -> DataFrame:
    """Estimate the number of raw requests for each frequently requested aircraft-day."""
    return estimate_key_counts(_with_timeid(requests), DAY_KEY)


def is_valid() -> Column:
    """Whether a parsed request has both an aircraft id and a date."""
    return F.col("aircraftid").isNotNull() & F.col("timeid").isNotNull()


def is_scorable() -> Column:
    """Whether a request can be scored."""
    return F.col("status") == "ok"


def requested_days(requests: DataFrame) -> DataFrame:
    """Return the distinct aircraft-days of the valid parsed requests."""
    return requests.filter(is_valid()).select(*DAY_KEY).distinct()


def build_available_features(utilization: DataFrame, readings: DataFrame) -> DataFrame:
    """Full outer join both sources' features by aircraft-day, using the training definitions."""
    return get_latest_utilization(utilization).join(
        compute_daily_means(drop_null_values(readings)), DAY_KEY, "full"
    )


def join_features(
    requests: DataFrame, features: DataFrame, request_counts: DataFrame | None = None
) -> DataFrame:
    """Join features to parsed requests and add a ``status`` that reports missing data.

    ``features`` has one row per aircraft-day, with ``loaded_at`` set if the day is in the
    warehouse. Pass ``request_counts`` from ``estimate_request_counts`` so that ``requests`` is
    evaluated only once.
    """
    feature_lookup = features.select(*DAY_KEY, *FEATURES, "loaded_at")
    return _with_status(
        salted_join(requests, feature_lookup, DAY_KEY, "left", request_counts)
    )


def join_features_as_of(
    requests: DataFrame, utilization: DataFrame, readings: DataFrame
) -> DataFrame:
    """Point-in-time ``join_features``, using only the rows that had arrived by ``requested_at``.

    Joining requests to all earlier arrivals would be quadratic on a hot key. Instead, loads,
    sensor readings and requests are unioned into one timeline per aircraft-day, and the features
    are computed as running aggregates over it.
    """
    timeline_key = [*DAY_KEY, "moment"]
    request_events = requests.withColumnRenamed("requested_at", "moment")
    load_events = utilization.select(
        *DAY_KEY, F.col("loaded_at").alias("moment"), "loaded_at", *MEASURES
    )
    sensor_events = filter_dated_readings(drop_null_values(readings)).select(
        *DAY_KEY, F.col("landed_at").alias("moment"), "sensor_value"
    )
    source_events = prefilter_by_keys(
        union_by_name(load_events, sensor_events), requests, DAY_KEY
    )
    grouped_events = union_by_name(
        source_events, request_events.filter(is_valid()).select(*timeline_key)
    ).groupBy(*timeline_key)
    timeline = materialize(
        grouped_events.agg(*latest_measure_aggs(), *value_total_aggs()), "timeline"
    )

    version = F.when(F.col("loaded_at").isNotNull(), F.struct("loaded_at", *MEASURES))
    feature_history = compute_running_totals(
        timeline.select(
            *timeline_key, version.alias("version"), "n_values", "value_sum"
        ),
        keys=DAY_KEY,
        order="moment",
        block=truncate_to_day("moment"),
        totals={"version": F.max, "n_values": F.sum, "value_sum": F.sum},
    ).select(*timeline_key, "version.*", "n_values", mean_value())
    joined = salted_join(request_events, feature_history, timeline_key, "left")
    return _with_status(joined.fillna({"n_values": 0})).withColumnRenamed(
        "moment", "requested_at"
    )


def _with_timeid(requests: DataFrame) -> DataFrame:
    return requests.withColumn("timeid", parse_date(F.col("request_day")))


def _with_status(df: DataFrame) -> DataFrame:
    status = (
        F.when(~is_valid(), "bad_request")
        .when(F.col("loaded_at").isNull(), "no_utilization")
        .when(F.col("avg_value").isNull(), "no_sensor")
        .when(~has_all_features(), "null_feature")
        .otherwise("ok")
    )
    return df.withColumn("status", status).drop("loaded_at")
