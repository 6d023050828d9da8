"""Feature tables that join utilization with the daily sensor mean."""

from pyspark.sql import DataFrame

from hangarcast.operators.joins import salted_join
from hangarcast.operators.labels import with_label
from hangarcast.operators.sensor import compute_daily_means, drop_null_values
from hangarcast.operators.utilization import get_latest_utilization
from hangarcast.schemas import DAY_KEY, FEATURES, MEASURES


def training_matrix(
    utilization: DataFrame, sensor_days: DataFrame, positives: DataFrame
) -> DataFrame:
    """Return one labelled row for each utilization row whose aircraft-day has sensor data.

    Duplicate and restated utilization rows are all kept. Labels are joined on the sensor side,
    which is unique per aircraft-day, so only the final join can have skewed keys.
    """
    labelled = with_label(sensor_days.select(*DAY_KEY, "avg_value"), positives)
    joined = salted_join(
        utilization.select(*DAY_KEY, *MEASURES), labelled, DAY_KEY, "inner"
    )
    return joined.select(*DAY_KEY, *FEATURES, "label")


def complete_days(utilization: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the aircraft-days with all four features non-null, using the latest measures."""
    days = get_latest_utilization(utilization).join(
        compute_daily_means(drop_null_values(readings)), DAY_KEY
    )
    return days.select(*DAY_KEY, *FEATURES).dropna(subset=FEATURES)


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the four features into rows with a ``feature`` name and a double ``value``."""
    return df.unpivot(list(id_columns), FEATURES, "feature", "value")
