"""Label generation: a day is positive if a logged interruption falls within its horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.classes import bool_to_label
from hangarcast.functions.dates import truncate_to_day, explode_range
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS, SUBSYSTEM


def dated_events(interruptions: DataFrame) -> DataFrame:
    """Drop incomplete log entries and add ``aircraftid`` and the start date as ``timeid``."""
    return interruptions.filter(
        F.col("aircraftregistration").isNotNull()
        & F.col("starttime").isNotNull()
        & F.col("subsystem").isNotNull()
    ).withColumns(
        {
            "aircraftid": F.col("aircraftregistration"),
            "timeid": truncate_to_day("starttime"),
        }
    )


def subsystem_events(interruptions: DataFrame, subsystem: str = SUBSYSTEM) -> DataFrame:
    """Return the dated events that exactly match the subsystem code."""
    return dated_events(interruptions).filter(F.col("subsystem") == subsystem)


def interrupted_days(interruptions: DataFrame, subsystem: str = SUBSYSTEM) -> DataFrame:
    """Count the subsystem's interruptions for each aircraft-day that has any."""
    events = subsystem_events(interruptions, subsystem)
    return events.groupBy(*DAY_KEY).agg(F.count("*").alias("n_interruptions"))


def expand_over_horizon(
    events: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Explode each event into one row per horizon day, moving ``timeid`` back by ``days_ahead``."""
    if horizon_days < 1:
        raise ValueError(f"the horizon must be at least one day, not {horizon_days}")
    exploded = events.withColumn("days_ahead", explode_range(0, horizon_days - 1))
    return exploded.withColumn("timeid", F.date_sub("timeid", "days_ahead"))


def positive_days(
    interruptions: DataFrame,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return distinct aircraft-days with an interruption in their horizon, plus ``days_to_next``.

    Enumerating the days turns labelling into an equi-join that cannot duplicate rows.
    """
    horizon_events = expand_over_horizon(
        subsystem_events(interruptions, subsystem), horizon_days
    )
    return horizon_events.groupBy(*DAY_KEY).agg(
        F.min("days_ahead").alias("days_to_next")
    )


def with_label(days: DataFrame, positives: DataFrame) -> DataFrame:
    """Add ``label``: Maintenance on the positive days, NonMaintenance on all others."""
    joined = days.join(
        positives.select(*DAY_KEY, F.lit(True).alias("label")), DAY_KEY, "left"
    )
    return joined.withColumn("label", bool_to_label(F.col("label").isNotNull()))
