"""Materialized lookup table for stream-static joins."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_month
from hangarcast.sinks.scratch import materialize


class StaticDailyTable:
    """An aircraft-day table, materialized on first use and partitioned by month.

    A plain stream-static join would recompute the entire table for every micro-batch.
    """

    def __init__(self, days: DataFrame) -> None:
        self._days = days
        self._month = truncate_to_month("timeid").cast("string").alias("month")

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._days.select("*", self._month), "static-days", "month")

    def around(self, df: DataFrame) -> DataFrame:
        """Read only the month partitions that cover the ``timeid`` values in ``df``."""
        months = [
            row.month for row in df.select(self._month).dropna().distinct().collect()
        ]
        return self._stored.filter(F.col("month").isin(months)).drop("month")
