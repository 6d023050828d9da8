"""Prune warehouse and landing folder reads to the data that the requests need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.dates import day_literal
from hangarcast.functions.file_names import (
    format_date_stamp,
    extract_aircraft_id,
    extract_date_stamp,
)
from hangarcast.literals import collect_if_small
from hangarcast.operators.joins import prefilter_by_keys

FILE_NAME_KEY = ["aircraftid", "stamp"]

# Maximum number of aircraft or days in an IN filter that is pushed down to the sources.
MAX_LISTED = 500


def with_file_name_key(files: DataFrame) -> DataFrame:
    """Add the aircraft id and date stamp extracted from each file name."""
    file_name = F.col("file_name")
    return files.withColumns(
        {
            "aircraftid": extract_aircraft_id(file_name),
            "stamp": extract_date_stamp(file_name),
        }
    )


def with_date_stamp(days: DataFrame) -> DataFrame:
    """Add ``stamp``: ``timeid`` in the date format used in file names."""
    return days.withColumn("stamp", format_date_stamp(F.col("timeid")))


class RequestScope:
    """Prunes a source to the distinct requested aircraft-days using the cheapest filters.

    Pruning never drops a required row but may keep extra ones, so it does not affect results.
    """

    def __init__(self, days: DataFrame) -> None:
        self._days = with_date_stamp(days)
        # Date stamps repeat every century, so there are at most 36,525 of them.
        self._n_days, n_aircraft, self._stamps, *date_bounds = self._days.agg(
            F.count("*"),
            F.approx_count_distinct("aircraftid", rsd=0.2),
            F.collect_set("stamp"),
            F.min("timeid"),
            F.max("timeid"),
        ).first()
        self._first_day, self._last_day = map(day_literal, date_bounds)
        self._is_asked_aircraft = F.lit(True)
        if n_aircraft <= 2 * MAX_LISTED:
            aircraft = collect_if_small(
                days.select("aircraftid").distinct(), MAX_LISTED
            )
            if aircraft is not None:
                self._is_asked_aircraft = F.col("aircraftid").isin(
                    [row[0] for row in aircraft]
                )

    def narrow_utilization(self, utilization: DataFrame) -> DataFrame:
        """Filter with predicates that can be pushed down to a database or a Parquet scan."""
        in_date_range = F.col("timeid").between(self._first_day, self._last_day)
        return utilization.filter(in_date_range & self._is_asked_aircraft)

    def narrow_files(self, files: DataFrame) -> DataFrame:
        """Prune files by name.

        Files excluded by an IN filter or the broadcast are never opened. If there are too many
        aircraft-days for either, all files are kept to avoid shuffling their contents.
        """
        keyed_files = with_file_name_key(files).filter(self._is_asked_aircraft)
        if len(self._stamps) <= MAX_LISTED:
            keyed_files = keyed_files.filter(F.col("stamp").isin(sorted(self._stamps)))
        return prefilter_by_keys(
            keyed_files, self._days, FILE_NAME_KEY, self._n_days
        ).select(*files.columns)
