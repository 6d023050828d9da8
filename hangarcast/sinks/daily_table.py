"""Aircraft-day aggregate tables, updated incrementally without rescanning earlier rows."""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import day_literal, truncate_to_month
from hangarcast.literals import isin_integers, create_literal_df
from hangarcast.schemas import DAY_KEY, DELIVERY_COLUMN
from hangarcast.sinks.scratch import temporary_table
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sinks.versions import MergeSpec
from hangarcast.sources.deliveries import Deliveries

MONTH_COLUMN = "arrival_month"


class DailyTable(StoredTable, ABC):
    """Aggregates of all source rows added so far, one row per aircraft-day, partitioned by month.

    ``TOTALS`` holds the SQL expressions that merge an aircraft-day's partial aggregates.
    """

    SCHEMA: str
    TOTALS: Mapping[str, str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            self.SCHEMA,
            truncate_to_month("timeid"),
            MergeSpec(DAY_KEY, self.TOTALS),
        )

    @abstractmethod
    def summarize(self) -> list[Column]:
        """Return the expressions that aggregate a batch's source rows per aircraft-day."""

    def add(self, batch: Batch, df: DataFrame) -> None:
        """Aggregate and append a batch of source rows, unless it has already been applied."""
        self.append(batch, df.groupBy(*DAY_KEY).agg(*self.summarize()))


class SyncedDailyTable(StoredTable, ABC):
    """Aircraft-day aggregates kept in sync as source files are added, replaced or removed.

    Each partial aggregate records the delivery (usually a file) that it came from. New data is
    therefore detected by delivery ID, never by row timestamp, and the rows of a replaced file
    can be retracted. ``SCHEMA`` describes a partial aggregate, and ``TOTALS`` holds the SQL
    expressions that merge an aircraft-day's partial aggregates into one row.
    """

    SCHEMA: str
    TOTALS: Mapping[str, str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{self.SCHEMA}, {DELIVERY_COLUMN} bigint, {MONTH_COLUMN} date, n_months int"
        super().__init__(
            spark, path, schema, F.col(MONTH_COLUMN), MergeSpec(DAY_KEY, self.TOTALS)
        )

    @abstractmethod
    def summarize(self, *source_dfs: DataFrame) -> DataFrame:
        """Return the sources' partial aggregates, grouped by at least ``partial_aggregate_key``."""

    def follow(self, *sources: Deliveries, keep_absent: bool = False) -> None:
        """Sync the table to match a full recompute of the sources, reading only new deliveries.

        Each arrival month is committed as one batch, oldest first, so an interrupted run resumes
        at the first missing month. With ``keep_absent``, deliveries that have disappeared are not
        retracted, so the sources only need to contain their new files.
        """
        stored_by_month, complete_ids = self._inventory()
        source_ids = set().union(*(source.ids for source in sources))
        removed_by_month = {
            month: set() if keep_absent else ids - source_ids
            for month, ids in stored_by_month.items()
        }
        if source_ids <= complete_ids and not any(removed_by_month.values()):
            return
        partials_df = self.summarize(
            *(source.without(complete_ids) for source in sources)
        )
        with temporary_table(partials_df, "backlog", MONTH_COLUMN) as backlog_df:
            month_deliveries = (
                backlog_df.select(MONTH_COLUMN, DELIVERY_COLUMN).distinct().collect()
            )
            pending_by_month = defaultdict(set)
            for month, delivery_id in month_deliveries:
                if delivery_id not in stored_by_month[month]:
                    pending_by_month[month].add(delivery_id)
            month_counts = Counter(
                delivery_id for _, delivery_id in month_deliveries
            ).items()
            month_counts = create_literal_df(
                backlog_df.sparkSession,
                month_counts,
                f"{DELIVERY_COLUMN} bigint, n_months int",
            )
            for month in sorted(
                pending_by_month.keys()
                | {month for month, ids in removed_by_month.items() if ids}
            ):
                batch_df = backlog_df.filter(F.col(MONTH_COLUMN) == day_literal(month))
                batch_df = batch_df.filter(
                    isin_integers(DELIVERY_COLUMN, pending_by_month[month])
                ).join(month_counts, DELIVERY_COLUMN)
                overwrite_partitions = (
                    [str(month)] if removed_by_month.get(month) else []
                )
                if overwrite_partitions:
                    retained_df = self.parts(overwrite_partitions).filter(
                        ~isin_integers(DELIVERY_COLUMN, removed_by_month[month])
                    )
                    batch_df = batch_df.unionByName(retained_df)
                self.append(
                    Batch(str(month), self.version()),
                    batch_df,
                    replacing=overwrite_partitions,
                )

    def compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _inventory(self) -> tuple[defaultdict, set[int]]:
        """Return the stored delivery IDs by month and the IDs of fully ingested deliveries."""
        stored_by_month = defaultdict(set)
        n_missing_months = {}
        deliveries_df = (
            self.parts().select(MONTH_COLUMN, DELIVERY_COLUMN, "n_months").distinct()
        )
        for month, delivery_id, n_months in (
            deliveries_df.collect() if self.version() else []
        ):
            stored_by_month[month].add(delivery_id)
            n_missing_months[delivery_id] = (
                n_missing_months.get(delivery_id, n_months) - 1
            )
        return stored_by_month, {
            delivery_id for delivery_id, count in n_missing_months.items() if count == 0
        }


def partial_aggregate_key(arrival_column: str) -> list[Column | str]:
    """Return the grouping key for the partial aggregates of a ``SyncedDailyTable``."""
    month = F.coalesce(
        truncate_to_month(arrival_column), F.date_from_unix_date(F.lit(0))
    )
    return [*DAY_KEY, DELIVERY_COLUMN, month.alias(MONTH_COLUMN)]
