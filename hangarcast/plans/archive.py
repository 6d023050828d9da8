"""Sensor archive maintenance: merging new flight files and deduplicating readings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_parsed_lines
from hangarcast.functions.file_names import extract_date_stamp_number
from hangarcast.operators.flight_files import extract_readings
from hangarcast.operators.joins import estimate_key_counts, salted_join
from hangarcast.operators.sensor import filter_dated_readings
from hangarcast.schemas import FLIGHT_KEY, TABLE_SCHEMAS
from hangarcast.sinks.outputs import Snapshot, write_snapshot
from hangarcast.sinks.scratch import materialize, create_scratch_folder, temporary_table
from hangarcast.sinks.stored_table import PARTITION_COLUMN, Batch, StoredTable
from hangarcast.sources import FleetData

# Deduplicating this many readings takes a few hundred megabytes of memory per task.
READINGS_PER_TASK = 750_000
OUTSIZE_FILE_READINGS = READINGS_PER_TASK // 4


class SensorArchive:
    """Stored readings, partitioned by the date in the file name so each file is in one partition.

    Until the first merge, reads return ``initial``, which that merge persists to the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        partition_expr = extract_date_stamp_number(F.col("file_name"))
        self._table = StoredTable(
            spark, path, TABLE_SCHEMAS["sensor_readings"], partition_expr
        )
        self._initial = initial

    def read(self) -> DataFrame:
        return self._initial if self._is_unwritten() else self._table.read()

    def take_over(self) -> None:
        """Persist ``initial`` without waiting for the first merge."""
        if self._is_unwritten():
            self._write(self._initial)

    def merge(self, readings: DataFrame) -> DataFrame:
        """Upsert the readings of whole files and return the ``merge_action`` of each merged file.

        A file is ``inserted`` if its name is new, and ``replaced`` if it landed later than all
        archived rows with that name. New files are appended; only partitions containing a
        replaced file are rewritten. All changes are committed atomically.
        """
        with temporary_table(readings, "delivered") as incoming:
            actions = materialize(
                _get_merge_actions(incoming, self._rows_near(incoming)), "merge-actions"
            )
            if self._is_unwritten() or not actions.isEmpty():
                self._apply(incoming, actions)
        return actions

    def _apply(self, incoming: DataFrame, actions: DataFrame) -> None:
        replaced = actions.filter(F.col("merge_action") == "replaced")
        partitions = self._table.partitions_of(replaced)
        existing = (
            self._initial if self._is_unwritten() else self._table.read(partitions)
        )
        unchanged = salted_join(existing, replaced, ["file_name"], "left_anti")
        upserts = salted_join(incoming, actions, ["file_name"], "left_semi")
        self._write(unchanged.unionByName(upserts), replacing=partitions)

    def _write(self, readings: DataFrame, replacing: Collection[str] = ()) -> None:
        """Write readings, rebalanced so small partitions get one file and large ones are split."""
        rebalanced = readings.select("*", self._table.partition).hint(
            "rebalance", PARTITION_COLUMN
        )
        self._table.append(Batch("merge", self._table.version()), rebalanced, replacing)

    def _is_unwritten(self) -> bool:
        return self._initial is not None and self._table.version() == 0

    def _rows_near(self, files: DataFrame) -> DataFrame:
        """Read the archive partitions that could contain these files."""
        return self._initial if self._is_unwritten() else self._table.around(files)


def _get_merge_actions(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    def get_latest_landed_at(readings: DataFrame, alias: str) -> DataFrame:
        return readings.groupBy("file_name").agg(F.max("landed_at").alias(alias))

    new_landed_at = F.col("new")
    old_landed_at = F.col("old")
    action = F.when(old_landed_at.isNull(), "inserted").when(
        new_landed_at > old_landed_at, "replaced"
    )
    return (
        get_latest_landed_at(incoming, "new")
        .join(get_latest_landed_at(archived, "old"), "file_name", "left")
        .select("file_name", action.alias("merge_action"))
        .dropna()
    )


def sensor_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the landed flight files into the archive and return a summary per archived file."""
    data = FleetData(spark, data_dir)
    archive = SensorArchive(
        spark, output or create_scratch_folder(spark, "archive"), data.readings()
    )
    actions = archive.merge(extract_readings(load_parsed_lines(data)))
    summary = (
        archive.read()
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("sensor_value").alias("avg_value"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    return (
        summary.join(actions, "file_name", "left")
        .fillna({"merge_action": "kept"})
        .select(
            "file_name",
            "aircraftid",
            "merge_action",
            "n_readings",
            "avg_value",
            "landed_at",
        )
    )


def sensor_archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the archive deduplicated and partitioned by day, with each reading's copy count.

    Readings go to ``<output>/readings``, and rows with a null timestamp to ``<output>/undated``.
    """
    output = output or create_scratch_folder(spark, "compacted")
    readings = FleetData(spark, data_dir).readings()
    write_snapshot(readings.filter(F.col("read_at").isNull()), f"{output}/undated")
    compacted = Snapshot(spark, f"{output}/readings")
    return compacted.replace(
        _deduplicate_by_day(readings), partition_by="timeid", rebalance=False
    )


def _deduplicate_by_day(readings: DataFrame) -> DataFrame:
    """Deduplicate dated readings into evenly sized range partitions ordered by day.

    A single shuffle co-locates both duplicates and days. It keeps a file's rows adjacent for better
    compression and keeps each task small enough to aggregate in memory. A range boundary cannot
    split the duplicates of one reading, so oversized files are pre-aggregated to avoid skew.
    """
    min_tasks = readings.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(readings.count() // READINGS_PER_TASK + 1, min_tasks)
    rows = filter_dated_readings(readings).withColumn("n_copies", F.lit(1).cast("long"))
    oversized_files = estimate_key_counts(readings, ["file_name"]).filter(
        F.col("n_rows") > OUTSIZE_FILE_READINGS
    )
    if file_names := [
        row.file_name for row in oversized_files.orderBy(F.desc("n_rows")).head(n_tasks)
    ]:
        is_oversized = F.col("file_name").isin(file_names).eqNullSafe(True)
        rows = rows.filter(~is_oversized).unionByName(
            _merge_duplicates(rows.filter(is_oversized))
        )
    range_columns = "timeid", "file_name", "read_at", "sensor_value", "aircraftid"
    return _merge_duplicates(rows.repartitionByRange(n_tasks, *range_columns))


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FLIGHT_KEY, "read_at", "sensor_value", "timeid").agg(
        F.min("landed_at").alias("landed_at"), F.sum("n_copies").alias("n_copies")
    )
