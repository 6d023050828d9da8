"""Sources for the landing folder, where flight recorders deliver one small file per flight."""

import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.operators.running import compute_running_totals
from hangarcast.paths import PARTITION_DISCOVERY_PREFIX, HadoopPath, listing_settings
from hangarcast.sinks.scratch import materialize, temporary_table
from hangarcast.sources.base import STREAM_BATCH_BYTES, Source

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
MANIFEST_SCHEMA = (
    "path string, is_file boolean, file_name string, length bigint, changed_ns bigint"
)

# Matches paths, relative to the folder, that Spark's file sources treat as hidden or cannot open.
STREAM_IGNORED_PATH_PATTERN = (
    r"/(\.|_(?!metadata|common_metadata)(?![^/]*=))|\._COPYING_(/|\z)|:[^/]*\z"
)

FILES_PER_TASK = 2000
FILES_PER_STREAM_BATCH = "1000000"

# Caps how many file lists share a micro-batch's byte limit, so each list still fits many files.
MIN_BYTES_PER_FILE_LIST = 4 << 20

# Number of buckets for the running total over new files, so no single task has to sort them all.
COUNTING_BLOCKS = 1024

# Number of files held in memory per Arrow batch passed from Python to Spark.
FILES_PER_HANDOVER = 64


@dataclass(frozen=True)
class LandingFolder(Source):
    """Reads a folder recursively into rows of file name, arrival time and text.

    Files are read whole because each has its own header, which a multi-file CSV scan cannot
    handle; ``operators.flight_files`` parses the text into readings.

    Spark's built-in scans keep the file listing on the driver and skip empty or hidden files.
    Here the executors list the subfolders (e.g. one per day) into a manifest, and open a file
    only if its text is still needed after all file name filters. They access files through
    Arrow, which supports mounted folders, HDFS and object stores. File names must be unique,
    and files must appear atomically.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str = "sensor_files") -> DataFrame:
        uri = HadoopPath(spark, self.path).uri()
        manifest_df = materialize(_build_manifest(spark, uri), "manifest")
        n_tasks = max(
            manifest_df.count() // FILES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        return _with_file_text(manifest_df.repartition(n_tasks, "file_name"), uri)

    def stream(self, spark: SparkSession, table: str = "sensor_files") -> DataFrame:
        """Stream files as they arrive, excluding those covered by ``unstreamed``.

        The driver checks and tracks every file, so use ``LandingStream`` for large folders.
        """
        # By default a file stream ignores files that are a week older than the newest one.
        options = {
            "maxFileAge": "36500d",
            "recursiveFileLookup": "true",
            **self.options,
        }
        if "maxBytesPerTrigger" not in options:
            options.setdefault("maxFilesPerTrigger", FILES_PER_STREAM_BATCH)
        # The name is encoded as a URI path, where "+" is literal, so escape it before decoding.
        encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        files_df = spark.readStream.load(
            self.path, "binaryFile", FILE_SCHEMA, **options
        )
        return files_df.filter(
            (F.col("length") > 0) & ~encoded_name.contains(":")
        ).select(
            F.url_decode(encoded_name).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            F.col("content").cast("string").alias("file_text"),
        )

    def unstreamed(self, spark: SparkSession, known: DataFrame) -> DataFrame:
        """Read files that streams skip (empty, hidden or colon in name), excluding ``known``."""
        uri = HadoopPath(spark, self.path).uri()
        ignored_df = _build_manifest(spark, uri).filter(_is_ignored_by_stream(uri))
        return _with_file_text(ignored_df.join(known, "file_name", "left_anti"), uri)

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return stream settings: about 1,000 files per task instead of 32, listed on executors."""
        return {
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.sources.ignoreDataLocality": "true",
            f"{PARTITION_DISCOVERY_PREFIX}.threshold": "4",
            f"{PARTITION_DISCOVERY_PREFIX}.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        }


class LandingStream:
    """Streams a landing folder, running all per-file work on the executors.

    ``announce`` records new files under ``path``, in file lists of a few thousand entries. Spark's
    file stream tracks these lists instead of the files, and its tasks open the listed files. The
    lists also record which files have been seen, so they must be kept with the stream's checkpoint.

    The folder's ``maxFilesPerTrigger`` and ``maxBytesPerTrigger`` limit the micro-batch size, to
    within one file per list. ``maxFileAge`` is ignored, and other options are rejected.
    """

    def __init__(self, spark: SparkSession, folder: LandingFolder, path: str) -> None:
        options = {name.lower(): value for name, value in folder.options.items()}
        self._max_files = int(options.pop("maxfilespertrigger", FILES_PER_STREAM_BATCH))
        self._max_bytes = int(options.pop("maxbytespertrigger", STREAM_BATCH_BYTES))
        if unsupported := options.keys() - {"maxfileage"}:
            raise ValueError(
                f"a watched landing folder has no options {sorted(unsupported)}"
            )
        if min(self._max_files, self._max_bytes) < 1:
            raise ValueError("the limits of a micro-batch must be positive")
        n_lists = min(
            self._max_files / FILES_PER_TASK, self._max_bytes / MIN_BYTES_PER_FILE_LIST
        )
        self._lists_per_batch = math.ceil(n_lists)
        self._spark = spark
        self._lists = HadoopPath(spark, path)
        self._uri = HadoopPath(spark, folder.path).uri()
        self._lists.make_folder()

    def announce(self) -> None:
        """Write newly discovered files to file lists. If interrupted, the next call resumes."""
        with listing_settings(self._spark):
            seen_df = self._spark.read.load(
                str(self._lists), "parquet", MANIFEST_SCHEMA, recursiveFileLookup=True
            )
        files_df = _build_manifest(self._spark, self._uri).filter(
            ~_is_ignored_by_stream(self._uri)
        )
        # Force a sort-merge join: paths compress so well that Spark would broadcast millions of them.
        unseen_df = files_df.join(seen_df.hint("merge"), "path", "left_anti")
        with temporary_table(unseen_df, "arrivals") as new_files_df:
            if not new_files_df.isEmpty():
                writer = (
                    self._in_lists(new_files_df)
                    .repartition("list")
                    .write.partitionBy("list")
                )
                writer.parquet(str(self._lists / uuid.uuid4().hex))

    def stream(self) -> DataFrame:
        """Stream the listed files. Every trigger runs a micro-batch, which can call ``announce``."""
        options = {"maxFileAge": "36500d", "maxFilesPerTrigger": self._lists_per_batch}
        manifest_df = self._spark.readStream.load(
            str(self._lists),
            "parquet",
            MANIFEST_SCHEMA,
            recursiveFileLookup=True,
            **options,
        )
        heartbeat_df = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        empty_df = heartbeat_df.filter(F.col("value") < 0).select()
        return _with_file_text(manifest_df, self._uri).unionByName(
            empty_df, allowMissingColumns=True
        )

    def _in_lists(self, files_df: DataFrame) -> DataFrame:
        """Assign each file a ``list`` ID, weighting by size so a large file counts as several."""
        weight = F.ceil(F.col("length") * (self._max_files / self._max_bytes))
        weighted_df = files_df.withColumns(
            {"place": F.xxhash64("path"), "filled": weight}
        )
        bucket = F.floor(F.col("place") / (2**64 / COUNTING_BLOCKS))
        cumulative_df = compute_running_totals(
            weighted_df, [], "place", bucket, {"filled": F.sum}
        )
        list_id = F.floor(
            (F.col("filled") - weight) * self._lists_per_batch / self._max_files
        )
        return cumulative_df.select(*files_df.columns, list_id.alias("list"))


def _is_ignored_by_stream(uri: str) -> Column:
    relative_path = F.substr("path", F.lit(len(FileSystem.from_uri(uri)[1]) + 1))
    return relative_path.rlike(STREAM_IGNORED_PATH_PATTERN) | (F.col("length") == 0)


def _build_manifest(spark: SparkSession, uri: str) -> DataFrame:
    """List all files: one task lists the root folder, then subfolders are listed in parallel."""
    root_df = create_literal_df(
        spark, [(None, False, None, None, None)], MANIFEST_SCHEMA
    )
    entries_df = _opened(root_df, uri, recursive=False)
    repartitioned_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return _opened(repartitioned_df, uri, recursive=True).filter("is_file")


def _opened(entries_df: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Expand each folder row into its entries. A null path refers to the root folder at ``uri``."""

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for folder in batch["path"].filter(pc.invert(batch["is_file"])).to_pylist():
                file_infos = fs.get_file_info(
                    FileSelector(folder or root, recursive=recursive)
                )
                attrs = "path", "is_file", "base_name", "size", "mtime_ns"
                columns = [
                    [getattr(info, attr) for info in file_infos] for attr in attrs
                ]
                yield pa.record_batch(columns, schema=batch.schema)

    return entries_df.mapInArrow(expand_folders, MANIFEST_SCHEMA)


def _with_file_text(manifest_df: DataFrame, uri: str) -> DataFrame:
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, _ = FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with fs.open_input_file(path) as file:
                return file.read()

        for paths in batches:
            for start in range(0, len(paths), FILES_PER_HANDOVER):
                chunk = paths[start : start + FILES_PER_HANDOVER].to_pylist()
                yield pa.array([read_bytes(path) for path in chunk], pa.binary())

    return manifest_df.select(
        "file_name",
        F.expr("timestamp_millis(changed_ns div 1000000)")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.arrow_udf(read_files, "binary")("path").cast("string").alias("file_text"),
    )
