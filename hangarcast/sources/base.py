"""The source interface and its basic implementations: files, catalog tables and job outputs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hangarcast.paths import HadoopPath
from hangarcast.schemas import TABLE_SCHEMAS
from hangarcast.sinks.versions import VersionLog, read_published

SELF_DESCRIBING_FORMATS = {"parquet", "orc"}

# A backlog is processed in micro-batches of this size, unless the source sets its own limit.
STREAM_BATCH_BYTES = 256 * 2**30


class Source(ABC):
    """The source of one input table. ``table_name`` is its key in ``schemas.TABLE_SCHEMAS``."""

    @abstractmethod
    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read all rows with the source's native columns and types."""

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        raise ValueError(
            f"{table_name}: a {type(self).__name__} cannot be read as a stream"
        )

    def settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark SQL settings recommended for this source."""
        return {}

    def is_single_file(self, spark: SparkSession) -> bool:
        return False

    def is_file_scan(self, spark: SparkSession) -> bool:
        """Return whether each row from ``read`` can be traced to a single file."""
        return False


@dataclass(frozen=True)
class FileSource(Source):
    """A file or a folder of files. Schemas of text formats are declared, never inferred."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        schema = (
            None
            if self.format in SELF_DESCRIBING_FORMATS
            else TABLE_SCHEMAS[table_name]
        )
        return spark.read.load(self.path, self.format, schema, **self._options())

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        options = self._options()
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(STREAM_BATCH_BYTES))
        path = self.path
        if self.is_single_file(spark):
            # File streams accept only folders and globs, so turn the file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return spark.readStream.load(
            path, self.format, TABLE_SCHEMAS[table_name], **options
        )

    def is_single_file(self, spark: SparkSession) -> bool:
        return HadoopPath(spark, self.path).is_file()

    def is_file_scan(self, spark: SparkSession) -> bool:
        return True

    def _options(self) -> dict[str, str]:
        # CSV schemas apply by position, so fail on a reordered header rather than misalign columns.
        defaults = (
            {"header": "true", "enforceSchema": "false"} if self.format == "csv" else {}
        )
        return {**defaults, **self.options}


@dataclass(frozen=True)
class CatalogTable(Source):
    """A table or view in one of the session's catalogs."""

    name: str

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        return spark.read.table(self.name)

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        return spark.readStream.table(self.name)


@dataclass(frozen=True)
class JobOutput(Source):
    """The latest committed table at the ``output`` path of another job in this library."""

    path: str

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        return read_published(spark, self.path)

    def is_file_scan(self, spark: SparkSession) -> bool:
        return VersionLog(spark, self.path).newest().merge is None
