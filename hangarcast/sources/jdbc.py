"""Parallel JDBC reads from the warehouse and the maintenance system."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from hangarcast.schemas import EVENT_TIME_COLUMNS
from hangarcast.sources.base import Source

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "numPartitions": "16",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class JdbcSource(Source):
    """A database table configured with Spark's JDBC options, such as ``url`` and ``dbtable``.

    The read is partitioned into ``numPartitions`` event-time ranges, using bounds queried from
    the database. If the options include ``partitionColumn`` or ``query``, they are passed
    through to Spark unchanged.
    """

    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        options = {**DEFAULT_OPTIONS, **self.options}
        if "url" not in options or not options.keys() & {"dbtable", "query"}:
            raise ValueError(
                f"{table}: a JDBC source needs 'url' and 'dbtable' or 'query'"
            )
        if table not in EVENT_TIME_COLUMNS or options.keys() & {
            "partitionColumn",
            "query",
        }:
            return spark.read.format("jdbc").options(**options).load()

        url = options.pop("url")
        dbtable = options.pop("dbtable")
        column = EVENT_TIME_COLUMNS[table]
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {dbtable}) limits"
        )
        min_time, max_time = spark.read.jdbc(
            url, bounds_query, properties=options
        ).first()
        predicates = build_time_predicates(
            column, min_time, max_time, int(options["numPartitions"])
        )
        return spark.read.jdbc(url, dbtable, predicates=predicates, properties=options)


def build_time_predicates(
    column: str, min_time: date | None, max_time: date | None, n_partitions: int
) -> list[str]:
    """Build up to ``n_partitions`` SQL predicates such that every row matches exactly one.

    The first and last ranges are open-ended and the first includes nulls, so no row is missed
    even if the table has grown since its bounds were queried.
    """
    if min_time is None or min_time == max_time or n_partitions < 2:
        return ["1 = 1"]
    split_points = (
        min_time + (max_time - min_time) * i / n_partitions
        for i in range(1, n_partitions)
    )
    boundaries = list(dict.fromkeys(map(_to_jdbc_literal, split_points)))
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *(
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ),
        f"{column} >= {boundaries[-1]}",
    ]


def _to_jdbc_literal(moment: date) -> str:
    """Format a date or timestamp in JDBC escape syntax, which is portable across databases."""
    if isinstance(moment, datetime):
        return f"{{ts '{moment.isoformat(' ', 'seconds')}'}}"
    return f"{{d '{moment.isoformat()}'}}"
