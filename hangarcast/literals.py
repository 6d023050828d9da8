"""Helpers for passing small, bounded collections between Python and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows.

    Passing the rows as an Arrow table embeds them in the query plan, so Spark knows their size
    and needs no Python worker to produce them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a large constant array from one string, which plans much faster than many literals."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate as one SQL string, much faster than ``isin`` for many integers."""
    in_list = ", ".join(f"{value}L" for value in sorted(values))
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
