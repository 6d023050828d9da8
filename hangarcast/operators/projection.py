"""Generic projection, union and aggregation helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Select ``keep`` and the named expressions, evaluating each expression once per row.

    Predicate pushdown copies a projection's expressions into the filter, which would repeat
    expensive parsing. Wrapping them in a single-row generator blocks the pushdown.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*keep, F.inline(F.array(fields)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sql_sum_exprs(*names: str) -> dict[str, str]:
    """Return the ``sum_columns`` aggregations as SQL strings that can be stored with a table."""
    return {name: f"sum({name})" for name in names}


def columns_from_sql(expressions: dict[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [F.expr(sql).alias(name) for name, sql in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregation for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
