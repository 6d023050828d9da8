"""Running totals over groups that are too large for a single window partition."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "_block"
IS_CARRY_COLUMN = "_is_carry"


def compute_running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    block: Column,
    totals: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``totals`` with its running aggregate per key.

    The frame includes the current row and its ties in ``order``. ``block`` splits a key's rows
    into blocks and must be non-decreasing in ``order``. Each block is aggregated separately,
    with a leading carry row for all earlier blocks, so no window partition exceeds one block.

    The aggregations must be able to merge their own partial results, like ``sum``, ``min`` and
    ``max``. ``df`` is read twice and should be cheap to compute.
    """
    with_blocks = df.withColumn(BLOCK_COLUMN, block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        with_blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in totals.items()
            }
        )
        .withColumn(IS_CARRY_COLUMN, F.lit(True))
    )
    running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        F.asc_nulls_first(order)
    )
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .filter(F.col(IS_CARRY_COLUMN).isNull())
        .drop(BLOCK_COLUMN, IS_CARRY_COLUMN)
    )
