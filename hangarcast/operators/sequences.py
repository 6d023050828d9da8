"""Per-aircraft time series operators: sessionization and exponential smoothing."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# Within a block of rows, weights may decay by this factor before they are rescaled.
MIN_WEIGHT = 1e-30


def sessionize_intervals(
    intervals: DataFrame, keys: list[str], start: Column, end: Column, max_gap: int
) -> GroupedData:
    """Group each key's intervals into sessions if they overlap or are within ``max_gap``.

    ``start`` and ``end`` are integers. All intervals of a key are processed in one task, so their
    count must be bounded by the time grain, such as one per day or per half hour.
    """
    window = Window.partitionBy(*keys).orderBy("_start")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_start", start)
        .withColumn("follows_break", F.col("_start") - max_previous_end > max_gap)
        .withColumn("span_no", F.count_if("follows_break").over(window))
        .groupBy(*keys, "span_no")
    )


def with_ewma(
    df: DataFrame,
    key: str,
    order: str,
    value_column: str,
    weight: float,
    output_column: str,
) -> DataFrame:
    """Add an exponentially weighted moving average, initialized with each key's first value.

    The recurrence ``s = weight * value + (1 - weight) * previous s`` is computed as a running sum
    of scaled values. Over a long history the scale factor would underflow a double, so the sum
    restarts in blocks, and each block carries over the final level of the previous one.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = math.ceil(math.log(MIN_WEIGHT, decay))

    key_window = Window.partitionBy(key).orderBy(order)
    position = F.col("_position")
    offset = position % block_size
    block_window = Window.partitionBy(key, position - offset).orderBy(order)
    weighted_value = F.when(position == 0, 1.0).otherwise(weight) * F.col(value_column)
    scale = F.pow(F.lit(decay), block_size - 1 - offset)

    block_totals = F.collect_list(F.when(offset == block_size - 1, F.col("_own")))
    carry = F.aggregate(
        "_earlier", F.lit(0.0), lambda acc, total: acc * decay**block_size + total
    )
    return (
        df.withColumn("_position", F.row_number().over(key_window) - 1)
        .withColumn("_own", F.sum(weighted_value * scale).over(block_window) / scale)
        .withColumn(
            "_earlier",
            block_totals.over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            output_column, F.col("_own") + carry * F.pow(F.lit(decay), offset + 1)
        )
        .drop("_position", "_own", "_earlier")
    )
