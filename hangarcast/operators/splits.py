"""Train/test split strategies.

Random splits use a seeded hash of an id. A row's assignment is therefore deterministic across
partitionings and task retries, which ``randomSplit`` does not guarantee.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = Fraction(7, 10)
SEED = 17
AIRCRAFT_BUCKETS = 4096


def hash_bucket(id_column: str, n_buckets: int, seed: int = SEED) -> Column:
    """Hash an id uniformly and deterministically to a bucket from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(n_buckets))


def is_train() -> Column:
    return F.col("split_name") == TRAIN


def is_test() -> Column:
    return F.col("split_name") == TEST


def split_randomly(
    df: DataFrame, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add ``split_name``, assigning each id to training with 70% probability."""
    return _with_split_name(
        df,
        hash_bucket(id_column, TRAIN_FRACTION.denominator, seed)
        < TRAIN_FRACTION.numerator,
    )


def split_by_aircraft(days: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split_name``, assigning all rows of exactly 70% of aircraft (rounded up) to training.

    Aircraft are hashed into buckets. Whole buckets are assigned until the next would exceed the
    quota, and only that bucket is split, which avoids ranking the fleet in a single task. As
    ``days`` has one row per aircraft-day, rows per aircraft are bounded by the days of history.
    """
    bucket = hash_bucket("aircraftid", AIRCRAFT_BUCKETS, seed).alias("lot")
    aircraft = days.select("aircraftid", bucket).distinct()
    bucket_sizes = sorted(aircraft.groupBy("lot").count().collect())
    cutoff_bucket = 0
    remaining_quota = math.ceil(TRAIN_FRACTION * sum(size for _, size in bucket_sizes))
    for cutoff_bucket, size in bucket_sizes:
        if remaining_quota <= size:
            break
        remaining_quota -= size

    bucket_window = Window.partitionBy("lot").orderBy(
        F.hash("aircraftid"), "aircraftid"
    )
    rank = F.row_number().over(bucket_window)
    in_training = (F.col("lot") < cutoff_bucket) | (
        (F.col("lot") == cutoff_bucket) & (rank <= remaining_quota)
    )
    return days.join(_with_split_name(aircraft, in_training).drop("lot"), "aircraftid")


def split_by_time(days: DataFrame) -> DataFrame:
    """Add ``split_name``, assigning each aircraft's first 70% of days (rounded up) to training."""
    aircraft_window = Window.partitionBy("aircraftid")
    day_index = F.row_number().over(aircraft_window.orderBy("timeid")) - 1
    n_days = F.count("*").over(aircraft_window)
    return _with_split_name(
        days, day_index * TRAIN_FRACTION.denominator < n_days * TRAIN_FRACTION.numerator
    )


def _with_split_name(df: DataFrame, in_training: Column) -> DataFrame:
    return df.withColumn("split_name", F.when(in_training, TRAIN).otherwise(TEST))
