"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
KEY_HASH = "_key_hash"

# Hot keys are detected by sampling this fraction of the rows. A key is hot at about 2,000 rows or
# more, and any key outside the top MAX_HOT_KEYS accounts for at most about 0.1% of all rows.
SAMPLE_FRACTION = 0.01
SAMPLES_PER_SALT = 10
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096

# Maximum number of key hashes to broadcast, at eight bytes each.
MAX_BROADCAST_KEYS = 2_000_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, salting hot keys to spread them across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only lookup rows with hot keys
    are replicated, once per salt. Detecting hot keys takes an extra scan of the keys in ``rows``,
    unless ``key_counts`` provides the exact or estimated ``n_rows`` of the frequent keys.
    """
    hot_keys = _find_hot_keys(rows, keys, key_counts)
    if not hot_keys:
        return rows.join(lookup, keys, how)
    salts_per_hot_key = min(max(hot_keys.values()) // SAMPLES_PER_SALT, MAX_SALTS)
    n_salts = F.when(
        F.xxhash64(*keys).isin(list(hot_keys)), salts_per_hot_key
    ).otherwise(1)
    # The partition ID spreads even exact duplicates and, unlike rand(), is stable on task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), n_salts)
    salted_lookup = lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        rows.withColumn(SALT, salt).join(salted_lookup, [*keys, SALT], how).drop(SALT)
    )


def join_with_totals(
    rows: DataFrame, keys: list[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``rows.join(aggregate(rows), keys)`` for aggregates with at most one row per key.

    Salting would shuffle all aggregates a second time. Instead, those for hot keys (at most
    ``MAX_HOT_KEYS``) are broadcast, and the rest are joined using their existing partitioning.
    """
    hot_keys = _find_hot_keys(rows, keys, None)
    if not hot_keys:
        return rows.join(aggregate(rows), keys)
    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    hot_rows = rows.filter(is_hot)
    other_rows = rows.filter(~is_hot)
    return other_rows.join(aggregate(other_rows), keys).union(
        hot_rows.join(F.broadcast(aggregate(hot_rows)), keys)
    )


def estimate_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate ``n_rows`` for each frequent key from a sample.

    Use the result as ``key_counts`` to join similarly distributed rows that cost more to scan.
    """
    sampled_keys = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    return sampled_keys.groupBy(*keys).agg(
        (F.count("*") / SAMPLE_FRACTION).alias("n_rows")
    )


def _find_hot_keys(
    rows: DataFrame, keys: list[str], key_counts: DataFrame | None
) -> dict[int, int]:
    """Map the hash of each hot key, including null keys, to its sample count."""
    key_hash = F.xxhash64(*keys).alias(KEY_HASH)
    if key_counts is None:
        counts = (
            rows.select(key_hash)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(KEY_HASH)
            .count()
        )
    else:
        counts = key_counts.select(
            key_hash, F.floor(F.col("n_rows") * SAMPLE_FRACTION).alias("count")
        )
    hot_keys = counts.filter(F.col("count") >= 2 * SAMPLES_PER_SALT)
    return dict(hot_keys.orderBy(F.desc("count")).head(MAX_HOT_KEYS))


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: list[str], n_keys: int | None = None
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, reducing downstream work without a shuffle.

    The filter is best-effort: unmatched rows may remain, and it is skipped if there are too many
    keys to broadcast. Pass the row count of ``keys_df`` as ``n_keys`` if it is already known.
    """
    key_hash = F.xxhash64(*keys)
    hashes = keys_df.select(key_hash.alias(KEY_HASH))
    if n_keys is None:
        hashes = hashes.distinct()
        n_keys = hashes.count()
    if n_keys > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(F.broadcast(hashes), key_hash == F.col(KEY_HASH), "left_semi")
