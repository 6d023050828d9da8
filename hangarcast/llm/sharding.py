"""Uniform random shuffle into exactly sized shards, using only DataFrame operations.

Under a uniform permutation, the row counts sent from each source block to each target form a
matrix with a multivariate hypergeometric distribution. It is therefore enough to sample that
matrix, permute each block, split it according to its matrix row, exchange the splits and permute
each target again (Gustedt, 2003). No global sort is needed, and no task holds more than one block.

All randomness comes from seeded hashes, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.llm.frames import (
    ROW_STRUCT_COLUMN,
    hashable_fields,
    pack_columns,
    unpack_columns,
)

# The block and target counts are both about sqrt(n_rows / ROWS_PER_CELL), which keeps the matrix
# smaller than the table by this factor. 30 billion rows give blocks of 1.4 million rows.
ROWS_PER_CELL = 64

# A block larger than this multiple of the average size indicates key skew.
OVERSIZED_CELL_FACTOR = 4

# Sampling only considers values within this radius of the mean. The tail mass is below 1e-19.
SAMPLING_RADIUS_STDDEVS = 10
MIN_SAMPLING_RADIUS = 30

# Number of bisections between repartitions of the matrix.
BISECTIONS_PER_STAGE = 6


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on
    input partitioning, and duplicate texts are distributed like any other rows. A large shard
    consists of several targets, each a range of its slots, so it never goes through a single task.

    ``key`` is only used to hash rows into blocks. If a key value (including null) is skewed, rows
    are hashed on all columns instead, at the cost of one extra pass; only exact duplicates are then
    guaranteed to share a block. Rows with null or duplicate keys each get their own slot, as do
    exact duplicates. If there are fewer rows than shards, some shards are empty. Existing ``shard``
    and ``slot`` columns are overwritten, and all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    n_rows = rows.count()
    n_blocks = math.isqrt(n_rows // ROWS_PER_CELL) + 1
    n_targets = n_shards * math.ceil(n_blocks / n_shards)

    row_fields = hashable_fields(rows)
    for hash_cols in ([F.col(ROW_STRUCT_COLUMN)[key]], row_fields):
        block = F.pmod(
            F.xxhash64(F.lit(seed), F.lit("block"), *hash_cols), F.lit(n_blocks)
        )
        bucketed = pack_columns(rows).withColumn("block", block.cast("int"))
        block_sizes = dict(bucketed.groupBy("block").count().collect())
        if (
            max(block_sizes.values(), default=0) * n_blocks
            <= OVERSIZED_CELL_FACTOR * n_rows
        ):
            break
    boundaries = [-(-target * n_rows // n_targets) for target in range(n_targets + 1)]
    matrix = communication_matrix(
        rows.sparkSession,
        [block_sizes.get(block, 0) for block in range(n_blocks)],
        [end - start for start, end in pairwise(boundaries)],
        seed,
    )

    sort_key = F.xxhash64(F.lit(seed), F.lit("source"), *row_fields)
    ranked = bucketed.withColumn("rank", _rank_within("block", sort_key))
    split_points = matrix.select("block", _running_sums(F.col("counts")).alias("ends"))
    routed = _with_target(ranked.join(split_points.hint("merge"), "block"), n_targets)

    sort_key = F.xxhash64(F.lit(seed), F.lit("target"), "block", "rank")
    position = _start("target", n_targets, n_rows) + _rank_within(
        "target", sort_key, "block", "rank"
    )
    sharded = (
        routed.withColumn("position", position)
        .withColumn("shard", F.expr(f"int(position * {n_shards} div {max(n_rows, 1)})"))
        .withColumn("slot", F.col("position") - _start("shard", n_shards, n_rows))
    )
    return unpack_columns(sharded, "shard", "slot")


def communication_matrix(
    spark: SparkSession,
    block_sizes: Sequence[int],
    target_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample the row ``counts`` that each ``block`` sends to the targets in a uniform shuffle.

    Starts with one row covering all blocks and bisects it recursively. At each split, the first
    half of the blocks samples its target slots without replacement and the second gets the rest.
    """
    block_offsets = _long_array(accumulate(block_sizes, initial=0))
    spans = spark.range(1, numPartitions=1).select(
        F.lit(0).alias("block"),
        F.lit(len(block_sizes)).alias("stop"),
        _long_array(target_sizes).alias("counts"),
    )
    start, stop, counts, drawn = (
        F.col(name) for name in ("block", "stop", "counts", "drawn")
    )
    middle = F.shiftright(start + stop, 1)
    sampled_counts = _multivariate_hypergeometric(
        counts,
        block_offsets[stop] - block_offsets[start],
        block_offsets[middle] - block_offsets[start],
        F.xxhash64(F.lit(seed), start, stop),
    )
    halves = F.array(
        F.struct(start, middle.alias("stop"), drawn.alias("counts")),
        F.struct(
            middle.alias("block"),
            stop,
            F.zip_with(counts, drawn, lambda count, n_drawn: count - n_drawn).alias(
                "counts"
            ),
        ),
    )
    for depth in range((len(block_sizes) - 1).bit_length()):
        if depth and depth % BISECTIONS_PER_STAGE == 0:
            spans = spans.repartition(spark.sparkContext.defaultParallelism, "block")
        spans = (
            spans.withColumn("drawn", sampled_counts)
            .select(F.inline(halves))
            .filter(start < stop)
        )
    return spans.select("block", "counts")


def _multivariate_hypergeometric(
    counts: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts without replacement, one category at a time."""

    def make_state(population: Column, draws_left: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("left"), draws_left.alias("wanted"), drawn.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        n_others = acc["left"] - count
        draws_left = acc["wanted"]
        drawn = acc["drawn"]
        return _hypergeometric(
            count,
            n_others,
            draws_left,
            F.xxhash64(seed, F.size(drawn)),
            lambda n_drawn: make_state(
                n_others, draws_left - n_drawn, F.array_append(drawn, n_drawn)
            ),
        )

    return F.aggregate(
        counts, make_state(total, n_draws, _long_array([])), sample_category
    )["drawn"]


def _hypergeometric(
    n_good: Column,
    n_bad: Column,
    n_draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample a success count from a hypergeometric distribution and apply ``finish`` to it.

    Uses the Gumbel-max trick: pick the value with the largest log probability plus Gumbel noise.
    This only needs ratios of consecutive probabilities, so it works for any population size.
    """
    mean = n_draws.cast("double") * n_good / F.greatest(n_good + n_bad, F.lit(1))
    radius = SAMPLING_RADIUS_STDDEVS * F.sqrt(mean) + MIN_SAMPLING_RADIUS
    low = F.greatest(F.lit(0), n_draws - n_bad, F.floor(mean - radius))
    high = F.least(n_draws, n_good, F.ceil(mean + radius))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, value: Column) -> Column:
        return F.struct(score.alias("height"), value.alias("value"))

    def update_state(acc: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - F.log(-F.log(uniform))
        ratio = (
            (n_good - value)
            / (value + 1)
            * (n_draws - value)
            / (n_bad - n_draws + value + 1)
        )
        best = F.greatest(acc["best"], make_candidate(score, value))
        return make_state(acc["log_weight"] + F.log(ratio), best)

    initial_state = make_state(F.lit(0.0), make_candidate(F.lit(-math.inf), low))
    return F.aggregate(
        F.sequence(low, high),
        initial_state,
        update_state,
        lambda acc: finish(acc["best"]["value"]),
    )


def _with_target(rows: DataFrame, n_targets: int) -> DataFrame:
    """Replace ``ends`` with ``target``, the number of ends <= ``rank``, using binary search."""
    rows = rows.withColumn("target", F.lit(0))
    target = F.col("target")
    for step in reversed([1 << bit for bit in range((n_targets - 1).bit_length())]):
        is_past_end = F.get("ends", target + (step - 1)) <= F.col("rank")
        rows = rows.withColumn(
            "target", target + F.when(is_past_end, step).otherwise(0)
        )
    return rows.drop("ends")


def _rank_within(partition_col: str, *order: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy(partition_col).orderBy(*order)) - 1


def _start(partition_col: str, n_partitions: int, n_rows: int) -> Column:
    """Return a partition's start offset when ``n_rows`` are split evenly into ``n_partitions``."""
    return F.expr(
        f"({partition_col} * {n_rows}L + {n_partitions - 1}) div {n_partitions}"
    )


def _running_sums(values: Column) -> Column:
    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(
            acc, F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + value
        )

    return F.aggregate(values, _long_array([]), append_sum)


def _long_array(values) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<long>")
