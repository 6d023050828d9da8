"""Cosine nearest neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

A unit vector is stored as its block's centroid plus a residual. The residual is randomly rotated
into a higher dimension and quantized to sign bits. Each code has two scalars: a scale that makes
the dot product of the signs and a rotated query an unbiased estimate, and that estimate's standard
error. Only vectors whose upper bound reaches the best exact scores are rescored exactly.

Every query is compared with every index block, so no neighbour is lost to clustering and duplicate
vectors cannot skew a task. The work is a grid of index blocks by query blocks of bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.literals import collect_if_small

BITS_PER_DIMENSION = 4
MAX_DIMENSIONALITIES = 1000

# Approximate number of vector components per index block or query block.
BLOCK_VALUES = 1 << 20

# Number of estimates, or vector components for exact scoring, held in memory at a time.
TILE_VALUES = 1 << 20

# Standard errors added to the estimate to get its upper bound. The bound fails 2% of the time.
MARGIN = 2.1

INDEX_SCHEMA = (
    "dimensions int, block long, seed long, centre array<double>, ids array<long>, codes binary, "
    "scales array<float>, errors array<float>, vectors array<double>"
)


def build_code_index(
    embeddings: DataFrame,
    bits_per_dimension: int = BITS_PER_DIMENSION,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Encode each valid ``embedding`` and its ``vec_id`` into a storable index, one row per block.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. No training sample is needed. Other columns are ignored.
    """

    def encode_block(rows: pa.Table) -> pa.Table:
        vectors = _to_scaled_matrix(rows)
        normalized = vectors / _norms(vectors)[:, None]
        centroid = normalized.mean(axis=0)
        n_bits = 64 * -(-vectors.shape[1] * bits_per_dimension // 64)
        rotated = (normalized - centroid) @ _rotation(vectors.shape[1], n_bits, seed)
        squared_norms = np.square(rotated).sum(axis=1)
        scales = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        errors = np.sqrt(
            np.maximum(scales**2 * n_bits - squared_norms, 0) / (n_bits - 1)
        )
        columns = {
            "dimensions": rows["dimensions"][:1],
            "block": rows["block"][:1],
            "seed": [seed],
            "centre": [centroid],
            "ids": [rows["id"].to_numpy()],
            "codes": [np.packbits(rotated > 0).tobytes()],
            "scales": [scales.astype(np.float32)],
            "errors": [errors.astype(np.float32)],
            "vectors": [vectors.ravel()],
        }
        return pa.table(columns)

    blocks, _ = _partition_into_blocks(embeddings, block_values)
    return blocks.groupBy("dimensions", "block").applyInArrow(
        encode_block, INDEX_SCHEMA
    )


def nearest_by_codes(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    margin: float = MARGIN,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries use the same columns as the embeddings, and invalid queries return no rows. Candidates
    are all vectors with the same dimensionality and a different id. The score is the exact cosine
    similarity in double precision, with ties broken by the smaller id. A duplicate id is ranked
    once, by its best score. An empty index or query set gives an empty result. ``index`` is read
    twice.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks, n_query_blocks = _partition_into_blocks(queries, block_values)
    n_index_blocks = _lookup_by_dimensions(
        index.groupBy("dimensions").agg(F.max("block") + 1)
    )
    query_blocks = query_blocks.withColumnRenamed("block", "query_block")
    query_blocks = query_blocks.withColumn("block", _explode_block_ids(n_index_blocks))
    index = index.withColumn("query_block", _explode_block_ids(n_query_blocks))

    def search_block(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        hits = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(index_rows) and len(query_rows):
            hits = _IndexBlock(index_rows).search(
                query_rows["id"].to_numpy(), _to_scaled_matrix(query_rows), k, margin
            )
        return pa.table(hits, names=["query_id", "vec_id", "score"])

    group_keys = ["dimensions", "block", "query_block"]
    block_pairs = index.groupBy(*group_keys).cogroup(query_blocks.groupBy(*group_keys))
    hits = block_pairs.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class _IndexBlock:
    """One index row, deserialized for searching."""

    def __init__(self, row: pa.Table) -> None:
        self._centre, self._ids, self._scales, self._errors = (
            row[name][0].values.to_numpy()
            for name in ("centre", "ids", "scales", "errors")
        )
        self._vectors = row["vectors"][0].values.to_numpy().reshape(len(self._ids), -1)
        self._norms = _norms(self._vectors)
        bits = np.unpackbits(np.frombuffer(row["codes"][0].as_buffer(), np.uint8))
        self._signs = bits.reshape(len(self._ids), -1).astype(np.float32) * 2 - 1
        self._rotation = _rotation(
            len(self._centre), self._signs.shape[1], row["seed"][0].as_py()
        )
        distinct_ids, self._id_slots = np.unique(self._ids, return_inverse=True)
        self._n_repeats = len(self._ids) - len(distinct_ids)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, margin: float
    ) -> list:
        """Return the query ids, vector ids and scores of the top ``k`` hits for each query."""
        step = max(TILE_VALUES // len(self._ids), 1)
        tile_hits = [
            self._search_tile(
                ids[start : start + step], queries[start : start + step], k, margin
            )
            for start in range(0, len(ids), step)
        ]
        return [np.concatenate(column) for column in zip(*tile_hits, strict=True)]

    def _search_tile(
        self, ids: np.ndarray, queries: np.ndarray, k: int, margin: float
    ) -> tuple:
        normalized = queries / _norms(queries)[:, None]
        products = (normalized @ self._rotation).astype(np.float32) @ self._signs.T
        estimates = (normalized @ self._centre)[:, None] + products * self._scales
        is_different_id = ids[:, None] != self._ids
        estimates[~is_different_id] = -np.inf

        # The exact scores of the top k ids by estimate give a lower bound for the true top k.
        n_best = min(k + self._n_repeats, len(self._ids))
        rows = np.repeat(np.arange(len(ids)), n_best)
        columns = np.argpartition(estimates, -n_best, axis=1)[:, -n_best:].ravel()
        lower_bounds = (
            self._cosines(queries, rows, columns).reshape(-1, n_best).min(axis=1)
        )
        is_candidate = estimates + margin * self._errors >= lower_bounds[:, None] - 1e-6
        is_candidate[rows, columns] = True

        rows, columns = np.nonzero(is_candidate & is_different_id)
        scores = self._cosines(queries, rows, columns)
        order = np.lexsort([self._ids[columns], -scores, rows])
        if self._n_repeats:
            pair_keys = rows * len(self._ids) + self._id_slots[columns]
            order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return ids[rows[top_k]], self._ids[columns[top_k]], scores[top_k]

    def _cosines(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(rows))
        step = max(TILE_VALUES // queries.shape[1], 1)
        for start in range(0, len(rows), step):
            chunk = slice(start, start + step)
            products[chunk] = (
                queries[rows[chunk]] * self._vectors[columns[chunk]]
            ).sum(axis=1)
        return products / (_norms(queries)[rows] * self._norms[columns])


def _partition_into_blocks(
    embeddings: DataFrame, block_values: int
) -> tuple[DataFrame, Column]:
    """Return the valid vectors assigned to blocks, and the block count for each dimensionality.

    The id and vector are hashed together, so neither a frequent id nor a frequent vector skews
    a block.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = (
        embeddings.filter(is_finite & F.exists(vector, lambda value: value != 0))
        .select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull())
        .withColumn("dimensions", F.size("vector"))
    )
    blocks_needed = F.ceil(F.sum("dimensions") / block_values)
    n_blocks = _lookup_by_dimensions(valid_df.groupBy("dimensions").agg(blocks_needed))
    return (
        valid_df.withColumn("block", F.pmod(F.xxhash64("id", "vector"), n_blocks)),
        n_blocks,
    )


def _lookup_by_dimensions(counts: DataFrame) -> Column:
    """Convert a table of one count per dimensionality into a map lookup on ``dimensions``."""
    rows = collect_if_small(counts, MAX_DIMENSIONALITIES)
    if rows is None:
        raise ValueError(
            f"the vectors have more than {MAX_DIMENSIONALITIES} different lengths"
        )
    mapping = F.create_map(*(F.lit(value) for row in rows for value in row))
    return mapping.cast("map<int, long>")[F.col("dimensions")]


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow and preserve cosines."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=1))


def _rotation(n_dimensions: int, n_bits: int, seed: int) -> np.ndarray:
    """Return the first rows of a random orthogonal matrix, which zero-pad and rotate a vector."""
    q, r = np.linalg.qr(np.random.RandomState(seed).randn(n_bits, n_dimensions))
    return (q * np.sign(np.diag(r))).T
