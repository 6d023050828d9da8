"""Key counting and text scoring against lookup tables too large for a single machine.

A key is a word or a byte n-gram. Exploding to one row per occurrence would multiply the corpus
size, so both steps work on the distinct keys of a batch of texts. Even a hot key then produces
only one row for every few dozen megabytes of text.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.arrays import ROW_OVERHEAD, get_row_lengths, row_sums, split_batch

BLOCK_BYTES = 32 << 20
PART_BYTES = 2 << 20

Splitter = Callable[[pa.Array], pa.ListArray]


class Lookup(NamedTuple):
    """A function that splits texts into keys, and a table of numeric values for every ``key``."""

    split: Splitter
    table: DataFrame


def sum_by_key(texts: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Sum the other (integer) columns over all occurrences of each ``key`` in ``text``."""
    weight_cols = [name for name in texts.columns if name != "text"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _sum_batch_by_key(batch, split, weight_cols)

    schema = ", ".join([f"key {key_type}", *(f"{name} long" for name in weight_cols)])
    partial_sums = texts.mapInArrow(aggregate_batches, schema)
    return partial_sums.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def sum_lookups_by_text(
    texts: DataFrame, lookups: Sequence[Lookup], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with the sums of each lookup's values over the keys in that text.

    Texts are hash-partitioned into blocks by ``doc_id`` and ``text`` in one shuffle. Each block's
    distinct keys are joined to the lookup tables, and the block is scored against the matching
    rows. Nothing is broadcast.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD)).first()[0] or 0
    n_blocks = max(
        n_bytes // block_bytes + 1, texts.sparkSession.sparkContext.defaultParallelism
    )
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    blocks = texts.withColumn("block", block).repartition("block")

    matches = None
    for i, lookup in enumerate(lookups):
        joined = _build_lookup_requests(blocks, lookup).join(lookup.table, "key")
        joined = joined.withColumnRenamed("key", f"key_{i}")
        matches = (
            matches.unionByName(joined, allowMissingColumns=True) if matches else joined
        )

    splitters = [lookup.split for lookup in lookups]
    value_dtypes = [lookup.table.drop("key").dtypes for lookup in lookups]

    def score_block(rows: pa.Table, block_matches: pa.Table) -> pa.Table:
        result = rows.drop_columns(["text", "block"])
        for i, (split, dtypes) in enumerate(zip(splitters, value_dtypes, strict=True)):
            key = f"key_{i}"
            names = [name for name, _ in dtypes]
            lookup_table = block_matches.select([key, *names]).filter(
                block_matches[key].is_valid()
            )
            for name, sums in zip(
                names, _sum_batch_by_text(rows, split, lookup_table), strict=True
            ):
                result = result.append_column(name, pa.array(sums))
        return result

    fields = texts.drop("text").dtypes + [
        field for dtypes in value_dtypes for field in dtypes
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields)
    return (
        blocks.groupBy("block")
        .cogroup(matches.groupBy("asker"))
        .applyInArrow(score_block, schema)
    )


def _build_lookup_requests(blocks: DataFrame, lookup: Lookup) -> DataFrame:
    split = lookup.split
    key_type = dict(lookup.table.dtypes)["key"]

    def extract_distinct_keys(rows: pa.Table) -> pa.Table:
        keys = _sum_batch_by_key(rows, split, [])["key"]
        return pa.table({"asker": pa.repeat(rows["block"][0], len(keys)), "key": keys})

    return blocks.groupBy("block").applyInArrow(
        extract_distinct_keys, f"asker long, key {key_type}"
    )


def _sum_batch_by_key(
    rows: pa.RecordBatch | pa.Table, split: Splitter, weight_cols: Sequence[str]
) -> pa.RecordBatch:
    def aggregate(keys: pa.Array, values: Sequence[np.ndarray]) -> pa.RecordBatch:
        encoded = keys.dictionary_encode()
        indices = encoded.indices.to_numpy()
        sums = [np.bincount(indices, column).astype(np.int64) for column in values]
        return pa.record_batch([encoded.dictionary, *sums], names=["key", *weight_cols])

    partial_sums = []
    for chunk in split_batch(rows, "text", PART_BYTES):
        keys = split(chunk["text"])
        values = [
            np.repeat(chunk[name].to_numpy(), get_row_lengths(keys))
            for name in weight_cols
        ]
        partial_sums.append(aggregate(keys.flatten(), values))
    combined = pa.concat_batches(partial_sums)
    return aggregate(
        combined["key"], [combined[name].to_numpy() for name in weight_cols]
    )


def _sum_batch_by_text(
    rows: pa.Table, split: Splitter, lookup_table: pa.Table
) -> list[np.ndarray]:
    lookup_keys = lookup_table.column(0).combine_chunks()
    columns = [column.to_numpy() for column in lookup_table.columns[1:]]
    chunk_sums = []
    for chunk in split_batch(rows, "text", PART_BYTES):
        keys = split(chunk["text"])
        indices = pc.index_in(keys.flatten(), lookup_keys).to_numpy()
        chunk_sums.append(
            [row_sums(column[indices], get_row_lengths(keys)) for column in columns]
        )
    return [np.concatenate(sums) for sums in zip(*chunk_sums, strict=True)]
