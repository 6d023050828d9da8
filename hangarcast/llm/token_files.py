"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of little-endian unsigned token IDs with a separator after each document.
Files are split into fixed-size blocks regardless of document boundaries, and each block is scanned
for separators independently. A prefix scan then gives each block the number of preceding documents
and the end offset of the last one, which resolves documents that span blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.operators.running import compute_running_totals
from hangarcast.sinks.scratch import materialize

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_TASK = 32

# Blocks per prefix-scan bucket. Bucketing keeps tasks small even for a single huge file.
BLOCKS_PER_STRETCH = 4096


def document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at ``path``, reading each file once.

    The columns are ``file``, ``ordinal`` (zero-based position in the file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``terminated`` (ends with a separator).

    Consecutive separators produce an empty document. Tokens after a file's last separator form an
    unterminated document; documents never span files. Trailing bytes that do not form a complete
    token ID are ignored. Empty files and directories produce no rows. Executors read byte ranges
    through Arrow, which supports local and mounted filesystems, HDFS and object stores.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "ids have 1, 2, 4 or 8 bytes, and the separator must be one of them"
        )
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "_metadata.file_path AS file", f"length div {token_bytes} AS size"
    )
    blocks = _scan_document_ends(
        files.filter("size > 0"), separator, token_bytes, block_tokens
    )
    blocks = materialize(blocks, "separators")

    # Shift each block's stats to the next block so the running totals exclude the current block.
    shifted_stats = blocks.select(
        "file",
        (F.col("block") + 1).alias("block"),
        F.col("n_ends").alias("n_before"),
        F.col("last_end").alias("end_before"),
    )
    bucket = F.expr(f"block div {BLOCKS_PER_STRETCH}")
    prefix_totals = compute_running_totals(
        shifted_stats,
        ["file"],
        "block",
        bucket,
        {"n_before": F.sum, "end_before": F.max},
    )
    start = F.coalesce(F.get("ends", F.col("index") - 1), "end_before", F.lit(-1)) + 1
    return (
        blocks.join(prefix_totals, ["file", "block"], "left")
        .select("*", F.posexplode("ends").alias("index", "end"))
        .select(
            "file",
            (F.coalesce("n_before", F.lit(0)) + F.col("index")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("size")).alias("terminated"),
        )
    )


def _scan_document_ends(
    files: DataFrame, separator: int, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's document end offsets, in tokens from the start of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                offset = block["block"] * block_tokens
                file_tokens = block["size"]
                n_tokens = min(block_tokens, file_tokens - offset)
                filesystem, file_path = FileSystem.from_uri(block["file"])
                with filesystem.open_input_file(file_path) as source:
                    data = source.read_at(n_tokens * token_bytes, offset * token_bytes)
                token_ids = np.frombuffer(data, f"<u{token_bytes}", n_tokens)
                ends = offset + np.flatnonzero(token_ids == separator)
                if offset + n_tokens == file_tokens and token_ids[-1] != separator:
                    ends = np.append(ends, file_tokens)
                last_end = ends[-1] if len(ends) else -1
                stats = {"n_ends": len(ends), "last_end": last_end, "ends": ends}
                yield pa.record_batch(
                    {name: [value] for name, value in (block | stats).items()}
                )

    n_blocks = F.ceil(F.col("size") / block_tokens)
    total_blocks = files.agg(F.sum(n_blocks)).first()[0] or 0
    n_tasks = max(
        total_blocks // BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return blocks.repartition(n_tasks, "file", "block").mapInArrow(
        scan_blocks,
        "file string, size long, block long, n_ends long, last_end long, ends array<long>",
    )
