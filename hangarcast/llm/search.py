"""Exact top-k BM25 search over an inverted index sharded by document.

Shards are built within each input partition, without a shuffle, and hold a bounded amount of text
regardless of term skew. Scoring uses corpus-wide statistics, so merging the per-shard top hits
gives exactly the same result as a single index. Shards are searched in waves of increasing size,
each starting from the score thresholds of earlier waves. Most shards can therefore prune
aggressively and return no hits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.llm.arrays import (
    flatten_bytes,
    get_row_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batch,
    to_binary_array,
)
from hangarcast.llm.block_max import PostingLists, order_queries_by_cluster
from hangarcast.llm.frames import text_column, with_batch_columns
from hangarcast.llm.texts import deduplicate_within_lists, hash_strings, split_words
from hangarcast.session import session_defaults
from hangarcast.sinks.scratch import materialize, create_scratch_folder, temporary_table

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

SHARD_BYTES = 24 << 20
PART_BYTES = 4 << 20

# Number of query terms per broadcast batch. Each term takes 4 to 20 bytes.
BATCH_TERMS = 4_000_000

WAVE_GROWTH = 4

# Keep tasks short to limit stragglers, since each wave waits for its slowest task.
TASKS_PER_CORE = 4

INDEX_SCHEMA = (
    "n_docs long, n_words long, doc_ids array<long>, doc_lengths array<long>, "
    "terms array<long>, list_lengths array<int>, documents binary, frequencies binary"
)
HIT_SCHEMA = "query_id long, doc_id long, score double"


def build_text_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a write-once inverted index of each full ``text`` by ``doc_id``, one row per shard.

    Text is lowercased and split on whitespace and ASCII punctuation, and terms are stored as
    64-bit hashes. Null text is treated as an empty document. Rows with a null id are dropped,
    duplicate rows are indexed as separate documents, and other columns are ignored.

    Write the index partitioned by ``shard`` so any range of shards can be searched on all cores.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_build_shard, split_batch(batch, "text", shard_bytes))

    shards = _select_id_and_text(docs, "doc_id").mapInArrow(build_shards, INDEX_SCHEMA)
    return shards.withColumn("shard", F.monotonically_increasing_id())


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    k1: float = K1,
    b: float = B,
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` is the materialized output of ``build_text_index``. Each query has a ``query_id`` and
    a ``text`` of any length. Each distinct query term counts once, weighted by the inverse document
    frequency ln(1 + (N - n + 0.5) / (n + 0.5)). Ties are broken by ascending ``doc_id``.

    A document must share a term with the query to match, so null or empty queries have no hits.
    Rows with the same ``query_id`` are merged into one query, and rows with a null id are dropped.
    The result is empty if the index or query set is empty. Any number of queries is supported:
    they are processed in size-limited batches, each of which scans the index once.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.sparkSession
    n_shards, n_docs, n_words = index.agg(
        F.count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    term_stats = index.select(F.inline(F.arrays_zip("terms", "list_lengths"))).toDF(
        "term", "n_docs"
    )
    hits_path = create_scratch_folder(spark, "hits")
    waves = _split_into_waves(index, n_shards)
    n_tasks = max(
        min(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, n_shards), 1
    )

    with temporary_table(_query_terms(queries), "queries") as query_terms:
        for batch in _batch_queries(query_terms, batch_terms) if n_words else ():
            vocabulary = batch.select(F.explode("terms").alias("term")).distinct()
            doc_freqs = (
                term_stats.join(F.broadcast(vocabulary), "term")
                .groupBy("term")
                .sum("n_docs")
            )
            query_ids, *term_arrays = _prepare_queries(
                batch.toArrow(), doc_freqs.toArrow(), n_docs
            )
            broadcast_queries = spark.sparkContext.broadcast((query_ids, *term_arrays))
            top_hits, thresholds = [], np.zeros(len(query_ids))
            for wave in waves:
                hits = _search_shards(
                    wave,
                    broadcast_queries,
                    thresholds.copy(),
                    k,
                    (k1, b, n_words / n_docs),
                )
                with session_defaults(
                    spark, {"spark.sql.files.minPartitionNum": str(n_tasks)}
                ):
                    top_hits = [
                        materialize(_select_top_k([hits, *top_hits], k), "best-hits")
                    ]
                kth_hits = (
                    top_hits[0]
                    .filter(F.col("rank") == k)
                    .select("query_id", "score")
                    .toArrow()
                )
                thresholds[pc.index_in(kth_hits["query_id"], pa.array(query_ids))] = (
                    kth_hits["score"]
                )
            top_hits[0].write.mode("append").parquet(hits_path)
            broadcast_queries.destroy()
    return spark.read.schema(
        "query_id long, rank int, doc_id long, score double"
    ).parquet(hits_path)


def _select_id_and_text(df: DataFrame, id_col: str) -> DataFrame:
    return df.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), text_column()
    )


def _hash_terms(texts: pa.Array) -> pa.ListArray:
    byte_map = np.array(
        [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)]
    )
    texts = pc.utf8_lower(texts)
    normalized = to_binary_array(
        byte_map.astype(np.uint8)[flatten_bytes(texts)], get_row_lengths(texts)
    )
    words = split_words(normalized.view(pa.large_string()))
    return to_list_array(
        hash_strings(words.flatten()).view(np.int64), get_row_lengths(words)
    )


def _build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one shard, numbering documents longest first so scores within a block are similar."""
    terms = pa.concat_arrays(
        [_hash_terms(part["text"]) for part in split_batch(docs, "text", PART_BYTES)]
    )
    lengths = get_row_lengths(terms)
    encoded = terms.flatten().dictionary_encode()
    order = np.argsort(-lengths, kind="stable")
    postings = encoded.indices.to_numpy().astype(np.int64)
    postings <<= 32
    postings |= np.repeat(np.argsort(order).astype(np.int32), lengths)
    postings, frequencies = np.unique(postings, return_counts=True)
    columns = {
        "n_docs": len(docs),
        "n_words": lengths.sum(),
        "doc_ids": docs["doc_id"].to_numpy()[order],
        "doc_lengths": lengths[order],
        "terms": encoded.dictionary.to_numpy(),
        "list_lengths": np.bincount(postings >> 32).astype(np.int32),
        "documents": postings.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
    }
    return pa.record_batch({name: [value] for name, value in columns.items()})


def _query_terms(queries: DataFrame) -> DataFrame:
    def extract_terms(batch: pa.RecordBatch) -> dict:
        return {"terms": deduplicate_within_lists(_hash_terms(batch["text"]))}

    df = _select_id_and_text(queries, "query_id")
    df = with_batch_columns(df, extract_terms, "terms array<long>", F.col("text"))
    exploded = df.select("query_id", F.explode("terms").alias("term"))
    merged = exploded.groupBy("query_id").agg(F.collect_set("term").alias("terms"))
    return merged.withColumn("n_terms", F.size("terms"))


def _batch_queries(queries: DataFrame, batch_terms: int) -> Iterator[DataFrame]:
    """Yield batches of at most ``batch_terms`` terms, not counting each batch's longest query."""
    n_batches = -(-(queries.agg(F.sum("n_terms")).first()[0] or 0) // batch_terms)
    if n_batches <= 1:
        yield from [queries] * n_batches
        return
    while True:
        batched = queries.withColumn(
            "batch", F.pmod(F.xxhash64("query_id"), F.lit(n_batches))
        )
        sizes = batched.groupBy("batch").agg(
            (F.sum("n_terms") - F.max("n_terms")).alias("load")
        )
        if sizes.agg(F.max("load")).first()[0] <= batch_terms:
            break
        n_batches += n_batches // 4 + 1
    with temporary_table(
        batched.repartition("batch"), "query-batches", "batch"
    ) as batched:
        for batch_id in range(n_batches):
            yield batched.filter(F.col("batch") == batch_id)


def _split_into_waves(index: DataFrame, n_shards: int) -> list[DataFrame]:
    """Split the shards into ranges of increasing size, the first sized to use every core."""
    quantiles = []
    size = index.sparkSession.sparkContext.defaultParallelism
    while 2 * size <= n_shards:
        quantiles.append(size / n_shards)
        size *= WAVE_GROWTH
    split_points = (
        index.agg(F.percentile_approx("shard", quantiles)).first()[0]
        if quantiles
        else []
    )
    boundaries = [-1, *split_points, np.iinfo(np.int64).max]
    return [
        index.filter(f"shard > {low} AND shard <= {high}")
        for low, high in pairwise(boundaries)
    ]


def _prepare_queries(
    queries: pa.Table, doc_freqs: pa.Table, n_docs: int
) -> tuple[np.ndarray, ...]:
    """Return query ids, per-query term offsets, term indices, the vocabulary and IDF weights."""
    queries = queries.sort_by("query_id")
    terms = queries["terms"].combine_chunks()
    vocabulary, term_indices = np.unique(
        terms.flatten().to_numpy(), return_inverse=True
    )
    doc_counts = np.zeros(len(vocabulary))
    doc_counts[np.searchsorted(vocabulary, doc_freqs.column(0))] = doc_freqs.column(1)
    idf = np.log1p((n_docs - doc_counts + 0.5) / (doc_counts + 0.5))
    lengths = get_row_lengths(terms)
    order = order_queries_by_cluster(term_indices, lengths)
    term_indices = term_indices.astype(np.int32)[
        concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
    ]
    query_ids = queries["query_id"].to_numpy()[order]
    return query_ids, lengths_to_offsets(lengths[order]), term_indices, vocabulary, idf


def _search_shards(
    shards: DataFrame,
    broadcast_queries,
    thresholds: np.ndarray,
    k: int,
    bm25_params: tuple[float, float, float],
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, offsets, term_indices, vocabulary, idf = broadcast_queries.value
        min_scores = thresholds.copy()
        for batch in batches:
            for shard in batch.to_struct_array() if len(query_ids) else ():
                posting_lists, hits = (
                    _build_posting_lists(shard, vocabulary, idf, *bm25_params),
                    [],
                )
                for query_idx, doc_ids, scores in posting_lists.search_all(
                    term_indices, offsets, k, min_scores
                ):
                    hits.append(
                        (np.full(len(scores), query_ids[query_idx]), doc_ids, scores)
                    )
                    if len(scores) == k:
                        min_scores[query_idx] = scores[-1]
                del posting_lists
                if columns := [
                    np.concatenate(column) for column in zip(*hits, strict=True)
                ]:
                    yield pa.record_batch(
                        columns, names=["query_id", "doc_id", "score"]
                    )

    return shards.mapInArrow(search_partition, HIT_SCHEMA)


def _build_posting_lists(
    shard: pa.StructScalar,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    k1: float,
    b: float,
    avg_doc_length: float,
) -> PostingLists:
    """Build a shard's posting lists for ``vocabulary``, scored with corpus-wide statistics."""
    stored_lengths = np.append(shard["list_lengths"].values.to_numpy(), 0)
    term_indices = (
        pc.index_in(vocabulary, shard["terms"].values).fill_null(-1).to_numpy()
    )
    lengths = stored_lengths[term_indices]
    posting_indices = concat_ranges(
        lengths_to_offsets(stored_lengths)[term_indices], lengths
    )
    doc_indices, frequencies = (
        np.frombuffer(shard[name].as_buffer(), "<u4")[posting_indices]
        for name in ("documents", "frequencies")
    )
    length_norm = k1 * (
        1 - b + b * shard["doc_lengths"].values.to_numpy() / avg_doc_length
    )
    scores = frequencies / (frequencies + length_norm[doc_indices])
    scores *= np.repeat(idf * (k1 + 1), lengths)
    return PostingLists(
        lengths, doc_indices, scores, shard["doc_ids"].values.to_numpy()
    )


def _select_top_k(hit_dfs: list[DataFrame], k: int) -> DataFrame:
    hits = reduce(
        DataFrame.union, [df.select("query_id", "doc_id", "score") for df in hit_dfs]
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
