"""Jobs that run each operator on a full table from a corpus directory with production settings."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.arrays import get_row_lengths, to_binary_array
from hangarcast.llm.byte_pairs import encode_and_decode
from hangarcast.llm.context_tree import score_texts
from hangarcast.llm.corpus import (
    source_domain,
    mixture_levels,
    load_production_vocabulary,
    read_documents,
    read_table,
)
from hangarcast.llm.frames import with_batch_columns
from hangarcast.llm.languages import fit_language_model, identify_languages
from hangarcast.llm.mixing import sample_mixture, word_token_count
from hangarcast.llm.near_duplicates import jaccard_groups
from hangarcast.llm.neighbours import build_code_index, nearest_by_codes
from hangarcast.llm.quality import fit_quality_model, score_quality
from hangarcast.llm.search import build_text_index, search
from hangarcast.llm.sharding import shuffle_into_shards
from hangarcast.sinks.scratch import materialize

# The search jobs use every row whose id is a multiple of this value as a query.
QUERY_SPACING = 50

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 8


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a byte-level language model trained on 90% of them."""
    return score_texts(read_documents(spark, data_dir), _is_held_out(10))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on 80% of them."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out(5)))
    )
    return predictions.select(
        "doc_id", _is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Shuffle all documents into shards balanced by row count and return the assignments."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), n_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, returning checksums of the token ids and decoded bytes."""
    docs = read_documents(spark, data_dir)
    encoded = encode_and_decode(docs, load_production_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    checksums = with_batch_columns(
        encoded, _id_digests, "ids_sha256 string", F.col("token_ids")
    )
    return checksums.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality and toxicity, and flag the ones to keep."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", "quality_score", "toxic_score", "keep")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = materialize(build_code_index(embeddings), "code-index")
    return nearest_by_codes(
        index, embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0), k
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus using the configured mixture weights."""
    mixture = sample_mixture(
        read_table(spark, data_dir, "documents"), mixture_levels(), word_token_count()
    )
    n_tokens = word_token_count().alias("n_tokens")
    return mixture.select(
        "doc_id", source_domain().alias("domain"), "lang", "source", "epoch", n_tokens
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with a word 4-gram Jaccard similarity of at least 0.85."""
    return jaccard_groups(read_documents(spark, data_dir), n_words=4, threshold=0.85)


def best_matching_documents(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Run a BM25 search over the corpus, using the full text of every 50th document as a query."""
    docs = read_documents(spark, data_dir)
    query_docs = docs.filter(F.col("doc_id") % QUERY_SPACING == 0)
    index = materialize(build_text_index(docs), "text-index", "shard")
    return search(
        index, query_docs.select(F.col("doc_id").alias("query_id"), "text"), k
    )


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def _id_digests(batch: pa.RecordBatch) -> dict:
    token_ids = batch["token_ids"]
    id_bytes = token_ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    rows = to_binary_array(id_bytes, 4 * get_row_lengths(token_ids))
    return {"ids_sha256": [hashlib.sha256(row.as_buffer()).hexdigest() for row in rows]}
