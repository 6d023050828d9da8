"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage reads the previous stage's output and is materialized as Parquet on shared storage, so
losing an executor only recomputes part of one stage. All stages but the last preserve their input
columns, regardless of column names, and every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.byte_pairs import encode_and_decode
from hangarcast.llm.corpus import (
    mixture_levels,
    load_production_vocabulary,
    read_documents,
    read_table,
)
from hangarcast.llm.frames import pack_columns, text_column, unpack_columns
from hangarcast.llm.languages import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from hangarcast.llm.mixing import sample_mixture, word_token_count
from hangarcast.llm.near_duplicates import drop_near_duplicates
from hangarcast.llm.quality import fit_quality_model, score_quality
from hangarcast.sinks.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic and wordless documents using a model trained on ``labels``.

    If there are no labels, every document that contains words is kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(
        _isolate_columns(docs, "text", "source", "lang", "n_chars"), model
    )
    return unpack_columns(scored_df.filter("keep"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language prediction; impute null ``lang``.

    The model is trained on documents with a language label. Without any, no language is detected.
    """
    predictions_df = identify_languages(
        _isolate_columns(docs, "text", "lang"), fit_language_model(docs)
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    imputed_row = F.col("row").withField("lang", F.coalesce("lang", "lang_pred"))
    return unpack_columns(
        predictions_df.filter(is_identified).withColumn("row", imputed_row)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at 80% word 5-gram similarity, keeping each group's first document.

    Identical rows are deduplicated. A null or duplicate ID alone does not drop a document.
    """
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample to the target mixture weights, preserving the total word count.

    A null language or source is a separate node in the weight hierarchy.
    """
    packed_df = _isolate_columns(docs, "doc_id", "text", "source", "lang")
    return unpack_columns(
        sample_mixture(packed_df, mixture_levels(), word_token_count())
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and check the round trip, treating null text as empty."""
    texts_df = docs.select("doc_id", "lang", "source", text_column())
    return encode_and_decode(texts_df, load_production_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip_ok"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenized mixture."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _isolate_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Expose only the given columns, so an operator's output cannot overwrite the others."""
    return pack_columns(docs, **{name: F.col(name) for name in column_names})
