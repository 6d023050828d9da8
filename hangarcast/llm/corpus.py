"""Corpus table readers and production job configuration."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.llm.byte_pairs import Vocabulary, load_vocabulary
from hangarcast.llm.mixing import MixtureLevel

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Training mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "science": ["src8", "src9"],
    "forums": ["src10", "src11", "src12", "src13"],
}
DOMAIN_WEIGHTS = {
    "web": 0.35,
    "books": 0.2,
    "news": 0.2,
    "science": 0.15,
    "forums": 0.1,
}
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18}
OTHER_LANGUAGE_WEIGHT = 0.02

# The main crawl has three times the weight of any other web source.
SOURCE_WEIGHTS = {"src0": 3.0}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for operators whose compute cost far outweighs a shuffle.

    A single file may not be splittable, so it is repartitioned to the default parallelism and
    sorted within partitions for a deterministic order.
    """
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) != 1:
        return docs
    n_partitions = spark.sparkContext.defaultParallelism
    return docs.repartition(n_partitions, "doc_id").sortWithinPartitions("doc_id")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def source_domain() -> Column:
    """Map a document's ``source`` to its domain, defaulting to ``web``."""
    entries = [
        (source, domain)
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    ]
    domain_by_source = F.create_map(
        *(F.lit(value) for entry in entries for value in entry)
    )
    return F.coalesce(domain_by_source[F.col("source")], F.lit("web"))


def mixture_levels() -> list[MixtureLevel]:
    """Return the weighted mixture hierarchy: domain, then language, then source."""
    return [
        MixtureLevel(source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", SOURCE_WEIGHTS),
    ]
