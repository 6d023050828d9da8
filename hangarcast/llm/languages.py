"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.literals import collect_if_small
from hangarcast.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    split_batch,
)
from hangarcast.llm.frames import text_column, with_batch_columns
from hangarcast.llm.texts import wrap_texts

UNDETERMINED = "und"
MAX_ORDER = 4
HASH_BITS = 17

# Size limit for the broadcast bucket-by-language matrix, at four bytes per cell.
MAX_CELLS = 1 << 25

# Each character produces several 8-byte entries; this slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 16

# Multiplicative hashing constant: an odd number near 2**32 divided by the golden ratio.
MULTIPLIER = 0x9E3779B1


class LanguageModel(NamedTuple):
    """Log priors by language, and log probabilities by hash bucket and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def fit_language_model(
    docs: DataFrame,
    max_order: int = MAX_ORDER,
    hash_bits: int = HASH_BITS,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on n-grams of up to ``max_order`` characters from ``text`` labelled by ``lang``.

    Rows with a null ``lang`` are skipped. Counts are pre-aggregated per partition, so a dominant
    language causes no skew. Duplicate rows count once per occurrence. Raises ``ValueError`` if
    there are too many languages to fit in ``MAX_CELLS``.
    """
    labelled_docs = docs.select(text_column(), "lang").filter(F.col("lang").isNotNull())
    doc_counts = collect_if_small(
        labelled_docs.groupBy("lang").count(), MAX_CELLS >> hash_bits
    )
    if doc_counts is None:
        raise ValueError(
            f"more than {MAX_CELLS >> hash_bits} languages: lower hash_bits"
        )
    doc_counts = dict(sorted(doc_counts))
    languages = list(doc_counts)
    n_cells = len(doc_counts) << hash_bits

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in split_batch(batch, "text", SLICE_BYTES):
                lengths, buckets, counts, _ = _ngram_counts(
                    chunk["text"], max_order, hash_bits
                )
                label_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                np.add.at(
                    cell_counts,
                    buckets * len(languages) + np.repeat(label_indices, lengths),
                    counts,
                )
        nonzero_cells = np.flatnonzero(cell_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": cell_counts[nonzero_cells]}
        )

    totals = (
        labelled_docs.mapInArrow(count_partition_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    nonzero_cells, counts = (column.to_numpy() for column in totals.toArrow().columns)
    smoothed_counts = np.full((1 << hash_bits, len(languages)), smoothing)
    smoothed_counts.reshape(-1)[nonzero_cells] += counts
    priors = np.array(list(doc_counts.values()), float)
    log_probabilities = np.log(smoothed_counts / smoothed_counts.sum(axis=0)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(priors / priors.sum()), log_probabilities, max_order
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` of each full ``text`` and its posterior ``score``.

    Each character appears in n-grams of every order, so the log likelihood is divided by the number
    of orders. Ties are broken alphabetically. Texts that are null or contain no letters get ``und``
    and a score of 0, as do all texts if the model has no languages. All rows are preserved,
    including duplicates, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_order = model.max_order
    hash_bits = len(model.log_probabilities).bit_length() - 1
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(batch: pa.RecordBatch) -> dict:
        label_indices = np.full(len(batch), len(log_priors))
        score = np.zeros(len(batch))
        if len(log_priors):
            lengths, buckets, counts, has_letters = _ngram_counts(
                batch["text"], max_order, hash_bits
            )
            log_likelihood = row_sums(
                log_probs_broadcast.value.take(buckets, axis=0) * counts[:, None],
                lengths,
            )
            log_joint = log_priors + log_likelihood[has_letters] / max_order
            label_indices[has_letters] = log_joint.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": pa.array(labels).take(label_indices), "score": score}

    output_ddl = "lang_pred string, score double"
    return with_batch_columns(
        docs, predict_batch, output_ddl, text_column(), limit=SLICE_BYTES
    )


def _ngram_counts(
    texts: pa.Array, max_order: int, hash_bits: int
) -> tuple[np.ndarray, ...]:
    """Count hashed n-grams into a sparse text-by-bucket matrix.

    Returns the row lengths, bucket indices and counts, plus a mask of texts that contain letters.
    """
    characters, text_indices, has_letters = _normalize_characters(texts)
    hashes = np.zeros(len(characters) + 1, np.uint32)
    entries = []
    for start in range(max_order):
        hashes = (hashes[:-1] ^ characters[start:]) * np.uint32(MULTIPLIER)
        cells = text_indices[start:] << hash_bits | hashes >> (32 - hash_bits)
        entries.append(cells[text_indices[start:] == text_indices[: len(cells)]])
    cell_dtype = np.min_scalar_type(len(texts) << hash_bits)
    cells, counts = np.unique(
        np.concatenate(entries).astype(cell_dtype), return_counts=True
    )
    rows = cells.astype(np.int64) >> hash_bits
    buckets = cells & ((1 << hash_bits) - 1)
    return (
        np.bincount(rows, minlength=len(texts)),
        buckets.astype(np.int64),
        counts,
        has_letters,
    )


def _normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces.

    Returns the code points, the text index of each, and a mask of texts that contain letters.
    """
    texts = wrap_texts(pc.utf8_lower(texts), " ", " ")
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        str(flatten_bytes(texts), "utf-8").encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    category_lookup[unique_code_points] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in unique_code_points.tolist()
    ]
    categories = category_lookup.take(code_points)
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    characters = np.where(in_word, code_points, ord(" "))[keep_mask]
    return (
        characters,
        lengths_to_row_indices(row_sums(keep_mask, lengths)),
        row_sums(is_letter, lengths) > 0,
    )
