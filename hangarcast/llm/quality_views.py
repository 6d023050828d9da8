"""Feature extraction for the two disjoint views used by the quality classifier.

The *content* view covers the words of a text: presence of informative words, the fraction of words
wrapped in symbols, and repetition. The *page* view covers crawl metadata and statistics that need
no tokenization: source, language, size, line layout, byte classes and compressed size. Both views
are binary feature vectors.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.arrays import (
    flatten_bytes,
    get_row_lengths,
    to_list_array,
    lengths_to_row_indices,
    row_sums,
)
from hangarcast.llm.frames import text_column
from hangarcast.llm.lookups import sum_by_key
from hangarcast.llm.texts import deduplicate_within_lists, hash_strings, split_words
from hangarcast.sinks.scratch import cached

# Numeric features are binarized with one bit per threshold, set when the value exceeds it.
RATIO_THRESHOLDS = np.array(
    [0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
)
SIZE_THRESHOLDS = 4.0 ** np.arange(9)

SOURCE_BUCKETS = 128
LANGUAGE_BUCKETS = 32

# Newlines, spaces and tabs, digits, uppercase letters, and symbols that are rare in prose.
BYTE_CLASSES = [
    "\n",
    " \t",
    string.digits,
    string.ascii_uppercase,
    "!#$%&*+/<=>@[\\]^_`{|}~",
]

# Stripped from both ends of a word: ASCII punctuation and typographic quotes, dashes and marks.
PUNCTUATION = string.punctuation + "“”„‘’«»–—…¡¿"

# Minimum G statistic for a word to count as informative (p = 0.0001).
MIN_G_STATISTIC = 15.1


def view_inputs(docs: DataFrame) -> list[Column]:
    """Return the input columns for ``extract_views``, using null for missing metadata columns."""
    metadata_types = {"source": "string", "lang": "string", "n_chars": "long"}
    return [text_column()] + [
        (F.col(name) if name in docs.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in metadata_types.items()
    ]


def select_informative_words(
    labelled: DataFrame, targets: Sequence[str], limit: int
) -> list[list[str]]:
    """Select up to ``limit`` words per binary target, ranked by a G-test on word presence."""
    class_flags = {
        f"n_{target_idx}_{label}": F.col(target).eqNullSafe(label).cast("int")
        for target_idx, target in enumerate(targets)
        for label in (0, 1)
    }
    flagged = labelled.select(
        "text", *(flag.alias(name) for name, flag in class_flags.items())
    )
    class_sizes = (
        flagged.agg(*(F.sum(name).alias(name) for name in class_flags))
        .fillna(0)
        .first()
    )
    words_by_target = []
    with cached(sum_by_key(flagged, _distinct_words, "string")) as counts:
        for target_idx in range(len(targets)):
            names = f"n_{target_idx}_0", f"n_{target_idx}_1"
            g_stat = _g_statistic(
                [F.col(name) for name in names], [class_sizes[n] for n in names]
            )
            ranked = counts.filter(g_stat >= MIN_G_STATISTIC).orderBy(
                g_stat.desc(), "key"
            )
            words_by_target.append([row.key for row in ranked.limit(limit).collect()])
    return words_by_target


def extract_views(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content and page features. Content starts with one bit per vocabulary word."""
    return _content_view(batch["text"], vocabulary), _page_view(batch)


def _content_view(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    raw_words = split_words(texts)
    words = _strip_punctuation(raw_words)
    distinct = deduplicate_within_lists(words)
    flat_words = words.flatten()
    n_words = get_row_lengths(words)
    present = np.zeros((len(texts), len(vocabulary) + 1), bool)
    col_idx = pc.index_in(distinct.flatten(), vocabulary).fill_null(len(vocabulary))
    present[lengths_to_row_indices(get_row_lengths(distinct)), col_idx.to_numpy()] = (
        True
    )

    row_idx = lengths_to_row_indices(n_words)
    is_repeat = pc.equal(flat_words[1:], flat_words[:-1]).to_numpy(zero_copy_only=False)
    n_adjacent_repeats = np.bincount(
        row_idx[1:][is_repeat & (row_idx[1:] == row_idx[:-1])], minlength=len(texts)
    )
    n_wrapped = row_sums(
        get_row_lengths(raw_words.flatten()) - get_row_lengths(flat_words) > 1, n_words
    )
    counts = [n_adjacent_repeats, n_words - get_row_lengths(distinct), n_wrapped]
    ratios = np.stack(counts) / np.maximum(n_words, 1)
    return np.hstack(
        [present[:, :-1], *(ratio[:, None] > RATIO_THRESHOLDS for ratio in ratios)]
    )


def _page_view(batch: pa.RecordBatch) -> np.ndarray:
    texts = batch["text"]
    data, n_bytes = flatten_bytes(texts), get_row_lengths(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    data = byte_to_class.take(data)
    counts = [
        row_sums(data == class_id, n_bytes)
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]
    codec = pa.Codec("lz4_raw")
    bytes_saved = n_bytes - [codec.compress(text.as_buffer()).size for text in texts]
    ratios = np.stack([*counts, bytes_saved]) / np.maximum(n_bytes, 1)
    sizes = (
        batch["n_chars"].fill_null(0).to_numpy(),
        counts[0],
        n_bytes / (counts[0] + 1),
    )
    return np.hstack(
        [
            _one_hot(batch["source"], SOURCE_BUCKETS),
            _one_hot(batch["lang"], LANGUAGE_BUCKETS),
            *(size[:, None] > SIZE_THRESHOLDS for size in sizes),
            *(ratio[:, None] > RATIO_THRESHOLDS for ratio in ratios),
        ]
    )


def _one_hot(values: pa.Array, n_buckets: int) -> np.ndarray:
    return (hash_strings(values.fill_null("")) % n_buckets)[:, None] == np.arange(
        n_buckets
    )


def _strip_punctuation(words: pa.ListArray) -> pa.ListArray:
    """Strip leading and trailing punctuation, leaving punctuation-only words unchanged."""
    stripped = pc.utf8_trim(words.flatten(), PUNCTUATION)
    return to_list_array(
        pc.if_else(pc.equal(stripped, ""), words.flatten(), stripped),
        get_row_lengths(words),
    )


def _distinct_words(texts: pa.Array) -> pa.ListArray:
    return deduplicate_within_lists(_strip_punctuation(split_words(texts)))


def _g_statistic(present: Sequence[Column], class_sizes: Sequence[int]) -> Column:
    """Compute the likelihood-ratio statistic for independence of word presence and class."""

    def log_likelihood(*cells: Column) -> Column:
        terms = [cell * F.log(F.try_divide(cell, sum(cells))) for cell in cells]
        return sum(F.coalesce(term, F.lit(0)) for term in terms)

    absent = [size - count for size, count in zip(class_sizes, present, strict=True)]
    return 2 * (
        log_likelihood(*present)
        + log_likelihood(*absent)
        - log_likelihood(*map(F.lit, class_sizes))
    )
