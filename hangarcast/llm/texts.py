"""Arrow helpers for tokenizing a batch of texts within a task. Null texts are treated as empty."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hangarcast.llm.arrays import get_row_lengths, to_list_array, lengths_to_row_indices


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a constant prefix and suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts.fill_null(""), suffix, separator)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return to_list_array(words.flatten(), get_row_lengths(words))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def deduplicate_within_lists(lists: pa.ListArray) -> pa.ListArray:
    """Remove duplicates from each list. Element order is not preserved."""
    encoded = lists.flatten().dictionary_encode()
    pairs = np.sort(
        lengths_to_row_indices(get_row_lengths(lists)) << 32
        | encoded.indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    lengths = np.bincount(pairs >> 32, minlength=len(lists))
    return to_list_array(encoded.dictionary.take(pairs & 0xFFFFFFFF), lengths)
