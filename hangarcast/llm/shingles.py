"""Compute the set of shingles (word n-grams) for each text in a batch, as sorted hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from hangarcast.llm.arrays import (
    get_row_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from hangarcast.llm.texts import hash_strings, split_words

# The remaining high bits are reserved for ordering shingles by frequency.
HASH_BITS = 56

# Multiplicative hashing constant: an odd number close to 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, n_words: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's shingles of ``n_words`` words.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    word_hashes = hash_strings(words.flatten())
    lengths = get_row_lengths(words)
    # Zero-pad each text to complete short shingles and keep them from spanning two texts.
    text_offsets = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], lengths)] = word_hashes

    counts = np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(text_offsets[:-1], counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for position in range(n_words):
        hashes = (
            hashes ^ hashes >> 29 ^ padded[shingle_starts + position]
        ) * np.uint64(MULTIPLIER)
    hashes = (hashes >> (64 - HASH_BITS)).astype(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return to_list_array(
        hashes[is_first_occurrence], row_sums(is_first_occurrence, counts)
    )


def fingerprint_sets(sets: pa.ListArray) -> pa.Array:
    """Compute a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
    values = sets.flatten().to_numpy()
    offsets = lengths_to_offsets(get_row_lengths(sets)).tolist()
    digests = [
        xxhash.xxh3_128_digest(values[start:stop]) for start, stop in pairwise(offsets)
    ]
    return pa.array(digests, pa.binary())
