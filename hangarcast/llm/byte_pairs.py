"""Byte-level BPE encoding and decoding, using a rank file in tiktoken's format.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent pair whose concatenated
bytes have the lowest rank is merged, leftmost first, until no pair has a rank. A segment tree over
the byte positions keeps that pair at its root, and a merge updates three leaves, so a piece of n
bytes takes O(n log n) steps. A task encodes each distinct piece in a batch once, and vectorizes the
tree updates across pieces of similar length.
"""

import base64
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.arrays import (
    flatten_bytes,
    get_row_lengths,
    to_list_array,
    row_sums,
    to_binary_array,
)
from hangarcast.llm.frames import text_column, with_batch_columns

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for a missing token or rank. All ranks must be lower, which bounds the broadcast size.
NO_TOKEN = 1 << 21

# Larger batches deduplicate more pieces. Forests of this size fit in the CPU cache.
BATCH_BYTES = 6 << 20
FOREST_LEAVES = 1 << 15


class Vocabulary(NamedTuple):
    """Token bytes by id, ids of the single bytes, and sorted merge pairs with their ranks."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local file with one base64 token and its rank per line. The rank is also the id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary from token ranks, which must cover all 256 single bytes."""
    single_bytes = [bytes([byte]) for byte in range(256)]
    if not ranks.keys() >= set(single_bytes) or max(ranks.values()) >= NO_TOKEN:
        raise ValueError(f"ranks must cover all 256 bytes and lie below {NO_TOKEN}")
    merges = {
        _pack_pair(ranks[token[:split]], ranks[token[split:]]): rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    pairs, pair_ranks = np.array(
        [*sorted(merges.items()), (_pack_pair(NO_TOKEN, NO_TOKEN), NO_TOKEN)]
    ).T
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
    )
    byte_ids = np.array([ranks[byte] for byte in single_bytes])
    return Vocabulary(tokens, byte_ids, pairs.copy(), pair_ranks.copy())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` into ``token_ids``, with no truncation, special tokens or shuffle.

    Null or empty text yields an empty list. Invalid UTF-8 is read as U+FFFD. All rows are
    preserved, including duplicates, and an existing ``token_ids`` column is replaced.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "token_ids": encode_texts(
                batch["text"], Vocabulary(*vocabulary_broadcast.value), pattern
            )
        }

    return with_batch_columns(
        docs, encode_batch, "token_ids array<int>", text_column(), limit=BATCH_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    tokens_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"decoded": decode_ids(batch["token_ids"], tokens_broadcast.value)}

    return with_batch_columns(df, decode_batch, "decoded binary", F.col("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python worker instead of two."""
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def round_trip_batch(batch: pa.RecordBatch) -> dict:
        local_vocabulary = Vocabulary(*vocabulary_broadcast.value)
        ids = encode_texts(batch["text"], local_vocabulary, pattern)
        return {"token_ids": ids, "decoded": decode_ids(ids, local_vocabulary.tokens)}

    output_ddl = "token_ids array<int>, decoded binary"
    return with_batch_columns(
        docs, round_trip_batch, output_ddl, text_column(), limit=BATCH_BYTES
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, pattern: str) -> pa.ListArray:
    """Return the token ids for each text in a batch."""
    pretokenize = regex.compile(pattern).findall
    pieces = [
        pa.array(pretokenize(text), pa.large_binary()) for text in texts.to_pylist()
    ]
    dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
    ids = _encode_pieces(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    return to_list_array(
        ids.flatten(), row_sums(get_row_lengths(ids), np.array([*map(len, pieces)]))
    )


def decode_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Return the decoded bytes for each list of token ids in a batch."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = get_row_lengths(id_lists)
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    decoded = to_binary_array(
        flatten_bytes(token_bytes.fill_null(b"")),
        row_sums(get_row_lengths(token_bytes), lengths),
    )
    all_ids_valid = (
        row_sums(token_bytes.is_null().to_numpy(zero_copy_only=False), lengths) == 0
    )
    return pc.if_else(pc.and_(id_lists.is_valid(), all_ids_valid), decoded, None)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids for each piece. Pieces already in the vocabulary skip merging."""
    piece_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
    _, heights = np.frexp(get_row_lengths(pieces))
    result_indices = [np.flatnonzero(piece_ids < NO_TOKEN)]
    results = [
        to_list_array(
            piece_ids[result_indices[0]], np.ones(len(result_indices[0]), int)
        )
    ]
    for height in np.unique(heights).tolist():
        bucket_indices = np.flatnonzero((heights == height) & (piece_ids == NO_TOKEN))
        batch_size = max(FOREST_LEAVES >> height, 1)
        for start in range(0, len(bucket_indices), batch_size):
            result_indices.append(bucket_indices[start : start + batch_size])
            results.append(_merge(pieces.take(result_indices[-1]), height, vocabulary))
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(result_indices)))


def _merge(pieces: pa.Array, height: int, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE to pieces shorter than ``2 ** height`` bytes, one merge per piece per iteration.

    Each piece occupies a row of cells forming a circular doubly linked list. The last cell is
    always empty and acts as a sentinel between the piece's end and its start.
    """

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(vocabulary.pairs, pairs)
        return np.where(
            vocabulary.pairs[indices] == pairs, vocabulary.pair_ranks[indices], NO_TOKEN
        )

    cells = np.arange(len(pieces) << height).reshape(len(pieces), -1)
    occupied = cells[np.arange(1 << height) < get_row_lengths(pieces)[:, None]]
    next_cell = np.roll(cells, -1, axis=1).ravel()
    prev_cell = np.roll(cells, 1, axis=1).ravel()
    ids, ranks = np.full((2, cells.size), NO_TOKEN)
    ids[occupied] = vocabulary.byte_ids[flatten_bytes(pieces)]
    ranks[occupied] = lookup_ranks(ids[occupied], ids[occupied + 1])
    forest = _SegmentForest(ranks, height)

    ranks, left = forest.least(cells[:, 0])
    while len(left):
        right, before = next_cell[left], prev_cell[left]
        after = next_cell[right]
        ids[left], ids[right] = ranks, NO_TOKEN
        next_cell[left], prev_cell[after] = after, left
        forest.update(right, NO_TOKEN)
        forest.update(left, lookup_ranks(ranks, ids[after]))
        forest.update(before, lookup_ranks(ids[before], ranks))
        ranks, left = forest.least(left)
    has_token = ids < NO_TOKEN
    return to_list_array(
        ids[has_token].astype(np.int32), has_token.reshape(cells.shape).sum(axis=1)
    )


def _pack_pair(left, right):
    return left << 32 | right


class _SegmentForest:
    """One segment tree for every ``2 ** height`` cells, each laid out like a binary heap.

    Each node stores the minimum rank in its subtree, with the cell index in the low bits so that
    ties resolve to the leftmost cell.
    """

    def __init__(self, ranks: np.ndarray, height: int) -> None:
        levels = [_pack_pair(ranks, np.arange(len(ranks))).reshape(-1, 1 << height)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        self._nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()
        self._height = height
        self._shifts = np.arange(height + 1)[:, None]

    def least(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its cell for each cell's tree, skipping exhausted trees."""
        roots = self._nodes[self._tree_start(cells) + 1]
        roots = roots[roots < _pack_pair(NO_TOKEN, 0)]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, cells: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update the given leaves, at most one per tree, and propagate the minima to the roots."""
        width = 1 << self._height
        start = self._tree_start(cells)
        path = (cells & (width - 1) | width) >> self._shifts
        values = np.empty(path.shape, np.int64)
        values[0], values[1:] = (
            _pack_pair(ranks, cells),
            self._nodes[start + (path[:-1] ^ 1)],
        )
        self._nodes[start + path] = np.minimum.accumulate(values)

    def _tree_start(self, cells: np.ndarray) -> np.ndarray:
        return cells >> self._height << (self._height + 1)
