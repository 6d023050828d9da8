"""Text scoring with a byte-level context-tree weighting (CTW) model.

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a
context tree: the empty context, the last byte, the last two and so on. Every node holds a
Krichevsky-Trofimov (KT) estimate, weighted equally with the product of its children. The root is
then the Bayesian mixture of all prunings of the tree (Willems, Shtarkov and Tjalkens, 1995). KT
probabilities depend only on counts, not on order, so training is a single aggregation.

An *n-gram* is a byte and its context, packed as a little-endian integer with the oldest byte
lowest. A *node* is a context in the same form, followed by eight bits identifying the decision.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.llm.arrays import (
    flatten_bytes,
    get_row_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from hangarcast.llm.frames import text_column
from hangarcast.llm.lookups import BLOCK_BYTES, Lookup, sum_by_key, sum_lookups_by_text
from hangarcast.llm.texts import wrap_texts
from hangarcast.sinks.scratch import materialize

DEPTH = 4
MAX_DEPTH = 6

# Contexts ending in the same two bytes form a branch, processed by one task. A branch has at most
# 256 ** (depth - 1) n-grams. The trunk (the levels above the branches) has at most 257 * 255 nodes.
TRUNK_DEPTH = 2

# Additive smoothing constant for the word model.
SMOOTHING = 0.1


class _TreeLevel(NamedTuple):
    """Nodes at one depth, with their bit counts and weighted log probabilities."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    evidence: np.ndarray | None


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every text with models trained on the documents that are not ``held_out``.

    A text is tokenized into ASCII-lowercased words plus an end-of-text token. The byte model reads
    each word followed by a space, then a line feed for end-of-text, with ``depth`` bytes of
    context. It is not updated during scoring. Each input row produces one row with:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``, the log10 probability under a smoothed unigram baseline;
    - ``score``, the byte model's log10 probability, and its code length ``bits_per_byte``.

    Null or blank text has only the end-of-text token. A null ``held_out`` is treated as true.
    Duplicate rows are trained on and scored once per occurrence. Without training data, each byte
    costs eight bits. Other columns are ignored, and empty input produces an empty result.
    """
    if not TRUNK_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {TRUNK_DEPTH} to {MAX_DEPTH}")
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_column())
    # Include held-out texts with a count of 0 so the lookup tables cover all their keys.
    weighted_texts = texts.select(
        "text", (~F.col("held_out")).cast("int").alias("count")
    )
    word_model, train_tokens = _fit_word_model(weighted_texts)
    totals = sum_lookups_by_text(
        texts, [word_model, _fit_byte_model(weighted_texts, depth)], block_bytes
    )
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _fit_word_model(weighted_texts: DataFrame) -> tuple[Lookup, int]:
    counts = materialize(sum_by_key(weighted_texts, _tokenize, "string"), "word-counts")
    count = F.col("count")
    train_tokens, vocabulary_size = counts.agg(
        F.coalesce(F.sum(count), F.lit(0)), F.count_if(count > 0)
    ).first()
    table = counts.select(
        "key",
        F.lit(1).cast("long").alias("n_tokens"),
        (count > 0).cast("long").alias("n_known"),
        F.log10(
            (count + SMOOTHING) / (train_tokens + SMOOTHING * (vocabulary_size + 1))
        ).alias("base_score"),
    )
    return Lookup(_tokenize, table), train_tokens


def _fit_byte_model(weighted_texts: DataFrame, depth: int) -> Lookup:
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    counts = materialize(
        sum_by_key(weighted_texts, extract_ngrams, "long"), "gram-counts"
    )
    branch_key = F.shiftright("key", 8 * (depth - TRUNK_DEPTH)) % 256**TRUNK_DEPTH
    branches = counts.withColumn("branch", branch_key).groupBy("branch")

    def compute_branch_stats(ngrams: pa.Table) -> pa.Table:
        top_level, _, _, _ = _compute_branch_weights(ngrams, depth)
        return pa.table(top_level._asdict())

    branch_stats = branches.applyInArrow(
        compute_branch_stats, "node long, zeros double, ones double, evidence double"
    )
    node_totals = (
        branch_stats.groupBy("node")
        .sum("zeros", "ones", "evidence")
        .toArrow()
        .sort_by("node")
    )
    trunk_broadcast = weighted_texts.sparkSession.sparkContext.broadcast(
        _compute_trunk_weights(
            _TreeLevel(*(column.to_numpy() for column in node_totals.columns))
        )
    )

    def compute_code_lengths(ngrams: pa.Table) -> pa.Table:
        top_level, node_indices, bits, prob_one = _compute_branch_weights(ngrams, depth)
        nodes, offset, scale = trunk_broadcast.value
        trunk_indices = np.searchsorted(nodes, top_level.node)[node_indices]
        prob_one = offset[trunk_indices] + scale[trunk_indices] * prob_one
        code_lengths = (
            -np.log2(np.where(bits, prob_one, 1 - prob_one)).reshape(-1, 8).sum(axis=1)
        )
        return pa.table({"key": ngrams["key"], "bits": code_lengths})

    table = branches.applyInArrow(compute_code_lengths, "key long, bits double")
    return Lookup(extract_ngrams, table.withColumn("n_bytes", F.lit(1).cast("long")))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by an empty end-of-text token."""
    padded = wrap_texts(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one n-gram per byte of normalized text, left-padded with end-of-text bytes."""
    lines = wrap_texts(
        pc.binary_join(_tokenize(texts), pa.scalar(" ", texts.type)), "\n" * depth, "\n"
    )
    data = np.append(flatten_bytes(lines), np.zeros(7, np.uint8))
    sizes = get_row_lengths(lines)
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=1) & (
        256 ** (depth + 1) - 1
    )
    within_text = np.ones(len(windows), bool)
    within_text[
        concat_ranges(lengths_to_offsets(sizes)[1:] - depth, np.full(len(sizes), depth))
    ] = False
    return to_list_array(windows[within_text], sizes - depth)


def _compute_branch_weights(
    ngrams: pa.Table, depth: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Compute the CTW weights of one branch, bottom-up.

    Returns the branch's contribution to the trunk and, for each n-gram's eight decisions, the index
    into that contribution, the observed bit, and the probability of a 1 under the branch's mixture.
    """
    byte, context = np.divmod(ngrams["key"].to_numpy()[:, None], 256**depth)
    shifts = np.arange(7, -1, -1)
    bits = (byte >> shifts & 1).astype(bool).ravel()
    nodes = (context << 8 | (256 | byte) >> (shifts + 1)).ravel()
    counts = np.repeat(ngrams["count"].to_numpy(), 8)

    level = _TreeLevel(nodes, counts * ~bits, counts * bits, None)
    node_indices = np.arange(len(nodes))
    prob_one = 0.0
    for _ in range(depth - TRUNK_DEPTH + 1):
        level, parent_indices, weight, kt_estimate = _merge_level(level)
        node_indices = parent_indices[node_indices]
        prob_one = (weight * kt_estimate)[node_indices] + (1 - weight)[
            node_indices
        ] * prob_one
    return level, node_indices, bits, prob_one


def _compute_trunk_weights(
    level: _TreeLevel,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each trunk leaf with its affine map from branch probability to root probability."""
    nodes = level.node
    node_indices = np.arange(len(level.node))
    offset = np.zeros(len(nodes))
    scale = np.ones(len(nodes))
    for _ in range(TRUNK_DEPTH):
        level, parent_indices, weight, kt_estimate = _merge_level(level)
        node_indices = parent_indices[node_indices]
        offset = (weight * kt_estimate)[node_indices] + (1 - weight)[
            node_indices
        ] * offset
        scale = (1 - weight)[node_indices] * scale
    return nodes, offset, scale


def _merge_level(
    level: _TreeLevel,
) -> tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate one level's contributions by node and compute the CTW weights.

    Returns the contributions to the parent level, the node index of each input entry, and for each
    node the posterior weight of its KT estimate and the KT probability of a 1.
    """
    nodes, node_indices = np.unique(level.node, return_inverse=True)
    zeros = np.bincount(node_indices, level.zeros)
    ones = np.bincount(node_indices, level.ones)
    log_gammas = _log_gamma(np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1]))
    log_kt = log_gammas[0] + log_gammas[1] - log_gammas[2] - math.log(math.pi)
    if level.evidence is None:
        evidence, weight = log_kt, np.ones(len(nodes))
    else:
        log_total = np.logaddexp(log_kt, np.bincount(node_indices, level.evidence))
        evidence = log_total - math.log(2)
        weight = np.exp(log_kt - log_total)
    parents = nodes >> 16 << 8 | nodes & 255
    return (
        _TreeLevel(parents, zeros, ones, evidence),
        node_indices,
        weight,
        (ones + 0.5) / (zeros + ones + 1),
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
