"""Jaccard similarity join of a bounded number of sets, using a prefix tree within one task.

Sets are sorted token arrays. Sets with a common prefix share a path in the tree, so a probe's
overlap with that prefix is computed only once. All probes traverse the tree together, and a probe
is pruned from a subtree as soon as the remaining tokens on either side cannot reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hangarcast.llm.arrays import lengths_to_offsets, lengths_to_row_indices


class Node(NamedTuple):
    """A tree node: its incoming edge tokens, depth, sets in its subtree, and sets ending at it."""

    edge: np.ndarray
    depth: int
    below: np.ndarray
    ending: np.ndarray
    children: list["Node"]


def build_tree(sets: list[np.ndarray], members: np.ndarray) -> Node:
    """Build a compressed prefix tree of the member sets, with one edge per non-branching path."""
    members = np.array(
        sorted(members, key=lambda member: sets[member].astype(">u4").tobytes())
    )
    lengths = np.array([len(sets[member]) for member in members])
    prefix_lengths = np.array(
        [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(members)], int
    )
    roots: list[Node] = []
    stack = [(0, len(members), 0, roots)]
    while stack:
        start, stop, parent_depth, siblings = stack.pop()
        depth = prefix_lengths[start : stop - 1].min(initial=lengths[start])
        child_start = start + np.count_nonzero(lengths[start:stop] == depth)
        edge = sets[members[start]][parent_depth:depth]
        siblings.append(
            Node(edge, depth, members[start:stop], members[start:child_start], [])
        )
        splits = (
            child_start
            + 1
            + np.flatnonzero(prefix_lengths[child_start : stop - 1] == depth)
        )
        for child_range in (
            pairwise([child_start, *splits, stop]) if child_start < stop else ()
        ):
            stack.append((*child_range, depth, siblings[-1].children))
    return roots[0]


def similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    in_tree: np.ndarray,
    owned_tokens: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield sets in the tree with their matching probes, emitting each pair once.

    ``tokens`` and ``lengths`` hold the flattened sets. ``sizes`` also counts tokens omitted because
    they are unique to one set. The sets marked ``in_tree`` are joined with the others, or
    self-joined if there are no others. A pair is emitted only if its first common token is in
    ``owned_tokens``.
    """
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    probes = _ProbeBitsets(tokens, lengths, len(vocabulary))
    is_owned = np.isin(vocabulary, owned_tokens)
    root = build_tree(
        np.split(tokens, lengths_to_offsets(lengths)[1:-1]), np.flatnonzero(in_tree)
    )

    # In a self-join, each set probes only the sets that precede it in tree order.
    rank = np.full(len(sizes), len(sizes))
    rank[root.below] = np.arange(len(root.below))
    active = root.below if in_tree.all() else np.flatnonzero(~in_tree)
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator

    stack = [(root, active, np.zeros(len(active), np.int64))]
    while stack:
        node, active, overlaps = stack.pop()
        is_candidate = rank[active] > rank[node.below[0]]
        active, overlaps = active[is_candidate], overlaps[is_candidate]
        if len(active) and len(node.edge):
            edge_overlaps, first_common = probes.overlaps(active, node.edge)
            may_own_pair = (
                (overlaps > 0) | (edge_overlaps == 0) | is_owned[first_common]
            )
            overlaps = overlaps + edge_overlaps
            remaining = np.minimum(
                probes.tokens_after(active, node.edge[-1]),
                lengths[node.below].max() - node.depth,
            )
            required = overlap_num * (sizes[active] + sizes[node.below].min())
            is_candidate = may_own_pair & (
                overlap_denom * (overlaps + remaining) >= required
            )
            active, overlaps = active[is_candidate], overlaps[is_candidate]
        if len(active):
            for member in node.ending:
                yield member, active[
                    (
                        overlap_denom * overlaps
                        >= overlap_num * (sizes[active] + sizes[member])
                    )
                    & (rank[active] > rank[member])
                ]
            stack.extend((child, active, overlaps) for child in node.children)


class _ProbeBitsets:
    """Sets stored as bitsets, with one bit per token in the task's vocabulary."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, n_tokens: int) -> None:
        row_indices = lengths_to_row_indices(lengths)
        self._words = np.zeros((len(lengths), n_tokens // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._words, (row_indices, tokens >> 6), _token_bitmask(tokens)
        )
        self._entries = row_indices << 32 | tokens
        self._ends = lengths_to_offsets(lengths)[1:]

    def overlaps(
        self, probes: np.ndarray, edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap count with ``edge`` and first common token (0 if none)."""
        starts = np.flatnonzero(np.append(True, edge[1:] >> 6 != edge[:-1] >> 6))
        columns = edge[starts] >> 6
        common = self._words[probes[:, None], columns] & np.bitwise_or.reduceat(
            _token_bitmask(edge), starts
        )
        counts = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        first_idx = (common != 0).argmax(axis=1)
        word = common[np.arange(len(probes)), first_idx]
        return counts, (
            columns[first_idx] * 64 + np.bitwise_count(~word & word - 1)
        ) * (counts > 0)

    def tokens_after(self, probes: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens in each probe that sort after ``token``."""
        return self._ends[probes] - np.searchsorted(
            self._entries, probes << 32 | token, "right"
        )


def _token_bitmask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.append(left[:length] != right[:length], True).argmax()
