"""Block-max WAND over one shard of an inverted index (Ding and Suel, 2011), within one task.

Each query tracks a threshold, the k-th best score so far. Its short posting lists are treated as
essential and scanned in full; its long lists are non-essential and only probed. A document is a
pivot if its essential score plus the upper bound of the non-essential lists reaches the threshold.
Each pivot is checked against its block maxima before the non-essential lists are probed. Every hit
can raise the threshold and prune later pivots. If too many pivots pass, the non-essential set is
reduced to lists whose maxima sum to less than the threshold.

A query may be a whole document with thousands of terms, so pivots are evaluated in vectorized
batches and the essential lists are merged up front (Fontoura et al., 2011). Queries share most of
their long lists, so a single matrix product sums the block maxima for a whole group of queries.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from hangarcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)

# Target postings per block, in average-sized documents. A long document gets its own block.
BLOCK_DOCS = 2

# The pivot search first narrows its range using superblocks of this many blocks.
BLOCKS_PER_SUPERBLOCK = 64
PIVOT_BATCH_SIZE = 48

# Lists containing at least 1 in N documents get block maxima and random access by document.
LONG_LIST_SPACING = 32

# If more than 1 in N documents is a pivot, scanning lists is cheaper than probing per pivot.
PIVOT_SPACING = 16

# Lists are padded to whole pages of this size, as pages copy far faster than single postings.
PAGE_POSTINGS = 16

# Per-group limits on queries, terms and matrix cells, excluding the group's last query.
MAX_GROUP_QUERIES = 256
MAX_GROUP_TERMS = 1 << 17
MAX_GROUP_CELLS = 1 << 22

N_QUERY_CLUSTERS = 8
KMEANS_ITERATIONS = 5

# Scores are quantized to this step so that sums are exact in any order and identical texts tie.
QUANTIZATION_STEP = 2.0**-32


class PostingLists:
    """Inverted index mapping each term to its sorted document indices and their scores."""

    def __init__(
        self,
        lengths: np.ndarray,
        documents: np.ndarray,
        scores: np.ndarray,
        doc_ids: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._blocks = _blocks(documents, len(doc_ids))
        self.n_evaluated = 0

        # The first page stays empty: position 0 is the sentinel for a document absent from a list.
        self._n_pages = -(-lengths // PAGE_POSTINGS)
        self._first_pages = lengths_to_offsets(self._n_pages) + 1
        starts = self._first_pages[:-1] * PAGE_POSTINGS
        positions = concat_ranges(starts, lengths)
        shape = (self._first_pages[-1], PAGE_POSTINGS)
        self._documents = np.zeros(shape, np.min_scalar_type(len(doc_ids)))
        self._scores = np.zeros(shape)
        self._documents.ravel()[positions] = documents
        self._scores.ravel()[positions] = (
            np.maximum(np.rint(scores / QUANTIZATION_STEP), 1) * QUANTIZATION_STEP
        )

        self._long_terms = long_terms = np.flatnonzero(
            lengths * LONG_LIST_SPACING >= len(doc_ids)
        )
        self._long_row = np.full(len(lengths), -1, np.int32)
        self._long_row[long_terms] = np.arange(len(long_terms))
        positions = concat_ranges(starts[long_terms], lengths[long_terms])
        rows = lengths_to_row_indices(lengths[long_terms])
        doc_indices = self._documents.take(positions)
        self._long_places = np.zeros((len(doc_ids), len(long_terms)), np.int32)
        self._long_places[doc_indices, rows] = positions

        n_blocks = self._blocks[-1] + 1
        maxima = np.zeros(len(long_terms) * n_blocks, np.float32)
        # Inflate by more than the worst-case float32 summation error so sums remain upper bounds.
        upper_bounds = self._scores.take(positions) * (
            1 + (len(long_terms) + 2) * 2.0**-23
        )
        np.maximum.at(
            maxima,
            rows * n_blocks + self._blocks[doc_indices],
            upper_bounds.astype(np.float32),
        )
        self._block_maxima = maxima.reshape(-1, n_blocks)
        self._list_maxima = self._block_maxima.max(axis=1)
        self._stretch_blocks = np.arange(0, n_blocks, BLOCKS_PER_SUPERBLOCK)
        self._stretch_docs = np.searchsorted(
            self._blocks, [*self._stretch_blocks, n_blocks]
        )

    def search(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` matches scoring at least ``threshold``."""
        for _, hits, scores in self.search_all(
            terms, lengths_to_offsets([len(terms)]), k, [threshold]
        ):
            return hits, scores
        return self._doc_ids[:0], np.empty(0)

    def search_all(
        self, terms: np.ndarray, offsets: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the query index, document ids and scores for each query that has hits.

        ``offsets`` marks where each query's terms start. For speed, keep similar queries adjacent.
        """
        max_queries = min(
            MAX_GROUP_QUERIES, MAX_GROUP_CELLS / max(self._block_maxima.shape)
        )
        cumulative_costs = lengths_to_offsets(
            np.maximum(np.diff(offsets), int(MAX_GROUP_TERMS / max_queries))
        )
        group_starts = np.unique(
            cumulative_costs[:-1] // MAX_GROUP_TERMS, return_index=True
        )[1]
        for start, end in pairwise([*group_starts.tolist(), len(offsets) - 1]):
            group = (
                terms[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            for query_index, query_state in enumerate(self._opened(*group), start):
                hits, scores = self._best(*query_state, k, thresholds[query_index])
                if len(hits):
                    yield query_index, hits, scores

    def _opened(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's essential scores, long lists and those lists' block upper bounds."""
        rows = self._long_row[terms]
        is_long = rows >= 0
        rows = rows[is_long]
        short_terms = terms[~is_long]
        row_offsets = lengths_to_offsets(is_long)[offsets]

        is_used = np.bincount(rows, minlength=len(self._long_terms)) > 0
        query_matrix = np.zeros((len(offsets) - 1, is_used.sum()), np.float32)
        query_matrix[
            lengths_to_row_indices(np.diff(row_offsets)),
            lengths_to_offsets(is_used)[rows],
        ] = 1
        bounds_by_query = query_matrix @ self._block_maxima[is_used]

        pages = self._pages(short_terms)
        page_offsets = lengths_to_offsets(self._n_pages[short_terms])[
            offsets - row_offsets
        ]
        spans = pairwise(page_offsets.tolist()), pairwise(row_offsets.tolist())
        for page_span, row_span, block_bounds in zip(
            *spans, bounds_by_query, strict=True
        ):
            yield self._merged(pages[slice(*page_span)]), rows[
                slice(*row_span)
            ], block_bounds

    def _best(
        self,
        essential_scores: np.ndarray,
        nonessential_rows: np.ndarray,
        block_bounds: np.ndarray,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        if not threshold and len(essential_scores) >= k:
            seed_docs = np.argpartition(essential_scores, -k)[-k:]
            threshold = (
                essential_scores[seed_docs]
                + self._scores_at(nonessential_rows, seed_docs)
            ).min()
        threshold = max(float(threshold), QUANTIZATION_STEP)

        pivots, bounds = self._pivots(essential_scores, block_bounds, threshold)
        if len(pivots) > max(PIVOT_BATCH_SIZE, len(essential_scores) / PIVOT_SPACING):
            rows = nonessential_rows[np.argsort(self._list_maxima[nonessential_rows])]
            n_nonessential = np.searchsorted(
                np.cumsum(self._list_maxima[rows]), threshold
            )
            nonessential_rows = rows[:n_nonessential]
            essential_scores = essential_scores + self._merged(
                self._pages(self._long_terms[rows[n_nonessential:]])
            )
            block_bounds = self._block_maxima[nonessential_rows].sum(axis=0)
            pivots, bounds = self._pivots(essential_scores, block_bounds, threshold)

        hits = pivots[:0]
        scores = bounds[:0]
        batch_size = PIVOT_BATCH_SIZE
        while len(pivots):
            batch = pivots[:batch_size]
            exact_scores = essential_scores[batch] + self._scores_at(
                nonessential_rows, batch
            )
            if (is_hit := exact_scores >= threshold).any():
                hits = np.concatenate([hits, self._doc_ids[batch[is_hit]]])
                scores = np.concatenate([scores, exact_scores[is_hit]])
                top_k = np.lexsort([hits, -scores])[:k]
                hits, scores = hits[top_k], scores[top_k]
                if len(hits) == k:
                    threshold = scores[-1]
            is_candidate = bounds[batch_size:] >= threshold
            pivots = pivots[batch_size:][is_candidate]
            bounds = bounds[batch_size:][is_candidate]
            batch_size = 2 * batch_size
        return hits, scores

    def _pivots(
        self, essential_scores: np.ndarray, block_bounds: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivots that pass the block-max check and their score upper bounds."""
        superblock_bounds = np.maximum.reduceat(
            essential_scores, self._stretch_docs[:-1]
        )
        superblock_bounds = superblock_bounds + np.maximum.reduceat(
            block_bounds, self._stretch_blocks
        )
        (superblocks,) = (superblock_bounds >= threshold).nonzero()
        if not len(superblocks):
            return superblocks, np.empty(0)
        start = self._stretch_docs[superblocks[0]]
        stop = self._stretch_docs[superblocks[-1] + 1]
        bounds = essential_scores[start:stop] + block_bounds[self._blocks[start:stop]]
        (pivots,) = (bounds >= threshold).nonzero()
        return start + pivots, bounds[pivots]

    def _pages(self, terms: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_pages[terms], self._n_pages[terms])

    def _merged(self, pages: np.ndarray) -> np.ndarray:
        documents = self._documents.take(pages, axis=0)
        scores = self._scores.take(pages, axis=0)
        return np.bincount(documents.ravel(), scores.ravel(), len(self._doc_ids))

    def _scores_at(self, rows: np.ndarray, documents: np.ndarray) -> np.ndarray:
        self.n_evaluated += len(documents)
        flat_indices = documents[:, None] * len(self._long_terms) + rows
        return self._scores.take(self._long_places.take(flat_indices)).sum(axis=1)


def order_queries_by_cluster(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a query order that groups queries sharing the same frequent terms.

    Clusters come from a few k-means iterations. The order affects only speed, not results.
    """
    is_frequent = np.bincount(terms) * LONG_LIST_SPACING >= len(lengths)
    keep_mask = is_frequent[terms]
    terms = lengths_to_offsets(is_frequent)[terms[keep_mask]]
    lengths = row_sums(keep_mask, lengths)
    clusters = np.arange(len(lengths)) % N_QUERY_CLUSTERS
    for _ in range(KMEANS_ITERATIONS):
        term_clusters = np.repeat(clusters, lengths)
        max_similarity = np.zeros(len(lengths))
        for cluster in range(N_QUERY_CLUSTERS):
            centroid = np.bincount(
                terms[term_clusters == cluster], minlength=is_frequent.sum()
            )
            similarity = row_sums(centroid[terms], lengths) / max(
                np.linalg.norm(centroid), 1
            )
            clusters[similarity > max_similarity] = cluster
            max_similarity = np.maximum(max_similarity, similarity)
    return np.lexsort([lengths, clusters])


def _blocks(documents: np.ndarray, n_docs: int) -> np.ndarray:
    """Assign each document a block, balancing posting counts so the bounds are equally tight."""
    sizes = np.bincount(documents, minlength=n_docs) + 1
    return np.unique(
        lengths_to_offsets(sizes)[:-1] // (BLOCK_DOCS * sizes.mean()),
        return_inverse=True,
    )[1]
