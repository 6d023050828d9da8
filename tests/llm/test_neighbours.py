import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries
from hangarcast.llm.corpus import read_table
from hangarcast.llm.neighbours import build_code_index, nearest_by_codes
from tests.llm.samples import with_colliding_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def scores_by_pair(hits):
    return {(query_id, vec_id): score for query_id, _, vec_id, score in hits}


def collect_nearest_neighbours(
    embeddings, k, query_filter=None, block_values=1000, **options
):
    index = build_code_index(embeddings, block_values=block_values)
    query_filter = (
        embeddings if query_filter is None else embeddings.filter(query_filter)
    )
    return sorted(
        nearest_by_codes(
            index, query_filter, k, block_values=block_values, **options
        ).collect()
    )


def test_nearest_embeddings_job_recall_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    expected = scores_by_pair(
        brute_force_neighbours(vectors, range(0, len(vectors), 50), 5)
    )
    actual = scores_by_pair(queries.nearest_embeddings(spark, data_dir).collect())
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.97 * len(expected)
    for pair in actual.keys() & expected.keys():
        assert actual[pair] == pytest.approx(expected[pair], abs=1e-14)


def test_search_is_exact_across_blocks_with_wide_margin(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 20)) + 1
    vectors[400:] = vectors[0]
    embeddings = create_literal_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    actual = collect_nearest_neighbours(
        embeddings, 4, F.col("vec_id") % 5 == 0, margin=6
    )
    assert np.allclose(
        actual,
        list(brute_force_neighbours(vectors, range(0, 600, 5), 4)),
        rtol=0,
        atol=1e-14,
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors, 100), (None, [1.0, 0.0])]
    rows += [(1, [1.0, 0.0]), (2, [1e300, 0.0]), (3, [0.0, 1e-300]), (3, [0.0, 1e-300])]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0, 0.0]), (6, [1.0])]
    embeddings = with_colliding_columns(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA), "id", "vector", "dimensions"
    )
    assert collect_nearest_neighbours(embeddings, 5) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (4, 1, 5, -1.0),
        (5, 1, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        collect_nearest_neighbours(create_literal_df(spark, [], EMBEDDING_SCHEMA), 5)
        == []
    )


def test_hot_key_does_not_skew_blocks_and_is_ranked_once(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 8))
    ids = [i if i % 3 else 0 for i in range(900)]
    rows = zip(ids, vectors.tolist(), strict=True)
    embeddings = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    index = build_code_index(embeddings, block_values=800)
    assert max(len(block.ids) for block in index.collect()) < 150

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = nearest_by_codes(
        index, embeddings.filter("vec_id IN (1, 2)"), 5, margin=10
    ).collect()
    for query_id in (1, 2):
        ranking = dict.fromkeys(
            ids[i] for i in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:]
        )
        assert [hit.vec_id for hit in sorted(hits) if hit.query_id == query_id] == list(
            ranking
        )[:5]
