import math
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries
from hangarcast.llm.arrays import lengths_to_offsets
from hangarcast.llm.block_max import QUANTIZATION_STEP, PostingLists
from hangarcast.llm.corpus import read_table
from hangarcast.llm.search import _split_into_waves, build_text_index, search
from hangarcast.sinks.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)


def count_terms(text):
    return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))


def brute_force_search(docs, query_rows, k):
    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log((len(doc_terms) + 1) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    mean_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)

    def compute_bm25(query_terms, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in query_terms.keys() & tf.keys()
        )

    for query_id, text in query_rows:
        query_terms = count_terms(text)
        top_k = sorted(
            (-round(compute_bm25(query_terms, tf), 10), doc_id)
            for doc_id, tf in doc_terms
        )[:k]
        for rank, (neg_score, doc_id) in enumerate(top_k, 1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def assert_same_hits(actual, expected):
    actual, expected = sorted(actual.collect()), sorted(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-8
    )


def test_search_across_shards_and_batches_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randrange(150), rng.choice(["en", "de", "ru"]))
        for _ in range(900)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 100,
        generate_text(rng, 100_000) + " needle",
    ]
    rows = [*enumerate(texts), (9, texts[9])]
    query_rows = [
        *rows[:900:9],
        *rows[900:910],
        (-1, "NEEDLE!"),
        (-2, "unheard-of"),
        rows[-2],
    ]
    docs = create_literal_df(
        spark, [*rows, (None, "no id")], "doc_id long, text string"
    )
    index = materialize(
        build_text_index(with_colliding_columns(docs, "terms"), shard_bytes=40_000),
        "index",
    )
    queries_df = create_literal_df(
        spark, [*query_rows, rows[0], (None, "th")], "query_id long, text string"
    )
    actual = search(
        index, with_colliding_columns(queries_df, "terms", "batch"), 7, batch_terms=5000
    )
    assert_same_hits(actual, brute_force_search(rows, query_rows, 7))


def test_search_job_matches_brute_force(spark, medium_corpus):
    rows = (
        read_table(spark, medium_corpus, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_search(
        rows, [row for row in rows if row.doc_id % 50 == 0], 10
    )
    assert_same_hits(queries.best_matching_documents(spark, medium_corpus), expected)


@pytest.mark.parametrize(
    ("texts", "questions"), [([], ["a"]), ([None, ""], ["a"]), (["a"], [])]
)
def test_empty_corpus_or_query_set_returns_no_hits(spark, texts, questions):
    queries_df = create_documents_df(spark, questions).withColumn(
        "query_id", F.col("doc_id")
    )
    assert (
        search(
            build_text_index(create_documents_df(spark, texts)), queries_df, 3
        ).collect()
        == []
    )


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = np.random.default_rng(1)
    term_probs = 0.9 / np.arange(1, 201)[:, None] ** 0.7
    has_term = rng.random((200, 5000)) < term_probs
    scores = has_term * np.rint(rng.uniform(1, 2, has_term.shape) / term_probs**0.5)
    terms, doc_indices = np.nonzero(scores)
    doc_ids = rng.permutation(5000)
    postings = PostingLists(
        np.bincount(terms), doc_indices, scores[terms, doc_indices], doc_ids
    )
    for size in (1, 2, 5, 20, 100) * 4:
        query_terms = rng.choice(200, size, replace=False)
        doc_scores = scores[query_terms].sum(axis=0)
        top_k = np.lexsort([doc_ids, -doc_scores])[:10]
        for threshold in (0, doc_scores[top_k[-1]]):
            hits, hit_scores = postings.search(query_terms, 10, threshold)
            assert hits.tolist() == doc_ids[top_k].tolist()
            assert hit_scores.tolist() == doc_scores[top_k].tolist()
    assert postings.n_evaluated < 0.1 * 40 * 5000


def test_long_queries_avoid_most_full_scans_of_frequent_term_postings(monkeypatch):
    rng = np.random.default_rng(2)
    n_words = np.sort(rng.lognormal(4.5, 1.2, 3000))[::-1]
    tf = rng.poisson(n_words / np.arange(1, 2001)[:, None] / 8)
    idf = np.log(3001 / ((tf > 0).sum(axis=1, keepdims=True) + 0.5))
    scores = np.ceil(1024 * idf * tf / (tf + 0.3 + 0.9 * n_words / n_words.mean()))
    terms, doc_indices = np.nonzero(scores)
    postings = PostingLists(
        np.bincount(terms), doc_indices, scores[terms, doc_indices], np.arange(3000)
    )
    terms_by_query = [
        np.flatnonzero(tf[:, doc_index]) for doc_index in range(0, 1500, 25)
    ]

    merged_counts, original_bincount = [], np.bincount

    def spy_bincount(indices, weights=None, minlength=0):
        merged_counts.append(0 if weights is None else np.count_nonzero(weights))
        return original_bincount(indices, weights, minlength)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    doc_scores = np.array(
        [scores[query_terms].sum(axis=0) for query_terms in terms_by_query]
    )
    top_k = np.argsort(-doc_scores, kind="stable")[:, :3]
    offsets = lengths_to_offsets(list(map(len, terms_by_query)))
    thresholds = np.sort(doc_scores)[:, -3]
    actual = list(
        postings.search_all(np.concatenate(terms_by_query), offsets, 3, thresholds)
    )
    assert [hits.tolist() for _, hits, _ in actual] == top_k.tolist()
    assert all(
        hit_scores.tolist() == doc_scores[query, hits].tolist()
        for query, hits, hit_scores in actual
    )
    assert sum(merged_counts) < 0.25 * sum(
        np.count_nonzero(scores[query_terms]) for query_terms in terms_by_query
    )
    assert postings.n_evaluated < 0.05 * doc_scores.size


def test_batch_search_preserves_ties_with_rounded_bounds():
    rng = np.random.default_rng(3)
    has_term = rng.random((300, 40)) < 0.9 / np.arange(1, 301)[:, None] ** 0.5
    scores = np.repeat(
        has_term * rng.integers(1, 2**36, has_term.shape) * QUANTIZATION_STEP, 8, axis=1
    )
    terms, doc_indices = np.nonzero(scores)
    doc_ids = rng.permutation(320)
    lengths = np.bincount(terms, minlength=300)
    postings = PostingLists(lengths, doc_indices, scores[terms, doc_indices], doc_ids)
    terms_by_query = [
        rng.choice(300, size, replace=False) for size in [0, 1, 7, 300] * 150
    ]
    doc_scores = np.array(
        [scores[query_terms].sum(axis=0) for query_terms in terms_by_query]
    )
    expected = {
        query: sorted(doc_ids[query_scores == query_scores.max()])[:5]
        for query, query_scores in enumerate(doc_scores)
        if query_scores.any()
    }
    offsets = lengths_to_offsets(list(map(len, terms_by_query)))
    for thresholds in (np.zeros(600), doc_scores.max(axis=1)):
        actual = postings.search_all(
            np.concatenate(terms_by_query), offsets, 5, thresholds
        )
        assert {query: hits.tolist() for query, hits, _ in actual} == expected


def test_unmatched_queries_return_no_hits(spark):
    queries_df = create_documents_df(spark, ["b", "c d"]).withColumn(
        "query_id", F.col("doc_id")
    )
    assert (
        search(
            build_text_index(create_documents_df(spark, ["a"])), queries_df, 3
        ).collect()
        == []
    )


def test_search_job_balances_first_wave_across_partitions(
    spark, medium_corpus, monkeypatch
):
    monkeypatch.setattr(
        queries, "build_text_index", partial(build_text_index, shard_bytes=20_000)
    )
    monkeypatch.setattr(queries, "search", lambda index, *_: index)
    index = queries.best_matching_documents(spark, medium_corpus)
    partition_ids = (
        _split_into_waves(index, index.count())[0]
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_ids).values()) <= 2
