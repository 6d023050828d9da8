import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries, sharding
from hangarcast.llm.corpus import read_table
from hangarcast.llm.sharding import communication_matrix, shuffle_into_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    clashes_survived,
    create_documents_df,
    with_colliding_columns,
)
from tests.support import get_physical_plan


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(n_shards))
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def collect_count_matrix(spark, block_sizes, target_sizes):
    rows = communication_matrix(spark, block_sizes, target_sizes, seed=1).collect()
    return np.array([counts for _, counts in sorted(rows)])


def test_matrix_marginals_are_exact_for_billions_of_rows(spark):
    block_sizes = [4 * 10**9, 0, 1, 2 * 10**9, 7]
    target_sizes = [3 * 10**9, 0, 3 * 10**9 + 8]
    matrix = collect_count_matrix(spark, block_sizes, target_sizes)
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        block_sizes,
        target_sizes,
    )
    assert matrix.min() == 0
    assert 0 < abs(matrix[0, 0] - 2 * 10**9) < 100_000


def test_matrix_counts_follow_hypergeometric_distribution(spark):
    counts = collect_count_matrix(spark, [8] * 2000, [4000, 12_000])[:, 0]
    pmf = [
        math.comb(4000, k) * math.comb(12_000, 8 - k) / math.comb(16_000, 8)
        for k in range(6)
    ]
    expected = 2000 * np.array([*pmf, 1 - sum(pmf)])
    observed = np.bincount(np.minimum(counts, 6))
    assert ((observed - expected) ** 2 / expected).sum() < 20


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    docs = spark.range(20_003).toDF("doc_id")

    def collect_assignments(df, seed):
        return sorted(shuffle_into_shards(df, 4, seed=seed).collect())

    rows = collect_assignments(docs, seed=0)
    assert_shards_balanced_and_contiguous(rows, 4)
    assert (
        rows
        == collect_assignments(docs.repartition(5), seed=0)
        != collect_assignments(docs, seed=1)
    )

    ids, shards, slots = np.array(rows).T
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.03
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(0.25, abs=0.015)
    assert np.mean(np.diff(ids[np.lexsort([slots, shards])]) > 0) == pytest.approx(
        0.5, abs=0.01
    )


def test_assigns_unique_slots_to_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        *[(None, None), (3, "one")] * 30,
    ]
    docs = with_colliding_columns(
        create_literal_df(spark, rows, "doc_id long, text string"), "Shard", "position"
    )
    sharded_rows = shuffle_into_shards(
        docs.withColumn("tags", F.expr("map(1, 2)")), 7
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(map(clashes_survived, sharded_rows))


@pytest.mark.parametrize("hot_key", ["NULL", "7"])
def test_hot_key_does_not_skew_blocks(spark, monkeypatch, hot_key):
    recorded_sizes = []

    def spy_communication_matrix(spark, block_sizes, *args):
        recorded_sizes.extend(block_sizes)
        return communication_matrix(spark, block_sizes, *args)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    docs = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) doc_id", "hex(id) text"
    )
    sharded_rows = shuffle_into_shards(docs, 5).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 5)
    assert len({row.text for row in sharded_rows}) == 30_000
    assert max(recorded_sizes) < 1.2 * np.mean(recorded_sizes)


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 3), (2, 24), (5, 1)])
def test_handles_few_rows_or_shards(spark, n_rows, n_shards):
    sharded_rows = shuffle_into_shards(
        create_documents_df(spark, ["text"] * n_rows), n_shards
    ).collect()
    assert len(sharded_rows) == n_rows
    assert_shards_balanced_and_contiguous(sharded_rows, n_shards)


def test_shard_assignment_job_covers_all_documents_without_python_udfs_or_global_sort(
    spark, small_corpus
):
    result = queries.shard_assignment(spark, small_corpus)
    assert not re.search(
        "Python|Arrow|RDD|rangepartitioning", get_physical_plan(result)
    )
    rows = result.collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc.doc_id: (len(doc.text.encode()) + 8, zlib.crc32(doc.text.encode()))
        for doc in read_table(spark, small_corpus, "documents").collect()
    }
