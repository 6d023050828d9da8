import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries
from hangarcast.llm.cliques import find_cliques
from hangarcast.llm.components import connected_components
from hangarcast.llm.corpus import read_table
from hangarcast.llm.near_duplicates import drop_near_duplicates, jaccard_groups
from hangarcast.llm.prefix_tree import build_tree, similar_sets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    clashes_survived,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    with_colliding_columns,
    words_in,
)


def brute_force_near_duplicates(texts, n_words, threshold):
    shingle_sets = [
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words, 0) + 1)}
        - {()}
        for words in map(words_in, texts)
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [min_id if cid == max_id else cid for cid in component_ids]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids,
            n_links,
            strict=True,
        )
    )


def generate_edge_case_texts():
    """Return edge cases, near duplicates, an edit chain, boilerplate and a pair at the threshold."""
    rng = random.Random(0)
    original = generate_text(rng, 90)
    boilerplate = generate_text(rng, 40)
    chain = [generate_text(rng, 70)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    unique_words = [f"w{i}" for i in range(23)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 20,
        *(make_near_duplicate(rng, original, rng.randrange(4)) for _ in range(120)),
        *chain,
        *(f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(50)),
        *(" ".join(unique_words[:length]) for length in (23, 20, 16)),
        *(generate_text(rng, rng.randrange(30)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n_words", "threshold", "tile_sets"), [(4, 0.85, 16), (2, 0.5, 512)]
)
def test_jaccard_groups_match_brute_force(spark, n_words, threshold, tile_sets):
    texts = generate_edge_case_texts()
    docs = with_colliding_columns(
        create_documents_df(spark, texts), "fingerprint", "shingles", "component_id"
    )
    actual = jaccard_groups(docs, n_words, threshold, tile_sets).collect()
    assert sorted(actual) == brute_force_near_duplicates(texts, n_words, threshold)


def test_links_within_and_outside_cliques_match_brute_force(spark):
    """Use two related texts, each with light and heavy edits, excerpts and exact duplicates."""
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    texts = [
        make_near_duplicate(rng, original, rng.choice([1, 1, 1, 2, 3, 5]))
        for original in [base_text] * 160
        + [make_near_duplicate(rng, base_text, 3)] * 80
    ]
    texts += [
        " ".join(text.split()[rng.randrange(25) :]) for text in texts[::6]
    ] + texts[::9]
    rng.shuffle(texts)
    actual = jaccard_groups(
        create_documents_df(spark, texts), 4, 0.85, tile_sets=20
    ).collect()
    assert sorted(actual) == brute_force_near_duplicates(texts, 4, 0.85)


def test_clique_includes_sets_within_half_max_distance_of_core(spark):
    """At threshold 3/5, two 8-token sets must share 6 tokens, so each may miss one core token."""
    core = list(range(8))
    sets = [
        (1, 8, 2, core),
        (2, 8, 1, core[1:]),
        (3, 8, 5, core[:-1]),
        (4, 8, 1, core[1:-1]),
    ]
    sets += [(5, 10, 1, core), (6, 11, 1, core)]
    schema = "group long, set_id long, size long, copies long, tokens array<long>"
    members = create_literal_df(
        spark, [(group, *row) for group in (1, 2) for row in sets], schema
    )
    group_sizes = create_literal_df(spark, [(1, 6), (2, 6)], "group long, n_rows long")
    actual = find_cliques(members, group_sizes, Fraction(3, 5)).collect()
    assert sorted(actual) == [(1, 1, 7), (2, 1, 8), (3, 1, 4), (5, 1, 8)]


def test_links_templated_pages_without_all_pairs_comparison(spark):
    n_pages = 100_000
    template = generate_text(random.Random(4), 30)
    text = F.concat_ws(" ", F.lit(template), "id").alias("text")
    groups_df = jaccard_groups(
        spark.range(n_pages).select(F.col("id").alias("doc_id"), text)
    )
    assert groups_df.groupBy("component_id", "n_links").count().collect() == [
        (0, n_pages - 1, n_pages)
    ]


def test_near_duplicate_groups_job_matches_brute_force(spark, small_corpus):
    docs = read_table(spark, small_corpus, "documents").orderBy("doc_id").collect()
    actual = queries.near_duplicate_groups(spark, small_corpus).collect()
    assert sorted(actual) == brute_force_near_duplicates(
        [doc.text for doc in docs], 4, 0.85
    )


def test_deduplication_keeps_one_document_per_group(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 20_000)
    long_text = generate_text(rng, 60_000)
    expected = [
        (1, f"{prefix} {long_text}"),
        (3, f"{prefix} {generate_text(rng, 30_000)}"),
    ]
    expected += [(4, None), (5, ""), (6, "a b"), (None, "c")]
    duplicates = [
        (2, make_near_duplicate(rng, expected[0][1], 50)),
        (6, "a b"),
        (7, "A  B"),
        (4, None),
        (None, "c"),
    ]
    docs = with_colliding_columns(
        create_literal_df(spark, expected + duplicates, "doc_id long, text string"),
        "copy",
    )
    result = drop_near_duplicates(docs)
    rows = result.collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert result.columns == docs.columns and all(map(clashes_survived, rows))


def test_rows_sharing_an_id_are_deduplicated_independently(spark):
    expected = [
        (1, "a copy"),
        (2, "unique"),
        (2, "unique too"),
        (None, "no id"),
        (None, "nor this"),
    ]
    duplicates = [(2, "a copy"), (None, "a copy")]
    docs = create_literal_df(spark, expected + duplicates, "doc_id long, text string")
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_null_id_rows_are_linked_but_do_not_set_component_id(spark):
    rows = [(7, "a b c"), (None, "b c d"), (9, "c d e"), (None, "x"), (None, "X")]
    groups_df = jaccard_groups(
        create_literal_df(spark, rows, "doc_id long, text string"), 1, 0.5
    )
    expected = [(7, 3, 7, 1), (None, 3, 7, 2), (9, 3, 7, 1), *[(None, 1, None, 1)] * 2]
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_prefix_tree_merges_common_prefixes():
    sets = [np.array(tokens) for tokens in ([1, 2, 3], [1, 2], [1, 2, 5, 6], [1, 2, 3])]
    root = build_tree(sets, np.arange(4))
    assert (root.edge.tolist(), root.ending.tolist()) == ([1, 2], [1])
    branches = {tuple(child.edge): child.ending.tolist() for child in root.children}
    assert branches == {(3,): [0, 3], (5, 6): [2]}


@pytest.mark.parametrize("seed", range(20))
def test_similar_sets_returns_each_owned_pair_once(seed):
    rng = np.random.default_rng(seed)
    n_tokens = rng.choice([6, 150])
    sets = [
        np.union1d(np.flatnonzero(rng.random(n_tokens) < 0.8), [3]) for _ in range(40)
    ]
    lengths = np.array([len(tokens) for tokens in sets])
    sizes = lengths + rng.integers(0, 2, 40)
    owned_tokens = rng.choice(6, 3)
    in_tree = np.arange(40) < rng.choice([25, 40])
    threshold = Fraction(2, 3)
    actual = similar_sets(
        np.concatenate(sets), lengths, sizes, in_tree, owned_tokens, threshold
    )
    assert sorted(
        sorted([set_id, match_id])
        for set_id, match_ids in actual
        for match_id in match_ids
    ) == [
        [a, b]
        for a, b in combinations(range(40), 2)
        if in_tree.all() or in_tree[a] != in_tree[b]
        if (intersection := np.intersect1d(sets[a], sets[b]))[0] in owned_tokens
        if len(intersection) >= threshold * (sizes[a] + sizes[b] - len(intersection))
    ]


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 6000)),
        (500, 500),
    ]
    roots = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 6000), 9999], 1000
    )
    assert roots == expected
