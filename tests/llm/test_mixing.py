import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm import corpus, mixing, queries
from hangarcast.llm.mixing import (
    MixtureLevel,
    allocate_leaf_budgets,
    sample_mixture,
    word_token_count,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    clashes_survived,
    create_documents_df,
    with_colliding_columns,
    words_in,
)
from tests.support import get_physical_plan

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def collect_budgets(spark, available_tokens, levels, budget, max_epochs=1):
    rows = [(path.split("/"), n_tokens) for path, n_tokens in available_tokens.items()]
    supply_df = create_literal_df(spark, rows, "path array<string>, supply long")
    allocations = allocate_leaf_budgets(supply_df, levels, budget, max_epochs).collect()
    return {"/".join(row.path): row.budget for row in allocations}


def test_shortfall_is_redistributed_to_siblings_before_higher_levels(spark):
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("lang"),
        MixtureLevel("source", {"b": 3}),
    ]
    available_tokens = {
        "web/en/a": 10,
        "web/en/b": 999,
        "web/en/c": 999,
        "web/de/a": 999,
        "books/en/a": 999,
    }
    assert collect_budgets(spark, available_tokens, levels, 1000) == {
        "web/en/a": 10,
        "web/en/b": 180,
        "web/en/c": 60,
        "web/de/a": 250,
        "books/en/a": 500,
    }
    available_tokens |= {"web/en/b": 20, "web/en/c": 30}
    assert collect_budgets(
        spark, available_tokens, levels, 1000
    ) == available_tokens | {"web/de/a": 440, "books/en/a": 500}
    available_tokens |= {"web/de/a": 40}
    assert collect_budgets(
        spark, available_tokens, levels, 1000
    ) == available_tokens | {"books/en/a": 900}


def test_budgets_are_integers_and_respect_exclusions_and_max_epochs(spark):
    levels = [
        MixtureLevel("lang", {"xx": 0}),
        MixtureLevel("source", {"b": 5, ("en", "b"): 1, "spam": 0}),
    ]
    available_tokens = dict.fromkeys(["en/a", "en/b", "en/c", "de/spam", "xx/a"], 20)
    assert collect_budgets(spark, available_tokens, levels, 100, 2.5) == {
        "en/a": 34,
        "en/b": 33,
        "en/c": 33,
    }
    assert collect_budgets(spark, available_tokens, levels, 999, 2.5) == {
        "en/a": 50,
        "en/b": 50,
        "en/c": 50,
    }


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_leaf_samples_full_epochs_then_partial_epoch(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(mixing, "MAX_BROADCAST_LEAVES", 1)
        monkeypatch.setattr(mixing, "DOCS_PER_SALT", 100)
    rng = random.Random(0)
    rows = [
        (doc_id, "rare" if doc_id % 20 == 0 else "hot", rng.randint(1, 99))
        for doc_id in range(2000)
    ]
    docs_df = create_literal_df(spark, rows, DOC_SIZE_SCHEMA)
    sampled_df = sample_mixture(
        docs_df.repartition(5),
        [MixtureLevel("source")],
        F.col("n"),
        budget=24_000,
        seed=7,
    )
    assert not re.search("Python|Arrow|RDD", get_physical_plan(sampled_df))

    expected = []
    for source in ("hot", "rare"):
        remaining_budget, epoch = 12_000, 0
        while remaining_budget > 0:
            sort_key = F.xxhash64(
                F.lit(7), F.lit(epoch).cast("long"), F.xxhash64("doc_id")
            )
            for doc in (
                docs_df.where(F.col("source") == source).orderBy(sort_key).collect()
            ):
                expected += [(*doc, epoch)] * (2 * remaining_budget > doc.n)
                remaining_budget -= doc.n
            epoch += 1
    assert sorted(sampled_df.collect()) == sorted(expected)
    assert {epoch for *_, epoch in expected} == {0, 1, 2}


def test_handles_nulls_duplicates_and_invalid_token_counts(spark):
    valid_rows = [
        (1, None, 5),
        (None, "a", 5),
        (None, "a", 6),
        (2, "a", 10**12),
        *[(3, "b", 5)] * 2,
    ]
    rows = valid_rows + [(4, "a", None), (5, "a", 0), (6, "c", -1)]
    docs_df = with_colliding_columns(
        create_literal_df(spark, rows, DOC_SIZE_SCHEMA), "Epoch", "path", "tokens", "id"
    )
    sampled_rows = sample_mixture(
        docs_df, [MixtureLevel("source")], F.col("n"), budget=10**13, max_epochs=2
    ).collect()
    assert Counter((*row[:3], row.epoch) for row in sampled_rows) == Counter(
        (*row, epoch) for row in valid_rows for epoch in (0, 1)
    )
    assert all(map(clashes_survived, sampled_rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            create_literal_df(spark, [], DOC_SIZE_SCHEMA),
            [MixtureLevel("source")],
            F.col("n"),
        ).collect()
        == []
    )


def test_word_token_count_includes_end_of_text_token(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    token_counts = (
        create_documents_df(spark, texts).select("doc_id", word_token_count()).collect()
    )
    assert sorted(token_counts) == [
        (doc_id, len(words_in(text)) + 1) for doc_id, text in enumerate(texts)
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", {"a": -1})


def test_source_mixture_matches_target_weights(spark, data_root):
    sampled_pdf = queries.source_mixture(spark, str(data_root / "sf0.1")).toPandas()
    for level, weights in (
        ("domain", corpus.DOMAIN_WEIGHTS),
        ("lang", corpus.LANGUAGE_WEIGHTS),
    ):
        token_shares = (
            sampled_pdf.groupby(level).n_tokens.sum() / sampled_pdf.n_tokens.sum()
        )
        assert token_shares.to_dict() == pytest.approx(weights, abs=0.005)
