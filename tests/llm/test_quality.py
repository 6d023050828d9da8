import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.llm.corpus import read_table
from hangarcast.llm.quality import CoTrainingConfig, fit_quality_model, score_quality
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    TOXIC_WORDS,
    clashes_survived,
    add_toxic_words,
    generate_low_quality_text,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def create_documents_table(spark, texts):
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus that is 20% low quality and 20% toxic, with some edge-case labels."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 120)) for _ in range(900)]
    texts[0::5] = [generate_low_quality_text(rng) for _ in texts[0::5]]
    texts[1::5] = [add_toxic_words(rng, text) for text in texts[1::5]]
    labels = [
        (doc_id, int(doc_id % 5 != 0), int(doc_id % 5 == 1)) for doc_id in range(400)
    ]
    labels += [
        labels[0],
        (2, 0, 1),
        (2, 1, 0),
        (500, None, 0),
        (501, None, None),
        (10**6, 0, 0),
    ]
    docs = create_documents_table(spark, [*texts, None, ""])
    edge_case_docs = create_literal_df(
        spark, [(None,) * 5, (3, texts[3], None, None, None)], DOCUMENT_SCHEMA
    )
    return fit_quality_model(
        with_colliding_columns(
            docs.union(edge_case_docs), "quality", "content", "kept_back"
        ),
        create_literal_df(spark, [*labels, (900, 1, 0), (None, 1, 0)], LABEL_SCHEMA),
    )


def test_keeps_clean_texts_and_rejects_low_quality_or_toxic_texts(spark, model):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(20, 120)) for _ in range(40)]
    bad_texts = [generate_low_quality_text(rng) for _ in range(20)] + [
        add_toxic_words(rng, text) for text in clean_texts[:20]
    ]
    rows = score_quality(
        create_documents_table(spark, clean_texts + bad_texts), model
    ).collect()
    assert [row.keep for row in rows] == [True] * 40 + [False] * 40
    assert min(model.verdicts["quality"].n_pseudo_labels) > 100


@pytest.mark.parametrize("form", ["{}!", "**{}**", "«{}»"])
def test_detects_toxic_words_with_adjacent_punctuation(spark, model, form):
    text = " ".join(
        [generate_text(random.Random(5), 400), *map(form.format, TOXIC_WORDS[:2])]
    )
    assert (
        score_quality(create_documents_table(spark, [text]), model).first().toxic_score
        > 0.5
    )


def test_scoring_does_not_truncate_long_texts(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 300_000)
    clean, toxic = score_quality(
        create_documents_table(spark, [text, add_toxic_words(rng, text)]), model
    ).collect()
    assert clean.toxic_score < 0.5 < toxic.toxic_score


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    text = generate_text(random.Random(3), 80)
    rows = [(None, text, None, None, None)] * 2
    rows += [(1, blank, "", "", -1) for blank in (None, "", " ")]
    docs = with_colliding_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "keep", "toxic_score"
    )
    scored = score_quality(docs, model).collect()
    assert [row.keep for row in scored] == [True, True, False, False, False]
    assert all(0 <= row.quality_score <= 1 and clashes_survived(row) for row in scored)
    assert score_quality(create_documents_table(spark, []), model).collect() == []


def test_page_view_learns_unlabelled_sources_from_content_view_pseudo_labels(spark):
    rng = random.Random(4)

    def make_document(doc_id, source, is_spam):
        text = f"{generate_text(rng, 40)} {'buy cheap now' if is_spam else 'see these too'}"
        return doc_id, text, "en", source, len(text)

    labelled = [make_document(n, ["wiki", "mill"][n % 2], n % 2) for n in range(200)]
    unlabelled = [
        make_document(n, ["blog", "farm"][n % 2], n % 2) for n in range(200, 800)
    ]
    docs = create_literal_df(spark, labelled + unlabelled, DOCUMENT_SCHEMA)
    labels = create_literal_df(
        spark, [(n, 1 - n % 2, None) for n in range(200)], LABEL_SCHEMA
    )
    text = generate_text(rng, 43)
    neutral_rows = [(0, text, "en", source, len(text)) for source in ("blog", "farm")]

    def fit_and_score(n_exchanges):
        config = CoTrainingConfig(
            {"quality": 1}, 150, n_exchanges=n_exchanges, confidence=0.9
        )
        model = fit_quality_model(docs, labels, config)
        scored = score_quality(
            create_literal_df(spark, neutral_rows, DOCUMENT_SCHEMA), model
        )
        return [row.quality_score for row in scored.collect()]

    blog_score, farm_score = fit_and_score(n_exchanges=0)
    assert blog_score == farm_score
    blog_score, farm_score = fit_and_score(n_exchanges=2)
    assert blog_score > 0.8 > 0.2 > farm_score


@pytest.mark.parametrize("texts", [[], ["some words", "more words"]])
def test_keeps_all_non_empty_texts_when_trained_without_labels(spark, texts):
    docs = create_documents_table(spark, texts)
    scored = score_quality(
        docs, fit_quality_model(docs, create_literal_df(spark, [], LABEL_SCHEMA))
    )
    assert [(row.quality_score, row.keep) for row in scored.collect()] == [
        (0.5, True)
    ] * len(texts)


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_quality_model(docs, labels.where(~is_held_out))
    scored = score_quality(
        docs.join(labels.where(is_held_out), "doc_id"), model
    ).toPandas()
    assert np.mean((scored.quality_score >= 0.5) == scored.quality) > 0.99
    assert np.mean((scored.toxic_score >= 0.5) == scored.toxic) > 0.97
    assert np.mean((scored.quality_score - scored.quality) ** 2) < 0.01
    assert scored.toxic_score.mean() == pytest.approx(scored.toxic.mean(), abs=0.02)
    assert scored.keep[(scored.quality == 1) & (scored.toxic == 0)].mean() > 0.99
