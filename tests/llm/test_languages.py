import math
import random
from collections import Counter

import pytest
import regex

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries
from hangarcast.llm.corpus import read_table
from hangarcast.llm.languages import fit_language_model, identify_languages
from tests.llm.samples import (
    SYLLABLES,
    clashes_survived,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def count_ngrams(text):
    normalized = " " + "".join(
        f"{word} " for word in regex.findall(r"\p{L}+", (text or "").lower())
    )
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(generate_text(rng, 80, lang), lang) for lang in list(SYLLABLES) * 10]
    edge_case_rows = [(None, "en"), ("", "de"), ("no language", None), rows[0]]
    return fit_language_model(
        with_colliding_columns(
            create_literal_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def test_posteriors_match_naive_bayes(spark):
    rows = [("The other thing", "en"), ("an ether", "en"), ("Eine Tür, ein Tor!", "de")]
    texts = ["the", "tor 42 TOR", "e", "Über-ding"]
    model = fit_language_model(
        create_literal_df(spark, rows, LABELLED_SCHEMA), 3, hash_bits=22
    )
    for row in identify_languages(create_documents_df(spark, texts), model).collect():
        joint_scores = {}
        for lang in ("de", "en"):
            counts_per_doc = [
                count_ngrams(text) for text, label in rows if label == lang
            ]
            counts = sum(counts_per_doc, Counter())
            log_likelihood = sum(
                count * math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**22))
                for ngram, count in count_ngrams(row.text).items()
            )
            joint_scores[lang] = len(counts_per_doc) * math.exp(log_likelihood / 3)
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
        )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(1)
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (3, 50, 100_000)]
    docs_df = create_documents_df(
        spark, [generate_text(rng, n_words, lang) for lang, n_words in cases]
    )
    predictions = (
        identify_languages(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 60_000, 'de')}"],
    )
    assert identify_languages(docs_df, model).first().lang_pred == "de"


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    docs_df = with_colliding_columns(
        create_documents_df(spark, [None, "", " ", "12 + 3", "\u0301\U0001f600"]),
        "SCORE",
    )
    rows = identify_languages(docs_df.union(docs_df), model).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 10
    assert all(map(clashes_survived, rows))


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        create_literal_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    row = identify_languages(create_documents_df(spark, ["same"]), model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    docs_df = create_literal_df(
        spark, [("a", "x"), ("b", "y"), ("c", "z")], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(docs_df, hash_bits=24)


def test_language_predictions_held_out_accuracy(spark, medium_corpus):
    predictions_df = queries.language_predictions(spark, medium_corpus).filter(
        "held_out"
    )
    rows = predictions_df.join(
        read_table(spark, medium_corpus, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows) > 100
