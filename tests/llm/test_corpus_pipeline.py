import random
from collections import Counter

import pytest

import corpus_pipeline
from hangarcast.literals import create_literal_df
from hangarcast.sinks.scratch import materialize
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    clashes_survived,
    add_toxic_words,
    generate_low_quality_text,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"

CLEAN_DOC_IDS = [doc_id for doc_id in range(600) if doc_id % 5 > 1]
COPY, NEAR_COPY, NO_LANGUAGE, NO_TEXT, EMPTY = range(600, 605)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a corpus that is 20% low quality and 20% toxic."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        lang = "de" if doc_id % 7 == 0 else "en"
        text = generate_text(rng, rng.randint(60, 120), lang)
        text = [generate_low_quality_text(rng), add_toxic_words(rng, text), text][
            min(doc_id % 5, 2)
        ]
        rows.append(
            (doc_id, text, lang, "src1" if doc_id % 11 == 0 else "src0", len(text))
        )
    rows += [
        rows[2],
        (COPY, *rows[3][1:]),
        (NEAR_COPY, f"{rows[4][1]} more", "en", "src0", 500),
        (NO_LANGUAGE, generate_text(rng, 100, "de"), None, None, None),
        (NO_TEXT, None, "en", "src0", 0),
        (EMPTY, "", "en", "src0", 0),
    ]
    labels = [
        (doc_id, int(doc_id % 5 != 0), int(doc_id % 5 == 1)) for doc_id in range(400)
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_literal_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    docs_df = with_colliding_columns(docs_df, "keep", "score", "epoch", "token_ids")
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir), name)
    return results


def collect_doc_ids(docs_df):
    return sorted(row.doc_id for row in docs_df.collect())


def test_all_stages_except_last_preserve_columns(stages):
    for docs_df in list(stages.values())[:-1]:
        assert docs_df.dtypes == stages["input"].dtypes
        assert all(
            clashes_survived(row) and row.score == "score" for row in docs_df.collect()
        )


def test_removes_low_quality_toxic_and_empty_texts(stages):
    assert collect_doc_ids(stages["quality_classifier"]) == [
        2,
        *CLEAN_DOC_IDS,
        COPY,
        NEAR_COPY,
        NO_LANGUAGE,
    ]


def test_keeps_identified_languages_and_fills_missing_language(stages):
    assert collect_doc_ids(stages["language_id"]) == collect_doc_ids(
        stages["quality_classifier"]
    )
    assert stages["language_id"].filter(f"doc_id = {NO_LANGUAGE}").first().lang == "de"


def test_removes_texts_without_letters(spark):
    rows = enumerate(["word " * 300_000, "12 34", "", None])
    docs_df = create_literal_df(
        spark, [(*row, "en", "src0", 0) for row in rows], DOCUMENT_SCHEMA
    )
    assert collect_doc_ids(
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    ) == [0]


def test_removes_exact_and_near_duplicates(stages):
    assert collect_doc_ids(stages["jaccard_join"]) == [*CLEAN_DOC_IDS, NO_LANGUAGE]


def test_mixing_upsamples_rare_groups_and_downsamples_common_groups(stages):
    counts_before, counts_after = (
        Counter((row.source, row.lang) for row in stages[name].collect())
        for name in ("jaccard_join", "source_mixing")
    )
    assert counts_after["src1", "de"] == 3 * counts_before["src1", "de"]
    assert counts_after["src0", "en"] < 0.8 * counts_before["src0", "en"]


def test_tokenizes_every_sampled_row(stages, tiktoken_encoding):
    rows = stages["byte_pair_encoding"].collect()
    assert all(row.round_trip_ok and row.n_tokens == len(row.token_ids) for row in rows)
    assert sorted((row.doc_id, row.token_ids) for row in rows) == sorted(
        (row.doc_id, tiktoken_encoding.encode_ordinary(row.text))
        for row in stages["source_mixing"].collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_literal_df(spark, [], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
