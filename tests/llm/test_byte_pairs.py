import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from hangarcast.literals import create_literal_df
from hangarcast.llm import queries
from hangarcast.llm.byte_pairs import (
    SPLIT_PATTERN,
    decode,
    encode,
    encode_texts,
    build_vocabulary,
)
from hangarcast.llm.corpus import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    clashes_survived,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def test_token_ids_match_tiktoken_for_random_texts(vocabulary, tiktoken_encoding):
    rng = random.Random(0)
    separator_chars = "  \n\t\r\x00\x1c\x1f\x85\xa0\N{LINE SEPARATOR}"
    other_chars = "aabst'.,0189éßжñ日本²Ⅷ\N{COMBINING ACUTE ACCENT}\U0001f600"
    alphabet = [*separator_chars, *other_chars, "'ll"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["a" * size for size in (*range(1, 70), 5000)]
    texts += [" " * 999, "-" * 1024, "日本" * 700]
    token_ids = encode_texts(pa.array(texts), vocabulary, SPLIT_PATTERN).to_pylist()
    assert token_ids == [tiktoken_encoding.encode_ordinary(text) for text in texts]


def test_merges_match_tiktoken_for_arbitrary_ranks():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(500)]
    for _ in range(10):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
        )
        ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
        reference_encoding = tiktoken.Encoding(
            "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        token_ids = encode_texts(
            pa.array(texts), build_vocabulary(ranks), ".+"
        ).to_pylist()
        assert token_ids == [reference_encoding.encode_ordinary(text) for text in texts]


def test_leftmost_pair_merges_first_on_tie():
    vocabulary = build_vocabulary(BYTE_RANKS | {b"aa": 256})
    assert encode_texts(pa.array(["aaa"]), vocabulary, ".+").to_pylist() == [
        [256, ord("a")]
    ]


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        build_vocabulary({b"a": 0})


def test_edge_case_texts_round_trip(spark, vocabulary, tiktoken_encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(random.Random(2), 300_000, "ru"),
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    rows = decode(encode(docs_df.union(docs_df), vocabulary), vocabulary).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == tiktoken_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert clashes_survived(row)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    input_rows = [
        (None,),
        ([0, None],),
        ([-1],),
        ([len(vocabulary.tokens)],),
        ([],),
        ([0],),
    ]
    rows = decode(
        create_literal_df(spark, input_rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.decoded for row in rows] == [None, None, None, None, b"", b"!"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_token_round_trip_checksums_match_reference(
    spark, small_corpus, tiktoken_encoding
):
    def compute_checksums(text):
        token_ids = np.array(tiktoken_encoding.encode_ordinary(text), "<u4")
        return (
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = read_table(spark, small_corpus, "documents").collect()
    rows = queries.token_round_trip(spark, small_corpus).collect()
    assert sorted(rows) == sorted(
        (doc.doc_id, *compute_checksums(doc.text)) for doc in docs
    )
