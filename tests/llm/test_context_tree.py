import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from hangarcast.llm.context_tree import score_texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
    words_in,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context bytes in reverse order, bit) for each bit of a text."""
    data = (
        b"\n" * depth + "".join(f"{word} " for word in words_in(text)).encode() + b"\n"
    )
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


class ReferenceContextTree:
    """Reference context-tree weighting (CTW): a bit's probability is a ratio of root probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(Counter)
        self.children = defaultdict(set)
        self.log_kt = defaultdict(float)
        for text in texts:
            for prefix, context, bit in iter_bit_contexts(text, depth):
                for length in range(depth + 1):
                    node = prefix, context[:length]
                    self.log_kt[node] += self.log_next(node, bit)
                    self.counts[node][bit] += 1
                    self.children[node].add(context[: length + 1])
        self.trained = cache(self.log_weighted)

    def log_next(self, node, bit):
        return math.log(
            (self.counts[node][bit] + 0.5) / (self.counts[node].total() + 1)
        )

    def log_weighted(self, prefix, context, path=None, bit=None):
        node = (prefix, context)
        log_kt = self.log_kt[prefix, context]
        if path is not None:
            log_kt += self.log_next(node, bit)
        if len(context) == self.depth:
            return log_kt
        updated_child = None if path is None else path[: len(context) + 1]
        log_children = sum(
            self.trained(prefix, child)
            for child in self.children[node] - {updated_child}
        )
        if updated_child:
            log_children += self.log_weighted(prefix, updated_child, path, bit)
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )

    def log10_probability(self, text):
        return sum(
            count
            * (self.log_weighted(prefix, b"", context, bit) - self.trained(prefix, b""))
            for (prefix, context, bit), count in Counter(
                iter_bit_contexts(text, self.depth)
            ).items()
        ) / math.log(10)


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_implementation(spark, depth):
    rng = random.Random(depth)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, 25, lang) for lang in ("en", "de", "ru") * 4]
        + EDGE_CASE_TEXTS[3:8]
    )
    docs_df = with_colliding_columns(
        create_documents_df(spark, texts), "held_out", "score"
    )
    rows = score_texts(
        docs_df, F.col("doc_id") % 4 == 0, depth, block_bytes=300
    ).collect()

    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(token for text in train_texts for token in [*words_in(text), None])
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        tokens = [*words_in(texts[row.doc_id]), None]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        assert row.held_out == (row.doc_id % 4 == 0)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert row.score == pytest.approx(tree.log10_probability(texts[row.doc_id]))


def test_long_held_out_text_has_fewer_bits_per_byte_than_duplicated_noise(spark):
    rng = random.Random(0)
    held_out_text = generate_text(rng, 400_000)
    noise_text = "".join(rng.sample(held_out_text, 2000))
    docs_df = create_documents_df(
        spark,
        [held_out_text, noise_text, *(generate_text(rng, 300) for _ in range(30))],
    )
    scores_df = score_texts(
        docs_df.union(docs_df.filter("doc_id = 1")), F.col("doc_id") < 2
    )
    long_row, noise_row, duplicate_row = (
        scores_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert long_row.n_tokens == 400_001
    assert long_row.bits_per_byte < 2 < 4 < noise_row.bits_per_byte
    assert noise_row == duplicate_row


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = create_documents_df(spark, ["some words", None]).withColumn(
        "doc_id", F.lit(None).cast("long")
    )
    rows = score_texts(docs_df, F.col("doc_id") > 0).collect()
    assert [(row.held_out, row.n_known, row.train_tokens) for row in rows] == [
        (True, 0, 0)
    ] * 2
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])


def test_empty_input_returns_no_rows(spark):
    assert score_texts(create_documents_df(spark, []), F.lit(False)).collect() == []
