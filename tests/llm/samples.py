"""Small test corpora. All words, toxic terms and sources are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ou", "ed", "an", "ly"],
    "de": ["sch", "ei", "ung", "ü", "ge", "tz", "ach", "keit"],
    "ru": ["ст", "ов", "на", "ий", "ж", "ко", "ть", "ы"],
}
TOXIC_WORDS = ["blorg", "snarf", "wumple", "grizzet"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS\n",
    "two words",
    "ÉCOLE école \x1c a\xa0b\N{EM SPACE}c \x85",
    "nul\x00byte \U0001f600\U0001f600 日本語のテキスト",
    "12345 ... 678",
    "la " * 40,
]

# Column names that the operators use internally, plus some that require escaping.
COLLIDING_COLUMN_NAMES = [
    "row",
    "computed",
    "block",
    "key",
    "count",
    "rank",
    "size",
    "leaf",
    "a.b",
    "c`d",
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random text from a language's syllables, with skewed word frequencies."""
    lengths = rng.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random word substitutions."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(20)}"
    return " ".join(words)


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_text(rng, rng.randint(30, 90)).split()
    uppercase_text = " ".join(f"{word.upper()}!!" for word in words)
    return rng.choice(
        [uppercase_text, " | ".join(words), " ".join(words[:1] * 40 + words[1:2] * 30)]
    )


def add_toxic_words(rng: random.Random, text: str) -> str:
    return " ".join([text, *rng.sample(TOXIC_WORDS, 2)])


def words_in(text: str | None) -> list[str]:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential ``doc_id`` values from 0."""
    docs_df = create_literal_df(spark, enumerate(texts), "doc_id long, text string")
    return docs_df.repartition(3, "doc_id")


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*COLLIDING_COLUMN_NAMES, *extra_names]),
    )


def clashes_survived(row) -> bool:
    return all(row[name] == name for name in COLLIDING_COLUMN_NAMES)
