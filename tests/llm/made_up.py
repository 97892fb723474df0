"""Synthetic text and documents for tests."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = [
    "an",
    "ber",
    "ché",
    "de",
    "en",
    "ga",
    "ing",
    "la",
    "ment",
    "or",
    "que",
    "re",
    "st",
    "tion",
    "zü",
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, word_count: int) -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."])
        for word in words(rng, word_count)
    )


def create_text_df(spark, texts):
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_column(df, column, sort_key="doc_id"):
    """Collect a column into a list ordered by `sort_key`."""
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()
