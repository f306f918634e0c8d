"""Synthetic text in fictional languages, and extra columns for testing column name conflicts."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "ar", "nd", "ø", "ve", "th", "rim", "gal", "ur"],
    "south": ["la", "ño", "mi", "ra", "ci", "ón", "ta", "bo", "ve"],
    "east": ["ша", "ло", "ми", "тр", "ев", "ко", "зу"],
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "south"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, language: str = "south") -> str:
    """Generate `num_words` random words, grouped into sentences and paragraphs."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return (
        "".join(map(str.__add__, generate_words(rng, num_words, language), separators))
        .strip()
        .capitalize()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus `row` and `a.b` (which requires quoting)."""
    return df.select(
        "*", *(F.lit("clutter").alias(name) for name in ("row", "a.b", *names))
    )
