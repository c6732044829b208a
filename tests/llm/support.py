"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CLASHING_COLUMNS = """doc row rank count key shard start end kind value spans hits measures kept
                      n_words line hash removed_lines n_lines length ids part score first""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark: SparkSession, texts: Mapping | Sequence) -> DataFrame:
    """Build a documents DataFrame with edge-case rows and columns that must not affect results.

    Adds two duplicates of the first document (one with null text), a row with a null ID, and
    extra columns whose names collide with internal ones. Half of the extra columns are null.
    """
    rows = list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    if rows:
        rows += [rows[0], (rows[0][0], None), (None, rows[0][1])]
    extra_columns = {
        name: lit(name if i % 2 else None).cast("string")
        for i, name in enumerate(CLASHING_COLUMNS)
    }
    return (
        table(spark, "doc_id long, text string", rows)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random pseudo-words separated by spaces."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("bédoÅkulMi"[int(digit)] for digit in f"{n:03d}") for n in word_ids
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")
