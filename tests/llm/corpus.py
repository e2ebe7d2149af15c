"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.operators.frames import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "after before budget candidate component content copies count digest domain end epoch ids kept keep_id label "
    "length matches n_tokens node offset part path place row score size spans start terms vector"
).split()

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "ul",
    "ven",
    "ter",
    "as",
    "pé",
    "ü",
    "dor",
)


def prose(seed: int, words: int) -> str:
    """Generate deterministic text from random pseudo-words, with occasional punctuation."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in random_words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` tuples, plus extra columns to test name collisions."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    docs = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )
