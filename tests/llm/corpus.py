"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "key row row_id kept size score draw copies rate ids spans host node start data lines removed "
    "n_words text_sha256 _salt _once a.b"
).split()


def random_prose(seed: int, n_words: int) -> str:
    """Generate nonsense words deterministically from ``seed``."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "ré",
        "sta",
        "tion",
        "ü",
        "ve",
        "wo",
        "za",
        "ch",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, rows, clashing: bool = False) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    docs = spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA)
    return (
        docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMNS})
        if clashing
        else docs
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, ties, duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n", "a"),
        (None, random_prose(1, 40), "b"),
        (4, random_prose(2, 40), "b"),
        (4, random_prose(2, 40), "b"),
        (5, random_prose(2, 40), None),
        (6, random_prose(3, 40), "a"),
        (6, random_prose(4, 40), "a"),
        (7, random_prose(5, 30_000), "b"),
        (8, "x" * 100_000, "a"),
        (9, "naïve 😀 \x00 中文\u00a0text\r\n", "a"),
    ]


def count_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
