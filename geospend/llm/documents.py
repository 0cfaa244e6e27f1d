"""The document schema shared by all operators: ``doc_id`` and ``text``.

Null text is treated as empty. A document is identified by its id and text together, so rows that
share both are duplicates, and rows with the same or a null id but different texts are distinct.
Other columns never affect an operator, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from geospend.frames import broadcast_if_small

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null ``key`` that identifies a document and sorts by ``doc_id``, nulls first."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``."""
    return docs.select(document_key(), text_or_empty())


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.select(F.sum(octet_length("text"))).first()[0] or 0


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by materialized ``keep_flags``, which has ``key`` and ``kept`` for each row.

    Duplicate rows flagged as both kept and dropped are deduplicated to one row. Texts are not
    shuffled as long as the dropped keys are small enough to broadcast.
    """
    rows = pack_keyed_rows(docs)
    dropped_keys = keep_flags.filter("NOT kept").select("key")
    retained = rows.join(broadcast_if_small(dropped_keys), "key", "left_anti")
    partially_kept = (
        keep_flags.groupBy("key")
        .agg(expr("min(kept) != max(kept) AS both"))
        .filter("both")
    )
    if not partially_kept.isEmpty():
        duplicates = rows.join(broadcast_if_small(partially_kept), "key", "left_semi")
        retained = retained.union(
            duplicates.groupBy("key").agg(expr("min_by(row, to_json(row))"))
        )
    return retained.select("row.*")
