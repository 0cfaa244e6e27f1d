"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage consumes the output of the previous one. Its result is written as Parquet to the
cluster's shared directory and read back, so losing an executor recomputes at most part of a stage.

All stages except the last preserve the input columns, regardless of their names. They treat null
text as empty and null ids as distinct ids, never truncate text, and return an empty table for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from geospend.llm.exact_duplicates import drop_exact_duplicates
from geospend.llm.mixing import mix_sources
from geospend.llm.near_duplicates import drop_near_duplicates
from geospend.llm.queries import (
    PIECE_MODEL,
    fit_toxicity,
    read_documents,
    get_tokenizer_path,
)
from geospend.llm.sentence_pieces import encode_pieces
from geospend.llm.toxicity import drop_toxic
from geospend.workspace import release, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model fit on the confirmed toxic ones, if ``sf_dir`` has any."""
    return drop_toxic(docs, fit_toxicity(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Upsampled rows share an id."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify the round trip."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentence_pieces", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, releasing intermediates after use."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs, previous_docs = store(stage(spark, docs, sf_dir), name), docs
        release(previous_docs)
    return docs
