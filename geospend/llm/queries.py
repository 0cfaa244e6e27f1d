"""Queries that run each operator on the tables in a data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    ifnull,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from geospend.frames import broadcast_if_small
from geospend.llm.exact_duplicates import find_exact_duplicates
from geospend.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from geospend.llm.minhash import SimilarityConfig
from geospend.llm.mixing import plan_mixture
from geospend.llm.near_duplicates import find_near_duplicates
from geospend.llm.personal_data import BASE_KINDS, find_personal_data
from geospend.llm.quality import evaluate_quality
from geospend.llm.quality_classifier import score_quality, train_quality_model
from geospend.llm.repeats import remove_repeats, find_repeat_groups
from geospend.llm.sentence_pieces import encode_pieces
from geospend.llm.token_store import write_token_store
from geospend.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from geospend.llm.url_filter import RULE_SCHEMA, build_rule_index, classify_urls
from geospend.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from geospend.sources.tables import repartition_scan
from geospend.workspace import make_scratch_folder, store

# Reference SQL that defines the expected output of the queries with the same names.
SQL_FOLDER = Path(__file__).parent / "sql"

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.3
LINE_INFILLING = InfillingConfig(percent=100, seed=7)
# Quantization steps per unit (rounding down), and the number of embedding components to keep.
EMBEDDING_STEPS, COMPONENTS = 256, 4

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return repartition_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set that is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a positive-unlabeled toxicity model using the ``labels`` table in ``data_dir``.

    Held-out documents and their labels are excluded. The class prior is estimated from the
    remaining labels of both classes, smoothed with one extra negative to keep it below 1.
    """
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~held_out()
    )
    prior = labels.selectExpr("count_if(toxic = 1) / (count(toxic) + 1)").first()[0]
    toxic_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"))
    unlabeled = docs.select("doc_id", "text").filter(~held_out())
    return train_toxicity_model(
        unlabeled.join(toxic_ids, "doc_id", "left_semi"), unlabeled, prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mixture 1.5 times the corpus size."""
    return plan_mixture(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 80% similarity of four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back by key, and return each document's offset and checksum."""
    store_dir = f"{make_scratch_folder(spark, 'tokens')}/store"
    vocab_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_store = write_token_store(
        read_documents(spark, data_dir), store_dir, vocab_path, END_OF_DOCUMENT
    )
    fetched = token_store.fetch(token_store.keys(spark), raw_as="<u4")
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a hash of the kept text."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each maximal repeat of 100+ bytes, with its first location."""
    return find_repeat_groups(read_documents(spark, data_dir)).selectExpr(
        "group.doc_id AS first_doc_id",
        "group.start AS first_start",
        "length",
        "doc_id",
        "start",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rule_index = build_rule_index(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    classified = classify_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), rule_index
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_file = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_file)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes after boilerplate removal."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("removed_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the base-kind spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality, most influential passage and holdout flag."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    train_labels = broadcast_if_small(labels.selectExpr("doc_id", "quality AS label"))
    model = train_quality_model(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )
    return score_quality(docs, model, QUALITY_THRESHOLD).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_passages",
        "focus_byte",
        "focus_weight",
    )


def infilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level fill-in-the-middle metadata and hashes of the output and restored text."""
    restored = restore_text(col("text"), col("form"), LINE_INFILLING)
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restored, 256),
    }
    infilled = fill_in_middle(read_documents(spark, data_dir), LINE_INFILLING)
    return infilled.withColumns(digests).drop("text")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantized embedding's top whitened components, fitted on the distinct vectors.

    ``deviation`` is the squared distance from the mean times ``n ** 2``, where ``n`` is the number
    of distinct vectors. It is exact, or null on 64-bit overflow.
    """
    vector = col("embedding")
    quantized_vector = transform(
        vector, lambda x: floor(x.cast("double") * EMBEDDING_STEPS)
    )
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(
        is_valid_vector(vector)
    )
    quantized = embeddings.select("vec_id", quantized_vector.alias("embedding"))
    distinct_vectors = store(
        quantized.select("embedding").distinct(), "distinct-vectors"
    )
    model = fit_whitening(distinct_vectors, COMPONENTS)
    error = identity_error(whiten(distinct_vectors, model))

    n = lit(model.n).cast("long")
    exact_sums = [int(total) if abs(total) < 2**53 else None for total in model.sums]
    scaled_diffs = zip_with(
        vector,
        lit(exact_sums).cast("array<long>"),
        lambda x, total: try_subtract(try_multiply(n, ifnull(x, lit(0))), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened = whiten(quantized.withColumn("deviation", deviation), model)
    explained_variance = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("*", posexplode(vector).alias("place", "whitened")).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(explained_variance, "place").alias("explained"),
        lit(error).alias("identity_error"),
    )
