"""Score toxicity with a model trained on confirmed toxic examples and unlabelled text.

Moderation provides positive labels but no confirmed negatives. The model is linear in three binary
features per term (a word or word prefix): presence, high count and high density. A slur therefore
contributes wherever it appears in a long text, a word that also has benign uses contributes only
when it is frequent, and the weights are interpretable as a lexicon.
"""

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from geospend.frames import is_broadcastable
from geospend.llm import pu_learning
from geospend.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    to_list_array,
    concat_ranges,
    find_runs,
    chunk_texts,
)
from geospend.llm.documents import text_or_empty
from geospend.workspace import materialize, release, pickle_module_by_value, store

pickle_module_by_value(__name__)

THRESHOLD = 0.5
# For each frequency level: (minimum term count, minimum fraction of the text's words).
FREQUENCY_THRESHOLDS = {"at all": (1, 0.0), "often": (4, 0.0), "densely": (2, 0.01)}

# Fit on the driver up to this many features across all distinct patterns, and on executors above.
LOCAL_FEATURES = 5_000_000

_MAX_EVIDENCE_PER_TEXT = 3.0
_STEM_LENGTHS = range(3, 9)
_WORD_END = "$"
# Lowercase ASCII letters and map non-alphanumeric ASCII bytes to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature selection and regularisation settings.

    Training uses all unlabelled texts and the ``max_confirmed`` confirmed texts with the smallest
    hashes. A (term, frequency level) feature is selected if its log-likelihood ratio for being more
    frequent in confirmed texts, capped at 3 per text, is at least ``min_evidence``, and the
    estimated toxic fraction of the texts that have it is at least ``min_precision``.
    """

    max_confirmed: int = 20_000
    min_evidence: float = 5.0
    min_precision: float = 0.6
    penalty: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a bias and one weight per term and :data:`FREQUENCY_THRESHOLDS` level.

    A term that ends in ``$`` is a whole word; any other is a prefix of a longer word.
    """

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score a non-null text from 0 to 1; higher is more likely toxic."""
        terms, weights = self.terms, self.weights.ravel()

        def sum_weights(texts: pa.Array) -> pa.Array:
            sums = np.zeros(len(texts))
            for rows, features in _extract_features(texts, terms):
                sums += np.bincount(rows, weights[features], len(texts))
            return pa.array(sums)

        return 1 / (1 + exp(-(arrow_udf(sum_weights, "double")(text) + self.bias)))


def train_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of both tables using non-negative positive-unlabelled learning.

    ``prior`` is the toxic fraction of the unlabelled texts, which may include the confirmed ones.
    Texts are deduplicated. If either table is empty or the prior is 0, nothing can be learned and
    every text scores 0. The result depends only on the sets of distinct texts.

    Term counts and the risk cover every unlabelled text. Texts with the same features are grouped
    into one weighted *pattern*, and most have none, so training steps do not rescan the corpus.
    """
    if not 0 <= prior < 1:
        raise ValueError("the prior must be at least 0 and below 1")
    limit_arrow_batch_size(confirmed.sparkSession)
    sample_df = store(
        _sample_by_hash(confirmed, config.max_confirmed), "confirmed-texts"
    )
    texts, merged_df = _distinct_texts(sample_df, unlabelled)
    counts = texts.selectExpr(
        "count_if(positive)", "count_if(unlabelled)", "count(*)"
    ).first()
    if not prior or not all(counts):
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -math.inf)

    candidates = _candidate_terms(
        sample_df, config.min_evidence / _MAX_EVIDENCE_PER_TEXT
    )
    selected = (
        _select_features(texts, candidates, *counts, prior, config)
        .toArrow()
        .sort_by("feature")
    )
    term_ids, levels = np.divmod(
        selected["feature"].to_numpy(), len(FREQUENCY_THRESHOLDS)
    )
    unique_term_ids, new_term_ids = np.unique(term_ids, return_inverse=True)
    terms = candidates.take(unique_term_ids)
    features = new_term_ids * len(FREQUENCY_THRESHOLDS) + levels
    # Regularise features with weaker evidence more strongly.
    penalties = np.zeros(len(terms) * len(FREQUENCY_THRESHOLDS))
    penalties[features] = (
        config.penalty * prior / counts[0] / selected["evidence"].to_numpy() ** 2
    )
    weights, bias = pu_learning.fit(
        _build_training_examples(texts, terms, features), prior, penalties
    )
    release(sample_df, merged_df)
    return ToxicityModel(terms, weights.reshape(-1, len(FREQUENCY_THRESHOLDS)), bias)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the full text's ``score`` and ``predicted`` (0 or 1) for each input row.

    A null or empty text scores the same as any text with no known terms. Rows are scored
    independently, so null ids, duplicates and empty tables pass through, and only ``text`` affects
    the score. Terms in very long texts are counted in one-megabyte chunks.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    scored_df = docs_df.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving all columns unchanged."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.filter(model.score(text_or_empty()) < THRESHOLD)


def _sample_by_hash(docs_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the distinct texts with the ``sample_size`` smallest hashes.

    Hashes are uniform, so the cutoff can be estimated from the distinct count. Only hashes below
    about twice that quantile are sorted; otherwise a single task would receive ``sample_size``
    hashes from every partition.
    """
    hashed_df = docs_df.select(text_or_empty()).withColumn("hash", xxhash64("text"))
    n_distinct = hashed_df.select(approx_count_distinct("hash")).first()[0]
    n_candidates = 2 * sample_size + 100
    upper_bound = (2**64 - 1) * n_candidates // max(n_distinct, n_candidates) - 2**63
    sorted_df = (
        hashed_df.select("hash")
        .filter(col("hash") <= upper_bound)
        .distinct()
        .orderBy("hash")
    )
    cutoff = lit(sorted_df.limit(sample_size).select(F.max("hash")).first()[0]).cast(
        "long"
    )
    return hashed_df.filter(col("hash") <= cutoff).select("text").distinct()


def _distinct_texts(
    confirmed: DataFrame, unlabelled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``text``, flagging each as ``positive``, ``unlabelled`` or both.

    Also returns the stored intermediate DataFrame for the caller to release. If the duplicate
    hashes are few enough to broadcast, only the duplicated texts are shuffled.
    """
    union_df = confirmed.withColumn("positive", lit(True)).union(
        unlabelled.select(text_or_empty(), lit(False))
    )
    union_df = union_df.withColumns(
        {"unlabelled": ~col("positive"), "hash": xxhash64("text")}
    )
    label_aggs = [F.max(name).alias(name) for name in ("positive", "unlabelled")]
    duplicate_hashes_df = materialize(
        union_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if not is_broadcastable(duplicate_hashes_df):
        merged_df = store(union_df.groupBy("text").agg(*label_aggs), "distinct-texts")
        return merged_df, merged_df
    duplicates_df, unique_df = (
        union_df.join(broadcast(duplicate_hashes_df), "hash", how)
        for how in ("semi", "anti")
    )
    merged_df = store(duplicates_df.groupBy("text").agg(*label_aggs), "distinct-texts")
    return unique_df.drop("hash").union(merged_df), merged_df


def _candidate_terms(confirmed: DataFrame, min_doc_freq: float) -> pa.Array:
    """Return the sorted terms found in at least ``min_doc_freq`` texts of the bounded sample."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            for _, chunk in chunk_texts(batch["text"]):
                pairs, _, terms = _find_term_occurrences(chunk, None)
                doc_freqs = np.bincount(
                    pairs[find_runs(pairs)[0]].astype(np.int32), minlength=len(terms)
                )
                yield pa.record_batch({"term": terms, "texts": doc_freqs})

    by_term = confirmed.mapInArrow(count_terms, "term string, texts long").groupBy(
        "term"
    )
    frequent_df = by_term.agg(F.sum("texts").alias("texts")).filter(
        col("texts") >= min_doc_freq
    )
    return frequent_df.select("term").toArrow()["term"].combine_chunks().sort()


def _select_features(
    corpus_df: DataFrame,
    terms: pa.Array,
    positives: int,
    unlabelled: int,
    total: int,
    prior: float,
    config: TrainingConfig,
) -> DataFrame:
    """Return each ``feature`` of ``terms`` that predicts confirmed texts, with its ``evidence``."""

    def count_features(batches: Batches) -> Batches:
        n_features = len(terms) * len(FREQUENCY_THRESHOLDS)
        counts = {
            name: np.zeros(n_features, np.int64)
            for name in ("positive", "unlabelled", "texts")
        }
        for batch in batches:
            for rows, features in _extract_features(batch["text"], terms):
                np.add.at(counts["texts"], features, 1)
                for name in ("positive", "unlabelled"):
                    np.add.at(counts[name], features[np.asarray(batch[name])[rows]], 1)
        seen = np.flatnonzero(counts["texts"])
        yield pa.record_batch(
            {"feature": seen} | {name: counts[name][seen] for name in counts}
        )

    def llr_component(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    counts_df = corpus_df.mapInArrow(
        count_features, "feature long, positive long, unlabelled long, texts long"
    )
    positive_freq = F.sum("positive")
    doc_freq = F.sum("texts")
    positive_rate = positives / total
    llr = llr_component(positive_freq, doc_freq * positive_rate) + llr_component(
        doc_freq - positive_freq, doc_freq * (1 - positive_rate)
    )
    # Without a cap, any rare word in one confirmed text would look significant in a huge corpus.
    evidence = least(llr, positive_freq * _MAX_EVIDENCE_PER_TEXT)
    is_precise = (
        prior * positive_freq / positives
        >= config.min_precision * F.sum("unlabelled") / unlabelled
    )
    scored_df = counts_df.groupBy("feature").agg(
        evidence.alias("evidence"), is_precise.alias("precise")
    )
    return scored_df.filter(col("precise") & (col("evidence") >= config.min_evidence))


def _build_training_examples(
    corpus_df: DataFrame, terms: pa.Array, selected_features: np.ndarray
) -> pu_learning.Examples | pu_learning.DistributedExamples:
    """Count the positive and unlabelled texts for each distinct set of ``selected_features``."""

    def featurize(texts: pa.Array) -> pa.Array:
        rows, features = map(np.concatenate, zip(*_extract_features(texts, terms)))
        is_selected = np.isin(features, selected_features)
        return to_list_array(
            features[is_selected],
            np.searchsorted(rows[is_selected], np.arange(len(texts) + 1)),
        )

    features_df = corpus_df.withColumn(
        "features", arrow_udf(featurize, "array<int>")("text")
    )
    counts = (count_if(name).alias(name) for name in ("positive", "unlabelled"))
    patterns_df = store(
        features_df.groupBy("features").agg(*counts), "feature-patterns"
    )
    if patterns_df.select(F.sum(size("features") + 1)).first()[0] > LOCAL_FEATURES:
        return pu_learning.DistributedExamples(patterns_df)
    table = (
        patterns_df.withColumn("order", xxhash64("features")).toArrow().sort_by("order")
    )
    return pu_learning.Examples.of(table.combine_chunks().to_batches()[0])


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted (text index, feature id) pairs in batches of whole texts.

    Feature ids are ordered by term, then by level in :data:`FREQUENCY_THRESHOLDS`.
    """
    for first_row, chunks in itertools.groupby(
        chunk_texts(texts), lambda item: item[0][0]
    ):
        pairs, counts, n_words = np.zeros(0, np.int64), np.zeros(0), 0
        for _, chunk in chunks:
            occurrences, n_chunk_words, _ = _find_term_occurrences(chunk, terms)
            starts, chunk_counts = find_runs(occurrences)
            pairs, inverse = np.unique(
                np.append(pairs, occurrences[starts]), return_inverse=True
            )
            counts, n_words = (
                np.bincount(inverse, np.append(counts, chunk_counts)),
                n_words + n_chunk_words,
            )
        rows = pairs >> 32
        term_ids = pairs.astype(np.int32)
        min_counts = np.column_stack(
            [
                np.maximum(n, fraction * n_words)
                for n, fraction in FREQUENCY_THRESHOLDS.values()
            ]
        )
        pair_indices, levels = np.nonzero(counts[:, None] >= min_counts[rows])
        yield first_row + rows[pair_indices], term_ids[pair_indices] * len(
            FREQUENCY_THRESHOLDS
        ) + levels.astype(np.int32)


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted occurrences (``text << 32 | term``), word counts per text, and the terms."""
    data, offsets = flatten_bytes(texts)
    tokens = pc.utf8_split_whitespace(
        to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )
    encoded = tokens.flatten().dictionary_encode()
    words = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
    )
    stems = (
        pc.if_else(
            pc.greater(pc.utf8_length(words), n),
            pc.utf8_slice_codeunits(words, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    )
    word_forms = pa.concat_arrays(
        [pc.binary_join_element_wise(words, _WORD_END, ""), *stems]
    )
    if terms is None:
        terms = word_forms.filter(pc.not_equal(word_forms, _WORD_END)).unique()

    term_ids = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), len(words)).T
    terms_per_word = np.count_nonzero(term_ids >= 0, axis=1)
    word_ids = encoded.indices.to_numpy()
    indices = concat_ranges(
        (np.cumsum(terms_per_word) - terms_per_word)[word_ids], terms_per_word[word_ids]
    )
    pairs = np.repeat(
        pc.list_parent_indices(tokens).to_numpy() << 32, terms_per_word[word_ids]
    )
    pairs |= term_ids[term_ids >= 0][indices]
    pairs.sort()
    return pairs, tokens.value_lengths().to_numpy(), terms
