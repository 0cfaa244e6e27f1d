"""Candidate span classifiers, trained on Spark aggregates and applied as column expressions.

A classifier trained on the labelers' votes can only reproduce them. To generalize, a second one
uses only a span's features: its context words, its shape and its last word. It learns how often
the labelers accept spans with those features. Where the acceptance rate is high, spans on which
they abstain are likely to be missed positives (Elkan and Noto, KDD 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    floor,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from geospend.llm.weak_supervision import fit_soft_labels
from geospend.workspace import materialize

# The first word is excluded: gazetteers vote on it, so the model would only memorize their lists.
_FEATURE_NAMES = ("word_before", "phrase_before", "word_after", "shape", "last_word")
# Number of feature hashing buckets, which bounds the size of the broadcast table.
_NUM_BUCKETS = 1 << 18
_NUM_LEVELS = 5
# Pseudocount of negative examples added to every bucket, so rare features carry no signal.
_SMOOTHING = 10
# The log-odds of acceptance for a span with no informative features.
_NO_EVIDENCE_LOGIT = -4.0


@dataclass(frozen=True)
class Logistic:
    """A logistic regression on named binary features."""

    weights: dict[str, float]
    offset: float

    @classmethod
    def fit(
        cls,
        patterns: Sequence[Sequence[str]],
        labels: np.ndarray,
        counts: np.ndarray,
        offset: float = 0.0,
    ) -> "Logistic":
        """Fit on distinct feature ``patterns`` with their soft labels and counts."""
        names = sorted({name for pattern in patterns for name in pattern})
        features = np.array(
            [[name in pattern for name in names] for pattern in patterns], float
        )
        features = features.reshape(len(patterns), len(names))
        weights = fit_soft_labels(features, labels, counts, offset=offset)
        return cls(dict(zip(names, weights.tolist())), offset)

    def chance(self, features: Column) -> Column:
        """Return the predicted probability for an array of feature names, ignoring unknown ones."""
        weights = map_from_arrays(
            lit(list(self.weights)).cast("array<string>"),
            lit(list(self.weights.values())).cast("array<double>"),
        )
        logit = aggregate(
            features,
            lit(self.offset),
            lambda acc, name: acc + coalesce(try_element_at(weights, name), lit(0.0)),
        )
        return 1 / (1 + exp(-logit))


@dataclass(frozen=True)
class Likeness:
    """A positive-unlabeled span classifier.

    Holds the ``seen`` and ``accepted`` counts per bucket, and a regression on the encoded features.
    """

    tallies: DataFrame
    acceptance: Logistic

    @classmethod
    def fit(cls, spans: DataFrame) -> "Likeness":
        """Fit on all rows of ``kind``, ``traits`` and ``label`` (0 for spans without a vote).

        Spans are deduplicated by text and context, so a heavily duplicated page cannot dominate.
        Only counts per combination of levels are collected: at most 5 ** 5 rows for each kind.
        """
        examples = materialize(spans.select("kind", "traits", "label").distinct())
        # Sum as decimals so the result does not depend on row order.
        aggs = expr("count(*) seen"), expr("double(sum(label::decimal(7, 6))) accepted")
        by_bucket = examples.selectExpr(
            "explode(traits.buckets) bucket", "label"
        ).groupBy("bucket")
        bucket_stats = materialize(by_bucket.agg(*aggs))
        patterns = (
            _with_target_encoding(examples, bucket_stats)
            .groupBy("levels")
            .agg(*aggs)
            .collect()
        )
        patterns.sort()
        counts, accepted = (
            np.array([pattern[1:] for pattern in patterns], float).reshape(-1, 2).T
        )
        levels = [pattern.levels for pattern in patterns]
        return cls(
            bucket_stats,
            Logistic.fit(levels, accepted / counts, counts, _NO_EVIDENCE_LOGIT),
        )

    def with_overlooked(self, spans: DataFrame, recall: float) -> DataFrame:
        """Add ``overlooked``: the probability that a span is PII, given that it has no vote.

        ``recall`` is the assumed fraction of all PII that the labelers accept.
        """
        p_accepted = self.acceptance.chance(col("levels"))
        p_missed = try_divide(p_accepted * (1 - recall) / recall, 1 - p_accepted)
        encoded = _with_target_encoding(spans, self.tallies)
        return encoded.withColumn("overlooked", least(p_missed, lit(1.0))).drop(
            "levels"
        )


def hash_features(kind: Column, match: Column, before: Column, after: Column) -> Column:
    """Return a struct of the matched text's hash (``spelling``) and its feature ``buckets``."""

    def take_words(text: Column, count: int) -> Column:
        return substring_index(
            trim(lower(regexp_replace(text, r"\s+", " "))), " ", count
        )

    shape = match
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "0")):
        shape = regexp_replace(shape, pattern, replacement)
    values = (
        take_words(before, -1),
        take_words(before, -2),
        take_words(after, 1),
        shape,
        take_words(match, -1),
    )
    buckets = (
        pmod(F.hash(kind, lit(name), value), _NUM_BUCKETS)
        for name, value in zip(_FEATURE_NAMES, values)
    )
    return struct(xxhash64(match).alias("spelling"), array(*buckets).alias("buckets"))


def _with_target_encoding(spans: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Add ``levels``: the binned leave-one-out acceptance rate of each feature.

    Excluding a span's own label prevents target leakage through features unique to that span.
    """
    joined, levels = spans, []
    for i, feature in enumerate(_FEATURE_NAMES):
        lookup = bucket_stats.select(
            col("bucket"), struct("seen", "accepted").alias(feature)
        )
        keyed = joined.withColumn("bucket", col("traits.buckets")[i])
        joined = keyed.join(broadcast(lookup), "bucket", "left")
        stats = col(feature)
        level = floor(
            _NUM_LEVELS
            * (stats.accepted - col("label"))
            / (stats.seen - 1 + _SMOOTHING)
        )
        levels.append(when(level > 0, concat_ws(":", "kind", lit(feature), level)))
    return joined.select(*spans.columns, array_compact(array(*levels)).alias("levels"))
