"""Non-negative positive-unlabelled (PU) learning of a linear classifier (Kiryo et al., NIPS 2017).

Unlabelled data is a mixture with a known fraction of positives, the class prior. The negative risk
is therefore the risk of classifying all unlabelled examples as negative, minus the prior times the
risk of classifying the positives as negative. The true risk is non-negative, so an estimate below
zero means the model is overfitting the positives, and the gradient step is reversed to correct it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospend.llm.batches import Batches
from geospend.llm.gated_attention import logistic
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_BIAS = -2.0
_STEPS = 200
_LEARNING_RATE = 0.2
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class Examples:
    """Sparse binary features in COO format, with positive and unlabelled counts for each row."""

    rows: np.ndarray
    columns: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Examples":
        """Build examples from ``features`` lists and their ``positive``/``unlabelled`` counts."""
        features = batch["features"]
        counts = batch.select(["positive", "unlabelled"]).columns
        arrays = pc.list_parent_indices(features), features.flatten(), *counts
        return cls(*(array.to_numpy() for array in arrays))

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each row's margin: the sum of its feature weights plus the bias."""
        return np.bincount(self.rows, weights[self.columns], len(self.positive)) + bias

    def totals(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the count, score sum and its gradient, as one positive and one unlabelled row.

        These totals are additive across partitions.
        """
        scores = logistic(self.margins(weights, bias))

        def compute_totals(counts: np.ndarray) -> np.ndarray:
            derivatives = (counts * scores * (1 - scores))[self.rows]
            gradient = np.bincount(self.columns, derivatives, len(weights))
            return np.append([counts.sum(), counts @ scores], gradient)

        return np.stack(
            [compute_totals(self.positive), compute_totals(self.unlabelled)]
        )


@dataclass(frozen=True)
class DistributedExamples:
    """Examples too large to collect, as a DataFrame with the schema :meth:`Examples.of` expects."""

    patterns: DataFrame

    def totals(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Compute :meth:`Examples.totals` per partition and sum the results."""

        def aggregate_partition(batches: Batches) -> Batches:
            batch_totals = (
                Examples.of(batch).totals(weights, bias).ravel() for batch in batches
            )
            partial_sums = sum(batch_totals, np.zeros(2 * (2 + len(weights))))
            yield pa.record_batch(
                {"place": np.arange(len(partial_sums)), "total": partial_sums}
            )

        by_index = self.patterns.mapInArrow(
            aggregate_partition, "place long, total double"
        ).groupBy("place")
        summed = by_index.agg(F.sum("total").alias("total")).toArrow().sort_by("place")
        return summed["total"].to_numpy().reshape(2, -1)


def risk_terms(
    margins: np.ndarray, examples: Examples, prior: float
) -> tuple[float, float]:
    """Return the positive risk and the corrected negative risk under the sigmoid loss.

    The non-negative risk estimator is ``positive_risk + max(negative_risk, 0)``.
    """
    recall = np.average(logistic(margins), weights=examples.positive)
    positive_rate = np.average(logistic(margins), weights=examples.unlabelled)
    return _risks_from_rates(recall, positive_rate, prior)


def fit(
    examples: Examples | DistributedExamples, prior: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with full-batch Adam and return the weights and bias.

    Each weight has its own L2 penalty. Features are evidence for the positive class, so weights
    are constrained to be non-negative, and the bias is fixed so that a row without features is
    classified as negative. The bias thus puts a lower bound on the loss of every negative example.
    The estimated negative risk may not fall below that bound by more than the sampling error of
    the positives.
    """
    bias = min(math.log(prior / (1 - prior)), _MAX_BIAS)
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))

    for step in range(1, _STEPS + 1):
        totals = examples.totals(weights, bias)
        recall, positive_rate = totals[:, 1:] / totals[:, :1]
        min_risk = (1 - prior) * logistic(bias) - prior / math.sqrt(totals[0, 0])
        overfitting = _risks_from_rates(recall[0], positive_rate[0], prior)[1] < max(
            min_risk, 0
        )
        neg_risk_grad = positive_rate[1:] - prior * recall[1:]
        risk_grad = (
            -neg_risk_grad if overfitting else neg_risk_grad - prior * recall[1:]
        )
        gradient = risk_grad + penalties * weights

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - _MOMENTUM**step)
        update = (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-9)
        )
        weights = np.maximum(weights - update, 0)
    return weights, bias


def _risks_from_rates(
    recall: float, positive_rate: float, prior: float
) -> tuple[float, float]:
    return prior * (1 - recall), positive_rate - prior * recall
