"""Tests for toxicity classification with positive-unlabelled (PU) learning."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when

from geospend import frames
from geospend.llm import pu_learning, toxicity
from geospend.llm.queries import held_out, toxicity_scores
from geospend.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by

# Synthetic placeholders for insults.
INSULTS = ("blorg", "snarfling", "gribble", "quuxhead")


def make_text(seed: int) -> str:
    """Generate random prose, appending an insult when the seed is a multiple of five."""
    return random_prose(seed, 60) + (
        f", {INSULTS[seed % 4].title()}!" if seed % 5 == 0 else ""
    )


@pytest.fixture(scope="module")
def model(spark):
    unlabelled_df = documents(spark, [(n, make_text(n)) for n in range(1500)])
    config = TrainingConfig(max_confirmed=80)
    return train_toxicity_model(
        unlabelled_df.filter("doc_id % 15 = 0"), unlabelled_df, 0.2, config
    )


def test_detects_unseen_toxic_texts_when_most_positives_are_unlabelled(spark, model):
    test_df = documents(spark, [(n, make_text(n)) for n in range(2000, 2500)])
    scored_rows = score_toxicity(test_df, model).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in scored_rows]) >= 0.99
    )


def test_scores_full_text_of_edge_case_rows(spark, model):
    rows = [row for row in edge_case_rows() if row[0] != 7] + [
        (20, "so " * 100_000 + "BLORG", None)
    ]
    docs_df = documents(spark, rows, clashing=True)
    scored_df = score_toxicity(docs_df, model)
    assert count_by(scored_df, "doc_id", "predicted") == Counter(
        (row[0], row[0] == 20) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows) - 1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def reference_score(model, text: str | None) -> float:
    raw_tokens = re.split(r"[^A-Za-z0-9\x80-\U0010ffff]+|\s+", text or "")
    words = ["".join(filter(str.isalnum, token.lower())) for token in raw_tokens]
    term_counts = Counter(f"{word}$" for word in words)
    term_counts.update(word[:n] for word in words for n in range(3, min(len(word), 9)))
    margin = model.bias + sum(
        weight
        for term, weights in zip(model.terms.to_pylist(), model.weights)
        for weight, (min_count, min_fraction) in zip(
            weights, toxicity.FREQUENCY_THRESHOLDS.values()
        )
        if term_counts[term] >= max(min_count, min_fraction * len(words))
    )
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference(spark, model):
    texts = [row[1] for row in edge_case_rows()] + [make_text(n) for n in range(20)]
    texts += ["Blorgs, blorg! " * 3, "gribble " + "filler " * 400_000 + "gribble " * 3]
    scored_rows = sorted(
        score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(model, x) for x in texts]
    )


def test_extracts_features_from_long_text_in_bounded_memory(model):
    texts = pa.array([(random_prose(1, 30_000) + " ") * 110 + "blorg"])
    tracemalloc.start()
    ((_, features),) = toxicity._extract_features(texts, model.terms)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        "blorg$"
        in model.terms.take(features // len(toxicity.FREQUENCY_THRESHOLDS)).to_pylist()
    )
    assert peak_bytes < texts.nbytes


@pytest.mark.parametrize("is_large", [False, True])
def test_risk_covers_all_distinct_texts_in_local_and_distributed_modes(
    spark, model, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(toxicity, "LOCAL_FEATURES", 0)
    samples = [
        [make_text(n) for n in seeds] for seeds in (range(280, 330, 5), range(300))
    ]
    positive_df = documents(spark, enumerate(samples[0])).select("text")
    unlabelled_df = documents(spark, enumerate(samples[1] + samples[1][:1] * 150))
    texts_df, _ = toxicity._distinct_texts(positive_df, unlabelled_df)
    examples = toxicity._build_training_examples(
        texts_df, model.terms, np.arange(model.weights.size)
    )
    assert isinstance(examples, pu_learning.DistributedExamples) == is_large

    weights = model.weights.ravel()
    perturbation = np.full(model.weights.size, 1e-6)
    totals = examples.totals(weights, model.bias)
    expected = [
        (len(sample), sum(reference_score(model, text) for text in sample))
        for sample in samples
    ]
    np.testing.assert_allclose(totals[:, :2], expected)
    perturbed_totals = examples.totals(weights + perturbation, model.bias)
    np.testing.assert_allclose(
        perturbed_totals[:, 1] - totals[:, 1], totals[:, 2:] @ perturbation, rtol=1e-3
    )


def test_ambiguous_term_is_toxic_only_at_high_frequency(spark):
    def make_ambiguous_text(seed: int) -> str:
        return random_prose(seed, 60) + " gribble" * (3 if seed % 5 == 0 else seed % 2)

    unlabelled_df = documents(spark, [(n, make_ambiguous_text(n)) for n in range(600)])
    model = train_toxicity_model(
        unlabelled_df.filter("doc_id % 15 = 0"), unlabelled_df, 0.2
    )
    rows = [(n, make_ambiguous_text(n)) for n in range(1000, 1100)] + [
        (1, f"gribble {random_prose(1, 5000)} gribble")
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(1000, 1100, 5)
    )


def test_corrected_risk_stays_non_negative_when_model_can_overfit_positives():
    is_positive = np.arange(400) < 40
    examples = pu_learning.Examples(
        np.arange(400), np.arange(400), is_positive, ~is_positive
    )
    weights, bias = pu_learning.fit(examples, 0.3, penalties=np.zeros(400))
    assert (
        pu_learning.risk_terms(examples.margins(weights, bias), examples, 0.3)[1]
        > -0.02
    )
    overfit_margins = np.where(is_positive, 20.0, -20.0)
    assert pu_learning.risk_terms(overfit_margins, examples, 0.3)[1] == pytest.approx(
        -0.3
    )


@pytest.mark.parametrize("prior", [0.08, 0.1, 0.14, 0.3, 0.7])
def test_rows_without_features_stay_negative_with_misspecified_prior(prior):
    rows_with_features = np.arange(100)
    is_unlabelled = np.ones(1000, bool)
    examples = pu_learning.Examples(
        rows_with_features, rows_with_features % 4, np.arange(1000) < 40, is_unlabelled
    )
    margins = examples.margins(*pu_learning.fit(examples, prior, penalties=np.zeros(4)))
    assert (margins[100:] < 0).all()
    assert prior > 0.14 or (margins[:100] > 0).all()


def test_scores_are_zero_without_positive_examples(spark):
    docs_df = documents(spark, [(1, "blorg"), (2, None)])
    untrained_model = train_toxicity_model(documents(spark, []), docs_df, 0.1)
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0, 0]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_rows = sorted(toxicity_scores(spark, data_dir).collect())
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )

    flipped_label = when(held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic)
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == scored_rows
