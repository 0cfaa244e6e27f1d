"""Tests for the attention classifier: reference implementation checks and held-out accuracy."""

import dataclasses
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, when

from geospend.llm import quality_classifier
from geospend.llm.batches import chunk_texts
from geospend.llm.gated_attention import AttentionNetwork, Bags
from geospend.llm.passage_encoding import PassageEncoder
from geospend.llm.quality_classifier import (
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from geospend.llm.queries import held_out, quality_scores
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by

LABELLED_SCHEMA = "text string, label int"
FAST_TRAINING_CONFIG = TrainingConfig(passes=2, shard_passages=1500)


def prose_with_boilerplate(seed: int, n_words: int) -> tuple[str, int]:
    """Return prose with a synthetic menu at a random position, and the menu's byte offset."""
    prefix = random_prose(seed, random.Random(seed).randrange(n_words))
    menu = random_prose(-seed, 40).replace(" ", " | ")
    return (
        f"{prefix} {menu} {random_prose(seed + 1, n_words - len(prefix.split()))}",
        len(prefix.encode()),
    )


def make_labelled_examples(seeds: range, n_words: int) -> list[tuple]:
    positives = [(random_prose(seed, n_words + seed % 200), 1) for seed in seeds]
    return positives + [
        (prose_with_boilerplate(seed, n_words + seed % 100)[0], 0) for seed in seeds
    ]


def reference_pooling(
    network: AttentionNetwork, passages: np.ndarray
) -> tuple[float, list[float]]:
    """Compute the document score and attention weights, one passage at a time."""
    embedding, embedding_bias, gating, gating_bias, attention, output, bias = (
        network._layers()
    )
    embedded, exp_logits = [], []
    for passage in passages:
        embedded.append(np.tanh(passage / 255 @ embedding + embedding_bias))
        signal, gate = np.split(embedded[-1] @ gating + gating_bias, 2)
        exp_logits.append(math.exp(attention @ (np.tanh(signal) / (1 + np.exp(-gate)))))
    weights = np.array(exp_logits) / sum(exp_logits)
    return (
        1 / (1 + math.exp(-(weights @ embedded @ output + bias[0]))),
        weights.tolist(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        spark.createDataFrame(
            make_labelled_examples(range(1, 200), 600), LABELLED_SCHEMA
        ),
        FAST_TRAINING_CONFIG,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = AttentionNetwork.untrained(5, 4, 3, 0.5, seed=0).shapes
    params = rng.normal(size=sum(map(math.prod, shapes)))
    bags = Bags(rng.integers(0, 256, (9, 5)), np.array([1, 5, 3]), np.array([1, 0, 1]))

    def compute_loss(perturbed_params: np.ndarray) -> float:
        network = AttentionNetwork(perturbed_params, shapes)
        bag_instances = np.split(bags.instances, [1, 6])
        scores = np.array(
            [reference_pooling(network, instances)[0] for instances in bag_instances]
        )
        return -np.log(np.where(bags.labels, scores, 1 - scores)).mean()

    numerical_gradient = [
        (compute_loss(params + h) - compute_loss(params - h)) / 2e-6
        for h in np.eye(len(params)) * 1e-6
    ]
    np.testing.assert_allclose(
        AttentionNetwork(params, shapes).gradient(bags), numerical_gradient, atol=1e-7
    )


def test_encoder_splits_passages_evenly_and_computes_repetition_features():
    texts = pa.array(["a b c d e", "", " x x\nx", "p q r s p q r s"])
    passages = PassageEncoder(passage_words=4).encode(texts)
    assert passages.per_text.tolist() == [2, 1, 1, 2]
    assert passages.first_bytes.tolist() == [0, 4, 0, 0, 0, 8]
    adjacent_repeats, word_repeats, phrase_repeats, fill_ratio = (
        (passages.features[:, -5:-1] / 255) ** 2
    ).T.round(1)
    assert adjacent_repeats.tolist() == word_repeats.tolist() == [0, 0, 0, 0.7, 0, 0]
    assert phrase_repeats.tolist() == [0, 0, 0, 0, 0, 0.3]
    assert fill_ratio.tolist() == [0.5, 0.8, 0, 0.8, 1, 1]


def test_locates_low_quality_passage_in_text_longer_than_training_examples(
    spark, model
):
    test_seeds = range(1000, 1030)
    rows = [(seed, prose_with_boilerplate(seed, 6000)[0]) for seed in test_seeds]
    rows += [(-seed, random_prose(seed, 6000)) for seed in test_seeds]
    for row in score_quality(documents(spark, rows), model).collect():
        assert row.predicted == (row.doc_id < 0)
        if not row.predicted:
            assert (
                abs(row.focus_byte - prose_with_boilerplate(row.doc_id, 6000)[1]) < 600
            )
            assert row.focus_weight > 20 / row.n_passages


def test_scores_match_reference_on_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (10, random_prose(1, 100_000) + prose_with_boilerplate(2, 50_000)[0]),
        (11, "é" * 600_000),
    ]
    docs_df = documents(spark, rows, clashing=True)
    expected = []
    for doc_id, text, *_ in rows:
        chunks = [chunk for _, chunk in chunk_texts(pa.array([text or ""]), 1 << 19)]
        assert "".join(chunk[0].as_py() for chunk in chunks) == (text or "")
        passages = np.vstack([model.encoder.encode(chunk).features for chunk in chunks])
        score, weights = reference_pooling(model.network, passages)
        expected.append((doc_id or 0, score, len(weights), max(weights)))
    actual = score_quality(docs_df, model).fillna(0)
    actual = actual.select("doc_id", "score", "n_passages", "focus_weight").collect()
    np.testing.assert_allclose(sorted(actual), sorted(expected), atol=1e-9)

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(score >= 0.5 for _, score, *_ in expected)
    assert score_quality(documents(spark, []), model).collect() == []


def test_scores_long_text_in_bounded_memory(model):
    texts = pa.array([(random_prose(1, 30_000) + " ") * 110])
    assert texts.nbytes > 24 << 20
    tracemalloc.start()
    prediction = model._judge(texts)[0].as_py()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert prediction["n_passages"] >= 3_300_000 / 64
    assert peak_bytes < 80 * quality_classifier._TEXT_CHUNK_BYTES


def test_training_is_invariant_to_duplicates_order_partitioning_and_invalid_labels(
    spark, model
):
    rows = make_labelled_examples(range(1, 200), 600)
    rows = rows[::-1] + rows[:1] * 300 + [("no label", None), ("other label", 2)]
    retrained_model = train_quality_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA).repartition(5),
        FAST_TRAINING_CONFIG,
    )
    assert retrained_model.network.values.tolist() == model.network.values.tolist()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 2), ([(None, 1), ("", 1), ("a", 1)], 3 / 4)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, score):
    config = dataclasses.replace(FAST_TRAINING_CONFIG, passes=1)
    model = train_quality_model(spark.createDataFrame(rows, LABELLED_SCHEMA), config)
    scored_df = score_quality(documents(spark, edge_case_rows()), model).selectExpr(
        "round(score, 9) AS s"
    )
    assert set(count_by(scored_df, "s")) == {(score,)}


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scored_df = (
        quality_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall = dict(
        scored_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert min(recall[0], recall[1]) >= 0.9


@pytest.mark.parametrize(
    ("kind", "labels"),
    [
        ("double", [1.0, 0.7, 1.5, math.nan]),
        ("long", [1, 2**40]),
        ("string", ["1", "good", ""]),
    ],
)
def test_training_ignores_labels_other_than_zero_or_one(spark, kind, labels):
    rows = [(random_prose(seed, 20), label) for seed, label in enumerate(labels)]
    trained_model = train_quality_model(
        spark.createDataFrame(rows, f"text string, label {kind}"), FAST_TRAINING_CONFIG
    )
    scored_df = score_quality(documents(spark, [(1, "a")]), trained_model)
    assert scored_df.first().score == pytest.approx(2 / 3)
