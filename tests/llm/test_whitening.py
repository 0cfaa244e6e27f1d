"""Tests for embedding whitening against a NumPy reference on the collected vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from geospend.llm import whitening
from geospend.llm.queries import whitened_embeddings
from geospend.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 0.0],
    [math.nan] * 3,
    [0.0, math.inf, 0.0],
    [-math.inf],
]


def make_correlated_vectors(n: int, dim: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dim)) @ rng.normal(size=(dim, dim)) + 3).astype("f4")


def table(spark, vectors):
    embeddings = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return spark.createDataFrame(list(enumerate(embeddings)), SCHEMA)


def reference_whitening(
    training: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and component variances from an SVD of the training data."""
    mean = training.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(training - mean, full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return (vectors - mean) @ axes.T / singular_values * math.sqrt(
        len(training)
    ), singular_values**2 / len(training)


def test_query_matches_reference_with_duplicate_and_invalid_embeddings(spark, tmp_path):
    vectors = np.vstack(
        [
            make_correlated_vectors(200, 6),
            np.tile(make_correlated_vectors(1, 6, seed=1), (100, 1)),
        ]
    )
    table(spark, vectors.tolist() + INVALID_EMBEDDINGS).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    quantized = np.floor(256 * vectors.astype(float)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    expected, variances = reference_whitening(distinct, quantized)
    deviations = ((201 * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist()
    assert actual.component.tolist() == [1, 2, 3, 4] * 300
    assert (set(actual.n), actual.deviation[::4].tolist()) == (
        {201},
        deviations.tolist(),
    )
    np.testing.assert_allclose(actual.whitened, expected[:, :4].ravel(), atol=1e-9)
    np.testing.assert_allclose(actual.explained[:4], variances[:4] / variances.sum())
    assert actual.identity_error.nunique() == 1
    assert actual.identity_error[0] < 1e-12


def test_small_blocks_match_reference_and_are_distributed_across_partitions(spark):
    vectors = make_correlated_vectors(900, 5)
    df = table(spark, vectors).repartition(9)
    model = fit_whitening(df, block_bytes=500)
    actual = whiten(df, model, block_bytes=700).orderBy("vec_id").toPandas()
    expected, variances = reference_whitening(vectors.astype(float), vectors)
    np.testing.assert_allclose(np.stack(actual.embedding), expected, atol=1e-8)
    np.testing.assert_allclose(model.variances, variances)

    projected = whitening._project_blocks(whitening._Blocks.of(df, 700), model)
    partition_sizes = (
        projected.groupBy(spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.max() <= partition_sizes.sum() / 3


def test_large_mean_offset_does_not_lose_precision(spark):
    vectors = make_correlated_vectors(300, 4).astype(float) + 1e9
    df = spark.createDataFrame(
        [(row,) for row in vectors.tolist()], "embedding array<double>"
    )
    np.testing.assert_allclose(
        fit_whitening(df).variances, reference_whitening(vectors, vectors)[1], 1e-6
    )


def test_identity_error_detects_drift(spark):
    vectors = make_correlated_vectors(200, 3)
    model = fit_whitening(table(spark, vectors), components=2)
    assert identity_error(whiten(table(spark, 2 * vectors), model)) == pytest.approx(3)


def test_retains_extra_columns_duplicate_rows_and_short_vectors(spark):
    vectors = [[1.0, 0.0], [-1.0], [0.0, 1.0], [0.0, -1.0], [], [], *INVALID_EMBEDDINGS]
    extra_columns = ["block", "values", "others", "x", "row", "a.b", "c`d", "_0"]
    df = table(spark, vectors).withColumns({name: lit(name) for name in extra_columns})
    df = df.withColumn("vec_id", expr("if(vec_id < 4, vec_id, NULL)"))
    model = fit_whitening(df)
    assert model.variances.tolist() == pytest.approx([1 / 3, 1 / 3])

    whitened = whiten(df, model)
    assert whitened.columns == df.columns
    actual = [
        (row[0], round(math.hypot(*row[1]) ** 2, 9), *row[2:])
        for row in whitened.collect()
    ]
    expected = [(0, 3), (1, 3), (2, 3), (3, 3), (None, 0), (None, 0)]
    assert sorted(actual, key=str) == [(*prefix, *extra_columns) for prefix in expected]


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_EMBEDDINGS, 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[1.0, 2.0], [2.0, 4.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    model = fit_whitening(table(spark, vectors), components=4)
    whitened = whiten(table(spark, vectors), model)
    assert [len(row.embedding) for row in whitened.collect()] == [components] * model.n
    assert identity_error(whitened) < 1e-12
