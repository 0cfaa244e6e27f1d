"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from geospend.llm import minhash
from geospend.llm import near_duplicates as search
from geospend.llm.minhash import SimilarityConfig
from geospend.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size, 0) + 1)
        }
        for w in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return [
        (n, len(shingles[n]), label, label == n) for n, label in enumerate(cluster_ids)
    ]


def test_clusters_match_brute_force_near_similarity_threshold(spark):
    rng = random.Random(0)
    texts = ["One two", "one\tTWO", "É b", "é b", "a " * 9, "a " * 30]
    texts += [
        apply_random_edits(random_prose(1, 120), rng.randint(2, 3), rng)
        for _ in range(150)
    ]
    texts += [
        f"{random_prose(2, 60)} {random_prose(100 + n, 4 + n)}" for n in range(30)
    ]
    edit_chain = [random_prose(3, 90)]
    for _ in range(40):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], rng.choice([1, 2, 2, 3]), rng)
        )
    texts += (
        edit_chain + edit_chain[:5] + [random_prose(4, n) for n in (82, 83, 103, 129)]
    )
    rng.shuffle(texts)
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(4), tile_size=20
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(texts, 4)


def test_finds_matches_among_many_false_positive_candidates(spark):
    class SingleBucketConfig(SimilarityConfig):
        """Hash all texts to one bucket, with identical parity so the filter prunes nothing."""

        def sketch(self, texts):
            half_keys = pa.array([[1, 2]] * len(texts))
            parity = pa.repeat(bytes(8), len(texts))
            return {**super().sketch(texts), "halves": half_keys, "parity": parity}

    rng = random.Random(0)
    texts = [apply_random_edits(random_prose(n % 20, 100), 1, rng) for n in range(40)]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SingleBucketConfig(4), tile_size=40
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(texts, 4)


def test_templated_pages_need_few_comparisons_without_losing_matches(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class ComparisonCountingConfig(SimilarityConfig):
        def plausible_pairs(self, tiles, pairs_per_probe):
            side_counts = Counter(
                zip(tiles["tile"].to_pylist(), tiles["seeks"].to_pylist())
            )
            comparison_count.add(
                sum(
                    n * side_counts[tile, False]
                    for (tile, is_probe), n in side_counts.items()
                    if is_probe
                )
            )
            return super().plausible_pairs(tiles, pairs_per_probe)

    texts = [
        f"{random_prose(1, 100)} {random_prose(100 + n, 15 + n % 11)}"
        for n in range(800)
    ]
    texts += [f"{text} more" for text in texts[:40]] + [
        f"{random_prose(1, 100)} {random_prose(2, 8)}"
    ]
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), ComparisonCountingConfig(4), tile_size=10
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(texts, 4)
    assert comparison_count.value < 20 * len(texts)


def test_salting_spreads_skewed_join_key_across_partitions(
    spark, with_settings, monkeypatch
):
    with_settings(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(search, "PAIRS_PER_SALT", 20)
    texts_df = spark.range(2001).selectExpr("id AS node", "string(id) AS text")
    pairs_df = search._with_texts(
        spark.range(1, 2001).selectExpr("id AS a", "0L AS b"), texts_df
    )
    by_partition = pairs_df.filter("text_a = '0' AND text_b = string(b)").groupBy(
        spark_partition_id()
    )
    sizes = [size for _, size in by_partition.count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 500


def test_intersection_and_union_sizes_match_python_sets_across_slice_sizes(monkeypatch):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aAb", k=rng.randint(1, 12))) for _ in range(400)]
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} for w in tokenized
    ]
    expected = [[len(a & b), len(a | b)] for a, b in zip(shingles[::2], shingles[1::2])]
    for slice_size in (100, 10_000):
        monkeypatch.setattr(minhash, "_SHINGLES_PER_SLICE", slice_size)
        actual = minhash._intersection_and_union_sizes(
            pa.array(texts[::2]), pa.array(texts[1::2]), 3
        )
        assert actual.T.tolist() == expected


def test_verifies_long_text_pair_in_bounded_memory():
    text = " ".join(map(str, range(3_300_000)))
    left = pa.array([text])
    right = pa.array([text[1000:]])
    tracemalloc.start()
    matches = SimilarityConfig().confirm(left, right).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches == [True] and peak_bytes < 4 * (left.nbytes + right.nbytes)


def test_half_key_collision_rate_matches_lsh_layout_assumption():
    config = SimilarityConfig(shingle_words=1)
    assert config.layout() == (24, 3)
    texts = [
        " ".join(f"{n}-{k}" for k in range(size))
        for n in range(1500)
        for size in (80, 100)
    ]
    half_keys = np.array(config.sketch(pa.array(texts))["halves"].to_pylist())
    collision_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collision_counts.min() >= 2
    assert abs(collision_counts.mean() - 24 * 0.512) < 0.25
    assert abs(collision_counts.var() - 24 * 0.512 * 0.488) < 0.8


def test_clusters_and_deduplicates_edge_case_rows(spark):
    docs_df = documents(
        spark, edge_case_rows() + [(10, random_prose(1, 40), "a")], clashing=True
    )
    blank_rows = [(n, 0, n, True) for n in (1, 2, 3)]
    duplicate_rows = [(4, 36, 4, True), (4, 36, 4, False), (5, 36, 4, False)]
    null_id_cluster = [(None, 36, 10, False), (10, 36, 10, True)]
    singletons = [(6, 36, 6, True)] * 2 + [
        (7, 29_996, 7, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
    ]
    clusters_df = find_near_duplicates(docs_df)
    assert count_by(clusters_df, *clusters_df.columns) == Counter(
        blank_rows + duplicate_rows + null_id_cluster + singletons
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        6,
        7,
        8,
        9,
        10,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
