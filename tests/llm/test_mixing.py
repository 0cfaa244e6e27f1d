"""Tests for sampling sources to target mixture weights."""

import random
from collections import Counter

import pytest
import xxhash

from geospend.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    compute_sampling_rates,
)
from geospend.llm.queries import source_mixture
from tests.llm.corpus import documents, edge_case_rows, count_by


def compute_targets(spark, sizes: dict, mixture: MixtureConfig) -> dict:
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    return {
        row.source: row.target
        for row in compute_sampling_rates(sizes_df, mixture).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # B, a, c and null have weights 5, 2, 1, 5 and a budget of 1,500. B is capped first, then null.
    targets = compute_targets(
        spark, {None: 400, "a": 290, "c": 300, "B": 10}, MixtureConfig()
    )
    assert targets == pytest.approx(
        {"B": 20, None: 800, "a": 680 * 2 / 3, "c": 680 / 3}
    )


@pytest.mark.parametrize("budget", [0, 1.5, 1.99, 3])
def test_targets_match_reference_for_many_sources_across_range_partitions(
    spark, with_settings, budget
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    names = [*sorted(f"{rng.choice('aZé😀ｚ')}{n}" for n in range(1000)), None]
    sizes = {name: int(rng.lognormvariate(4, 3)) for name in names}
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}

    expected = {}
    remaining_budget = budget * sum(sizes.values())
    while weights:
        budget_per_weight = remaining_budget / sum(weights.values())
        capped_sources = [
            name
            for name in weights
            if weights[name] * budget_per_weight > 2 * sizes[name]
        ]
        for name in capped_sources or list(weights):
            expected[name] = min(weights.pop(name) * budget_per_weight, 2 * sizes[name])
            remaining_budget -= expected[name]
    assert compute_targets(spark, sizes, MixtureConfig(budget=budget)) == pytest.approx(
        expected
    )


def test_named_weights_exclude_unlisted_sources(spark):
    mixture = MixtureConfig({"a": 1, None: 3}, budget=10)
    assert compute_targets(spark, {"a": 5, "b": 7, None: 9}, mixture) == {
        "a": 10,
        "b": 0,
        None: 18,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig((1, -1))


def test_sampling_approximates_targets_and_is_deterministic(spark):
    docs = documents(
        spark, [(n, "w " * (1 + n % 7), "abc"[n % 3]) for n in range(6000)]
    )
    plan = plan_mixture(docs).collect()
    for source in "abc":
        rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.04)
        assert {row.copies for row in rows} <= {
            int(rows[0].rate),
            int(rows[0].rate) + 1,
        }
    assert all(row.taken <= 2 * row["size"] for row in plan)
    copies = +Counter({(row.doc_id,): row.copies for row in plan})
    assert count_by(mix_sources(docs.repartition(5)), "doc_id") == copies
    assert count_by(mix_sources(docs, MixtureConfig(seed=1)), "doc_id") != copies


def reference_draw(doc_id: int, text: str, source: str, occurrence: int) -> float:
    def hash_parts(*parts: bytes) -> int:
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    row_hash = hash_parts(
        bytes(4), doc_id.to_bytes(8, "little"), text.encode(), source.encode()
    )
    return (
        hash_parts(row_hash.to_bytes(8, "little"), occurrence.to_bytes(8, "little"))
        / 2**64
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [(1, "w w w w", "a")] * 1000 + [(n, "w", "a") for n in range(2, 50)]
    documents(spark, rows).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter(
        (row[0], 1 + (reference_draw(*row, occurrence) < 0.5))
        for row, count in Counter(rows).items()
        for occurrence in range(count)
    )
    assert (
        count_by(source_mixture(spark, str(tmp_path)), "doc_id", "copies") == expected
    )
    sampled_count = (
        mix_sources(documents(spark, rows, clashing=True)).filter("doc_id = 1").count()
    )
    assert (
        sampled_count
        == expected[1, 1] + 2 * expected[1, 2]
        == pytest.approx(1500, rel=0.04)
    )


def test_plan_covers_edge_case_rows_and_mixing_preserves_columns(spark):
    rows = edge_case_rows() + [(20, "", "wordless")]
    docs = documents(spark, rows, clashing=True)
    plan = plan_mixture(docs)
    sizes = Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert count_by(plan, "doc_id", "size") == sizes
    assert count_by(plan.filter("doc_id = 20"), "target", "rate", "taken") == Counter(
        [(0, 0, 0)]
    )
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(row.copies for row in plan.collect())


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(documents(spark, [])).collect() == []
