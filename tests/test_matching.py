"""Test inexact matching and graph algorithms against brute-force results on random input."""

import itertools
import random

import pytest

from geospend.operators import graphs
from geospend.operators.geocoding import clean_address_points
from geospend.operators.inexact_matching import find_fuzzy_matches, interpolate_houses
from geospend.operators.similar_names import find_similar_names
from geospend.schemas import ADDRESS_FIELDS, text_schema
from tests.builders import address_point, address_points_df, table, collect_sorted

# Keep partitions and Arrow batches small so rows are split across tasks, as on a cluster.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def addresses_df(spark, streets):
    return table(
        spark,
        text_schema(ADDRESS_FIELDS),
        [(street, "TOWN", "XA", "01234") for street in streets],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_fuzzy_matching_agrees_with_brute_force(spark, crowded_from):
    rng = random.Random(1)

    def generate_street() -> str:
        letters = rng.choices("AÉX", k=rng.randint(1, 9))
        return f"{rng.choice(['1', '01'])} {''.join(letters)}"

    known_streets = [generate_street() for _ in range(80)]
    query_streets = {generate_street() for _ in range(200)}
    expected = []
    for query in sorted(query_streets):
        candidate_ids = (
            i
            for i, street in enumerate(known_streets)
            if street.split()[0] == query.split()[0]
        )
        edits, point_id = min(
            (edit_distance(query, known_streets[i]), i) for i in candidate_ids
        )
        expected += [(query, point_id, edits)] * (edits <= 2)

    points_df = clean_address_points(
        address_points_df(
            spark, *(address_point(street, 1, 1) for street in known_streets)
        )
    )
    matches_df = find_fuzzy_matches(
        addresses_df(spark, [*query_streets, "AXA", "", None]), points_df, crowded_from
    )
    assert collect_sorted(matches_df, "address", "point_id", "edits") == expected


@pytest.mark.parametrize("stretch_numbers", [8, 1 << 15])
def test_houses_are_interpolated_between_same_side_neighbours(spark, stretch_numbers):
    known_numbers = [10, 12, 20, 61, 90, 99]
    rows = [
        address_point(f"{number} Elm St", number**2 / 1000, 0)
        for number in known_numbers
    ]
    points_df = address_points_df(
        spark,
        *rows,
        address_point("20 Elm St", 80, 0),
        address_point("14 Oak St", 80, 0),
    )
    expected = {}
    for number in range(110):
        same_side_numbers = [
            other for other in known_numbers if other % 2 == number % 2
        ]
        low = max(
            (other for other in same_side_numbers if other < number), default=None
        )
        high = min(
            (other for other in same_side_numbers if other > number), default=None
        )
        if low and high:
            expected[f"0{number} ELM ST"] = (
                low**2 + (high + low) * (number - low)
            ) / 1000

    query_df = addresses_df(
        spark, [*(f"0{number} ELM ST" for number in range(110)), "ELM ST", None]
    )
    interpolated_df = interpolate_houses(
        query_df, clean_address_points(points_df), stretch_numbers
    )
    assert dict(collect_sorted(interpolated_df, "address", "lat")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_similar_names_match_all_pairs_comparison(spark, threshold):
    rng = random.Random(2)
    names = set()
    for length in [3, 4, 5, 6, 9, 14, 20, 45, 50, 52, 70]:
        base = "".join(rng.choices("ABCDEFG0", k=length))
        for _ in range(14):
            position = rng.randrange(length + 1)
            inserted = "".join(rng.choices("ABCD", k=rng.randint(0, 3)))
            names.add(base[:position] + inserted + base[position + rng.randint(0, 3) :])

    def jaccard_similarity(a: str, b: str) -> float:
        trigrams_a, trigrams_b = (
            {name[i : i + 3] for i in range(len(name) - 2)} for name in (a, b)
        )
        return len(trigrams_a & trigrams_b) / max(len(trigrams_a | trigrams_b), 1)

    pairs = [
        ("XA", a, b, jaccard_similarity(a, b))
        for a, b in itertools.combinations(sorted(names), 2)
    ]
    rows = [
        (state, f"{name.lower()}, é")
        for name in names
        for state in ("XA", "XA", "", None)
    ]
    matches_df = find_similar_names(
        table(spark, "clean_state string, clean_name string", rows), threshold
    )
    assert collect_sorted(matches_df) == [
        pair for pair in pairs if pair[3] >= threshold
    ]


def test_connected_components_of_chains_stars_and_isolated_nodes(spark, with_settings):
    with_settings(SMALL_BATCH_CONF)
    chain_edges = list(itertools.pairwise(random.Random(3).sample(range(200), 200)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = table(
        spark, "a long, b long", [*chain_edges, *star_edges, *star_edges, (-1, -1)]
    )
    components_df = graphs.connected_components(edges_df, edges_per_task=20)
    components_df = components_df.groupBy("component").agg({"node": "collect_list"})
    members = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert members == [[-1], list(range(200)), list(range(1000, 1100))]


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(4)
    parents = {node: rng.choice([None, *range(160)]) for node in range(150)}
    parents |= {node: node + 1 for node in range(200, 240)}
    parents |= {node: node + 1 for node in range(300, 340)} | {340: 325, 400: 400}

    def walk_to_root(node: int) -> tuple:
        path = [node]
        while (parent := parents.get(path[-1])) is not None and parent not in path:
            path.append(parent)
        root_candidates = path[-1:] if parent is None else path[path.index(parent) :]
        return (
            node,
            min(root_candidates),
            path.index(min(root_candidates)),
            len(root_candidates) > 1,
        )

    roots_df = graphs.resolve_roots(
        table(spark, "node int, parent int", list(parents.items()))
    )
    assert collect_sorted(roots_df) == sorted(map(walk_to_root, parents))
