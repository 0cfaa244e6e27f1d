"""Tests for repeated passage detection and removal against a brute-force sliding window scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import udf

from geospend.llm import fragments
from geospend.llm.batches import sizes_to_offsets
from geospend.llm.queries import (
    read_documents,
    repeated_passage_groups,
    repeated_passages,
)
from geospend.llm.repeats import remove_repeats, find_repeat_groups
from geospend.llm.suffix_array import find_maximal_repeats
from tests.llm.corpus import documents, edge_case_rows, random_prose


def reference_remove_repeats(texts: list[str | None], window: int) -> list[tuple]:
    """Return the byte length, removed spans and remaining bytes of each text."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                removed_mask[pos : pos + window] = True
            seen.add(data[pos : pos + window])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (len(data), tuple(zip(boundaries[::2], boundaries[1::2])), remaining_bytes)
        )
    return results


def reference_repeat_groups(rows: list[tuple], window: int) -> Counter:
    """Extend each repeated window to a maximal repeat and return its length and occurrences."""
    occurrences_by_window = defaultdict(list)
    groups = set()
    for doc_id, text in set(rows):
        data = (text or "").encode()
        for pos in range(len(data) - window + 1):
            occurrences_by_window[data[pos : pos + window]].append((doc_id, data, pos))

    def all_match_at(occurrences: list[tuple], offset: int) -> bool:
        byte_values = {
            data[pos + offset] if 0 <= pos + offset < len(data) else None
            for _, data, pos in occurrences
        }
        return len(byte_values) == 1 and None not in byte_values

    for occurrences in (
        matches for matches in occurrences_by_window.values() if len(matches) > 1
    ):
        start, end = 0, window
        while all_match_at(occurrences, start - 1):
            start -= 1
        while all_match_at(occurrences, end):
            end += 1
        groups.add(
            (
                end - start,
                frozenset((doc_id, pos + start) for doc_id, _, pos in occurrences),
            )
        )
    return Counter(groups)


def collect_repeat_groups(rows: list) -> Counter:
    groups = defaultdict(list)
    for row in rows:
        groups[row.group].append((row.doc_id, row.start))
    for group, occurrences in groups.items():
        assert len(set(occurrences)) == len(occurrences)
        assert (group.doc_id, group.start) == min(
            occurrences, key=lambda x: (x[0] is not None, x)
        )
    return Counter(
        (group.length, frozenset(occurrences)) for group, occurrences in groups.items()
    )


def make_repetitive_texts(seed: int, count: int) -> list[str]:
    """Generate texts mixing excerpts of one passage, periodic runs, NUL bytes and random words."""
    rng = random.Random(seed)
    passage = random_prose(0, 60)

    def make_segment() -> str:
        start = rng.randrange(200)
        excerpt = passage[start : start + rng.randint(60, 140)]
        repeat_unit = random_prose(start, 3)[: start % 9]
        return rng.choice(
            [
                excerpt,
                repeat_unit * rng.randint(5, 60),
                random_prose(rng.random(), 9),
                "\0",
            ]
        )

    return [
        "".join(make_segment() for _ in range(rng.randint(0, 6))) for _ in range(count)
    ]


def to_result_tuple(row) -> tuple:
    return row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept)


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    strings = [bytes(rng.choices(b"\0ab", k=rng.randint(3, 25))) for _ in range(6)]
    offsets = sizes_to_offsets(np.array([len(string) for string in strings]))
    occurrences_by_substring = defaultdict(list)
    for base, string in zip(offsets.tolist(), strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                context = (
                    string[start - 1 : start] or base,
                    string[end : end + 1] or base,
                )
                occurrences_by_substring[string[start:end]].append(
                    (base + start, *context)
                )
    expected = [
        (len(substring), [occurrence[0] for occurrence in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (1, 2)
        )
    ]

    data = np.frombuffer(b"".join(strings), np.uint8)
    actual = [
        (length, sorted(positions))
        for repeats in find_maximal_repeats(data, offsets, np.zeros(6, bool), 3)
        for length, positions in zip(
            repeats.lengths, np.split(repeats.positions, np.cumsum(repeats.sizes))
        )
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("window", "fragments_per_anchor"), [(100, 1000), (100, 2), (12, 5)]
)
def test_remove_repeats_matches_reference(spark, window, fragments_per_anchor):
    texts = make_repetitive_texts(window, 150)
    rows = list(enumerate(texts))[::-1]
    result_rows = remove_repeats(
        documents(spark, rows), window, fragments_per_anchor
    ).collect()
    assert [
        to_result_tuple(row) for row in sorted(result_rows)
    ] == reference_remove_repeats(texts, window)


def test_remove_repeats_handles_edge_case_rows(spark):
    rows = [(doc_id, text) for doc_id, text, _ in edge_case_rows()]
    rows += [(0, random_prose(1, 40)), (20, random_prose(5, 30_000)[50_000:70_000])]
    distinct_rows = sorted(set(rows), key=lambda row: -1 if row[0] is None else row[0])
    expected = dict(
        zip(
            distinct_rows,
            reference_remove_repeats([text for _, text in distinct_rows], 100),
        )
    )
    result_rows = remove_repeats(documents(spark, rows, clashing=True)).collect()
    assert Counter(
        (row.doc_id, to_result_tuple(row)) for row in result_rows
    ) == Counter((row[0], expected[row]) for row in rows)


def test_repeat_group_lists_all_occurrences_not_only_adjacent_pairs(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [(n, f"{str(n) * n}{passage}{n}") for n in range(1, 5)] + [
        (5, f"1{passage}1")
    ]
    result_rows = find_repeat_groups(documents(spark, rows)).collect()
    groups = defaultdict(list)
    for row in sorted(result_rows):
        groups[row.group.doc_id, row.group.start, row.length].append(
            (row.doc_id, row.start)
        )
    assert groups == {
        (1, 1, 100): [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1)],
        (1, 0, 102): [(1, 0), (5, 0)],
    }


@pytest.mark.parametrize(("window", "fragments_per_anchor"), [(100, 1000), (12, 5)])
def test_repeat_groups_are_maximal_and_include_all_occurrences(
    spark, window, fragments_per_anchor
):
    # Two texts share a long passage whose middle and end also appear in other texts.
    long_passage = random_prose(7, 300)
    rows = list(enumerate(make_repetitive_texts(window, 60), start=20))
    rows += [
        (10, f"a{long_passage}"),
        (11, f"bb{long_passage}"),
        (12, long_passage[300:1500]),
        (13, long_passage[-700:]),
    ]
    rows += [row[:2] for row in edge_case_rows() if row[0] not in (7, 8)] + [
        (14, random_prose(1, 40))
    ]
    groups_df = find_repeat_groups(
        documents(spark, rows, clashing=True), window, fragments_per_anchor
    )
    groups = collect_repeat_groups(groups_df.collect())
    assert groups == reference_repeat_groups(rows, window)
    assert (len(long_passage.encode()), frozenset({(10, 1), (11, 2)})) in groups


def test_extends_long_repeats_without_rescanning_input(spark, with_settings):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    # Three texts share a passage that many others excerpt, and two pairs share one extra byte.
    long_passage = random_prose(3, 200)
    rows = [
        (1, f"a{long_passage}x"),
        (2, f"a{long_passage}y"),
        (3, f"b{long_passage}y"),
    ]
    rows += [
        (pos, long_passage[pos : pos + 24])
        for pos in range(10, len(long_passage) - 24, 25)
    ]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text).asNondeterministic()
    groups_df = find_repeat_groups(
        documents(spark, rows).withColumn("text", count_reads_udf("text")), 20
    )
    assert collect_repeat_groups(groups_df.collect()) == reference_repeat_groups(
        rows, 20
    )
    # One scan each to compute text sizes, anchors and fragments.
    assert read_count.value == 3 * len(rows)


def test_query_returns_sha256_of_remaining_bytes(spark, tiny_dir):
    doc_ids, texts = zip(
        *sorted(read_documents(spark, tiny_dir).select("doc_id", "text").collect())
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (size, spans, remaining_bytes) in zip(
            doc_ids, reference_remove_repeats(texts, 100)
        )
    ]
    assert sorted(map(tuple, repeated_passages(spark, tiny_dir).collect())) == expected


def test_query_lists_all_occurrences_of_maximal_repeats(spark, tiny_dir):
    rows = read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for *group, doc_id, start in repeated_passage_groups(spark, tiny_dir).collect():
        groups[tuple(group)].append((doc_id, start))
    assert groups
    for (first_id, first_start, length), occurrences in groups.items():
        pattern = re.compile(
            b"(?=%s)"
            % re.escape(passage := texts[first_id][first_start : first_start + length])
        )
        matching_ids = (doc_id for doc_id in sorted(texts) if passage in texts[doc_id])
        expected = [
            (n, match.start())
            for n in matching_ids
            for match in pattern.finditer(texts[n])
        ]
        assert (
            sorted(occurrences) == expected
            and expected[0] == (first_id, first_start)
            and length >= 100
        )
        for offset in (-1, length):
            adjacent_bytes = {
                texts[doc_id][pos + offset : pos + offset + 1]
                for doc_id, pos in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []


def test_primary_hash_collisions_do_not_merge_distinct_pieces(spark, monkeypatch):
    monkeypatch.setitem(fragments._PIECE_ID_EXPRS, "piece", "xxhash64(key, start) % 2")
    texts = [
        f"{random_prose(n, 5 + 9 * n)} {random_prose(99, 25)} {random_prose(-n, n)}"
        for n in range(12)
    ]
    result_rows = sorted(remove_repeats(documents(spark, enumerate(texts))).collect())
    actual = [
        (row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert actual == reference_remove_repeats(texts, 100)
