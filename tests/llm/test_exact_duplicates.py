"""Tests for exact deduplication using content-defined chunk recipes."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, udf

from geospend.llm.exact_duplicates import (
    build_chunk_recipes,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, edge_case_rows, random_prose, count_by


def make_sentences(*seeds: int) -> str:
    return ". ".join(random_prose(seed, 6) for seed in seeds)


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [
        make_sentences(*range(300)),
        make_sentences(999, *range(300)),
        "",
        "...",
        "é" * 200_000,
    ]
    docs = documents(spark, enumerate(texts))
    chunks = [
        row[0] for row in docs.select(content_defined_chunks(col("text"))).collect()
    ]
    assert ["".join(parts) for parts in chunks] == texts
    assert len(chunks[0]) > 20 and len(set(chunks[0]) - set(chunks[1])) <= 2
    assert max(map(len, chunks[4])) <= 64 * 1024


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_groups_identical_texts_despite_hash_collisions(spark, digest_bits):
    rows = edge_case_rows() + [
        (10, "a. b"),
        (11, "b. a"),
        (12, "A. b"),
        (13, "a. b"),
        (14, "a. b "),
    ]
    docs = documents(spark, rows, clashing=True)
    result = find_exact_duplicates(docs, digest_bits).collect()

    def build_expected_row(doc_id, text):
        ids = [
            other_id for other_id, other_text, *_ in rows if (other_text or "") == text
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return doc_id, keep_id, len(ids), hashlib.sha256(text.encode()).hexdigest()

    actual = Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in result
    )
    assert actual == Counter(build_expected_row(row[0], row[1] or "") for row in rows)
    retained_rows = [row for row in result if row.kept]
    assert all(row.doc_id == row.keep_id for row in retained_rows)
    assert sorted(row.text_sha256 for row in retained_rows) == sorted(
        {row.text_sha256 for row in result}
    )


def test_colliding_chunks_get_distinct_ids(spark):
    recipes = build_chunk_recipes(
        documents(spark, enumerate("abcdefgh")), digest_bits=1
    ).collect()
    assert len({row.recipe[0].digest for row in recipes}) <= 2
    assert len({row.recipe[0] for row in recipes}) == 8


def test_chunk_ids_are_one_to_one_when_only_some_digests_collide(spark):
    texts = [make_sentences(*range(start, start + 20)) for start in range(0, 600, 10)]
    docs = documents(spark, [*enumerate(texts), *[(0, texts[0])] * 30])
    chunks = dict(docs.select("doc_id", content_defined_chunks(col("text"))).collect())
    recipes = build_chunk_recipes(docs, digest_bits=10).collect()
    assert Counter(row.key.doc_id for row in recipes) == Counter(
        [*range(60), *[0] * 30]
    )
    assert {any(chunk_id.variant for chunk_id in row.recipe) for row in recipes} == {
        True,
        False,
    }
    pairs = {
        x
        for row in recipes
        for x in zip(chunks[row.key.doc_id], row.recipe, strict=True)
    }
    assert (
        len(pairs)
        == len({chunk for chunk, _ in pairs})
        == len({chunk_id for _, chunk_id in pairs})
    )


def test_texts_are_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(text):
        read_count.add(1)
        return text

    docs = documents(
        spark,
        enumerate([make_sentences(1, 2), make_sentences(3), make_sentences(1, 2)]),
    )
    result = find_exact_duplicates(docs.withColumn("text", count_reads("text")))
    assert count_by(result, "doc_id", "keep_id") == Counter([(0, 2), (1, 1), (2, 2)])
    assert read_count.value == 3


def test_removes_duplicates_and_preserves_columns(spark):
    rows = [
        (1, "x"),
        (2, "x"),
        (2, "x"),
        (None, "y"),
        (None, "y"),
        (2, "z"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_by(deduplicated, "doc_id", "text") == Counter(
        [(2, "x"), (None, "y"), (2, "z"), (4, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
