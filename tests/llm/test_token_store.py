"""Tests for binary token shards and their perfect hash index."""

import io
import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id
from tokenizers import Tokenizer

from geospend.llm import token_store, word_cache
from geospend.llm.byte_bpe import build_text_encoder
from geospend.llm.perfect_hash import PerfectHash
from geospend.llm.queries import (
    BYTE_TOKENIZER,
    read_documents,
    stored_tokens,
    get_tokenizer_path,
)
from geospend.llm.token_store import open_token_store, write_token_store
from tests.llm.corpus import documents, edge_case_rows, random_prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(0).integers(0, 1 << 64, (count, 2), np.uint64)
    keys[1::2, 0] = keys[:-1:2, 0]
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *" \n\t\r.,!?'sé×😀7A\u00a0\u2003\x85\x1f",
        "  ",
        "word",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encode = build_text_encoder(tokenizer.to_str())
    actual = (
        encode(pa.array(texts)[:100]).to_pylist()
        + encode(pa.array(texts)[100:]).to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_are_stored_in_order_and_fetched_by_key(spark, tmp_path, ids_of):
    rows = edge_case_rows() + [(n, random_prose(n, 5), "a") for n in range(300, 20, -1)]
    docs_df = documents(spark, rows, clashing=True)
    store_dir = str(tmp_path / "a store")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    write_token_store(docs_df, store_dir, tokenizer_path, end_id=2)
    shards = sorted(Path(store_dir, "ids").glob("*.bin"))
    # Simulate an orphaned shard left by a task attempt whose executor was lost.
    Path(store_dir, "ids", "000000-999999.bin").write_bytes(b"\xff" * 99)

    store = open_token_store(spark, store_dir)
    stored_rows = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    expected = Counter((doc_id, ids_of(text)) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    end_offsets = list(itertools.accumulate(row.n_tokens for row in stored_rows))
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    raw_tokens = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert raw_tokens.tolist() == [token for row in stored_rows for token in row.ids]

    lookup_keys_df = (
        spark.range(299, 3000).toDF("doc_id").union(spark.sql("VALUES (300L), (4L)"))
    )
    assert sorted(row.doc_id for row in store.fetch(lookup_keys_df).collect()) == [
        4,
        299,
        300,
        300,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_dir, tokenizer_path, end_id=2)


def test_store_supports_token_ids_above_uint16_range(spark, tmp_path):
    docs_df = documents(spark, [(1, None)])
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    store = write_token_store(
        docs_df, str(tmp_path / "wide"), tokenizer_path, end_id=70_000
    )
    assert store.fetch(docs_df).first().ids == [70_000]


def test_empty_input_creates_empty_store(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    store = write_token_store(
        documents(spark, []), str(tmp_path / "empty"), tokenizer_path, end_id=2
    )
    assert store.keys(spark).isEmpty()
    assert store.fetch(spark.range(3).toDF("doc_id")).collect() == []


def test_query_reads_back_every_document(spark, tiny_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, tiny_dir).collect())) == expected


def test_shard_size_is_bounded_when_long_texts_have_adjacent_ids(spark):
    rows = [(n, "long " * 4000 if 500 <= n < 560 else "short") for n in range(3000)]
    sharded_df, n_shards = token_store._partition_by_bytes(
        documents(spark, [(None, "x"), *rows]), 50_000
    )
    by_partition = sharded_df.groupBy(spark_partition_id())
    shard_stats = sorted(
        by_partition.agg(
            F.min("doc_id"), F.max("doc_id"), F.sum(length("text"))
        ).collect()
    )
    assert len(shard_stats) == n_shards > 20
    assert max(size for *_, size in shard_stats) <= 50_000 + 20_000
    assert all(prev[2] + 1 == curr[1] for prev, curr in itertools.pairwise(shard_stats))


def test_encoding_matches_tokenizer_for_texts_longer_than_window(ids_of, monkeypatch):
    monkeypatch.setattr(word_cache, "_WINDOW_BYTES", 37)
    texts = [
        "",
        random_prose(1, 300).replace("z", ".\n"),
        "",
        "x" * 200 + " é  b",
        "a",
        "",
    ]
    encode = build_text_encoder(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    assert [(*ids, 2) for ids in encode(pa.array(texts)).to_pylist()] == list(
        map(ids_of, texts)
    )
