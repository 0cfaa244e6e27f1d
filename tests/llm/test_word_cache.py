"""Tests for the word-level tokenization cache."""

import pyarrow as pa
import pytest

from geospend.llm import word_cache


@pytest.fixture
def asked() -> list[str]:
    return []


@pytest.fixture
def cache(asked) -> word_cache.WordCache:
    """Return a cache backed by a byte-level tokenizer that records its inputs in ``asked``."""

    def encode_words(words: list[str]) -> pa.ListArray:
        asked.extend(words)
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    return word_cache.WordCache(lambda data: data == ord(" "), encode_words)


def assert_encodes_batches(cache: word_cache.WordCache) -> None:
    for texts in (
        [""],
        ["to be", "", "or not to be"],
        ["", ""],
        ["or to be né"],
        ["to be"],
    ):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list(x.encode()) for x in texts
        ]


def test_each_word_is_encoded_once(cache, asked):
    assert_encodes_batches(cache)
    assert asked == ["to", " be", "or", " not", " to", " né"]


def test_full_cache_resets_without_changing_token_ids(cache, asked, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 1)
    assert_encodes_batches(cache)
    assert asked.count(" be") == 3
