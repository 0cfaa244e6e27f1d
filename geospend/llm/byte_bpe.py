"""Text encoding with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import itertools
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from geospend.llm.batches import to_list_array, sizes_to_offsets
from geospend.llm.word_cache import WordCache
from geospend.workspace import pickle_module_by_value

pickle_module_by_value(__name__)

_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 500


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids, given a tokenizer's JSON definition.

    Truncation, padding and added special tokens are disabled. Tokenizers not known to encode words
    independently fall back to encoding whole texts, which is several times slower.
    """
    # Spark runs one task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_words(words: list[str]) -> pa.ListArray:
        return pa.concat_arrays(
            _group_ids_by_word(
                tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False),
                batch,
            )
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )

    return (
        WordCache(word_starts, encode_words).encode
        if _encodes_words_independently(tokenizer)
        else encode_texts
    )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level pre-tokenization splits in any context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space, is_newline = data == 0x20, data == 0x0A
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce([data == byte for byte in _PUNCTUATION])

    starts = np.zeros(len(data), bool)
    starts[1:] = (
        is_visible[:-1] & (is_space | is_newline)[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    # 0xC3, the UTF-8 lead byte of the accented Latin letters, never starts a whitespace character.
    is_non_whitespace = is_visible | (data == 0xC3)
    starts[:-1] |= is_space[:-1] & is_non_whitespace[1:]
    starts[2:] |= is_visible[:-2] & is_newline[1:-1] & is_non_whitespace[2:]
    return starts


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    delimiter_pattern = re.compile(rf"[\s{_PUNCTUATION.decode()}]")
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or delimiter_pattern.search(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _group_ids_by_word(encoding: Encoding, words: tuple[str, ...]) -> pa.ListArray:
    token_counts = np.bincount(
        np.array(encoding.word_ids, np.int64), minlength=len(words)
    )
    return to_list_array(
        np.array(encoding.ids, np.int32), sizes_to_offsets(token_counts)
    )
